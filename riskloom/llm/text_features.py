"""Language-agnostic text statistics for distinguishing prose from low-quality text."""

import numpy as np
import pyarrow as pa

from riskloom.llm.characters import (
    CodePointBuffer,
    unicode_category_predicate,
    mix_hashes,
)

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
    "commas_per_word",
    "short_word_share",
    "long_word_share",
    "non_word_share",
    "repeated_word_share",
    "commonest_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "finished_line_share",
)
_SENTENCE_ENDS = ".!?。！？।؟"
_COMMAS = ",;，、،"
_HASH_BITS = np.uint64(40)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    characters = CodePointBuffer(texts)
    starts, ends, word_counts = characters.runs(~characters.where(str.isspace))
    line_starts, line_ends, line_counts = characters.runs(
        ~characters.where("\r\n".__contains__)
    )
    word_text_idx, line_text_idx = (
        np.repeat(np.arange(len(texts)), counts)
        for counts in (word_counts, line_counts)
    )
    hashes = characters.hashes(
        np.append(starts, line_starts), np.append(ends, line_ends)
    )
    word_hashes, line_hashes = np.split(hashes, [len(starts)])

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return safe_divide(np.bincount(word_text_idx, values, len(texts)), word_counts)

    in_same_text = word_text_idx[:-2] == word_text_idx[2:]
    trigrams = mix_hashes(
        mix_hashes(mix_hashes(word_hashes[:-2]) + word_hashes[1:-1]) + word_hashes[2:]
    )
    repeated_trigrams, _ = _count_repeats(
        trigrams[in_same_text], word_text_idx[2:][in_same_text], len(texts)
    )
    repeated_words, top_word_counts = _count_repeats(
        word_hashes, word_text_idx, len(texts)
    )
    repeated_lines, _ = _count_repeats(line_hashes, line_text_idx, len(texts))
    letter_counts = characters.count(str.isalpha)
    ends_sentence = characters.where(_SENTENCE_ENDS.__contains__)[line_ends - 1]

    features = {
        "words": word_counts,
        "word_length": mean_per_word(ends - starts),
        "words_per_line": safe_divide(word_counts, line_counts),
        "letter_share": safe_divide(letter_counts, characters.lengths),
        "capital_share": safe_divide(characters.count(str.isupper), letter_counts),
        "digit_share": safe_divide(characters.count(str.isdigit), characters.lengths),
        "symbol_share": safe_divide(
            characters.count(unicode_category_predicate("PS")), characters.lengths
        ),
        "sentence_ends_per_word": safe_divide(
            characters.count(_SENTENCE_ENDS.__contains__), word_counts
        ),
        "commas_per_word": safe_divide(
            characters.count(_COMMAS.__contains__), word_counts
        ),
        "short_word_share": mean_per_word(ends - starts <= 3),
        "long_word_share": mean_per_word(ends - starts >= 20),
        "non_word_share": mean_per_word(~characters.where(str.isalpha)[starts]),
        "repeated_word_share": safe_divide(repeated_words, word_counts),
        "commonest_word_share": safe_divide(top_word_counts, word_counts),
        "repeated_triple_share": safe_divide(repeated_trigrams, word_counts),
        "repeated_line_share": safe_divide(repeated_lines, line_counts),
        "finished_line_share": safe_divide(
            np.bincount(line_text_idx, ends_sentence, len(texts)), line_counts
        ),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _count_repeats(
    hashes: np.ndarray, text_idx: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate hashes and the count of the most frequent one."""
    keys = text_idx.astype(np.uint64) << _HASH_BITS | hashes >> (
        np.uint64(64) - _HASH_BITS
    )
    unique_keys, counts = np.unique(keys, return_counts=True)
    key_text_idx = (unique_keys >> _HASH_BITS).astype(np.int64)
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, key_text_idx, counts)
    return np.bincount(key_text_idx, counts - 1, num_texts), max_counts
