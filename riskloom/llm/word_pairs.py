"""Encode the words and bigrams (word pairs) of a batch of texts as integer keys.

A word is a 32-bit hash, and a bigram packs two of them into one integer. A word's upper bits hash
only its stem; clearing the lower bits gives the stem key, which represents all rare words with that
stem. The stem, word and bigram key spaces are disjoint.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.characters import CodePointBuffer, unicode_category_predicate

WORD_BITS = 32
WORD_MASK = (1 << WORD_BITS) - 1
# Reserved word ids. A bigram starting with ANY_WORD holds its second word's document frequency.
ANY_WORD, BOUNDARY = 0, 1
STEM_LETTERS = 5
STEM_MASK = 0xFFFFF800
# Toxic texts are counted in four buckets, by the hash parity of the words on each side of an n-gram.
PARITY_BUCKETS = ("even_even", "even_odd", "odd_even", "odd_odd")


def word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bigram ending at each word or end-of-text token, and the bigram count per text."""
    characters = CodePointBuffer(pc.utf8_lower(texts))
    starts, ends, counts = characters.runs(
        characters.where(unicode_category_predicate("LMN"))
    )
    stops = np.array([np.minimum(ends, starts + STEM_LETTERS), ends])
    stem_hashes, word_hashes = (
        characters.hashes(starts, stops) >> np.uint64(WORD_BITS)
    ).astype(np.int64)
    hashes = np.maximum(
        stem_hashes & STEM_MASK | np.maximum(word_hashes & ~STEM_MASK, 1), BOUNDARY + 1
    )
    words = np.insert(hashes, np.cumsum(counts), BOUNDARY)
    return np.roll(words, 1) << WORD_BITS | words, counts + 1


def count_pairs(texts: pa.Array, labels: np.ndarray) -> pa.RecordBatch:
    """Return (pair, ordinary, *PARITY_BUCKETS): each bigram's non-toxic and toxic document counts.

    The buckets fill evenly if a bigram occurs in diverse contexts. Duplicates of a passage all fall
    into one bucket, and an edit on one side of the bigram cannot move a duplicate to the opposite one.
    """
    pairs, lengths = word_pairs(texts)
    first_word = pairs >> WORD_BITS
    second_word = pairs & WORD_MASK
    left_context = _adjacent_words(first_word, 1)
    next_word = _adjacent_words(second_word, -1)
    # The end-of-text token provides no context, so substitute an earlier word.
    right_context = np.where(
        next_word == BOUNDARY, _adjacent_words(left_context, 1), next_word
    )
    text_idx = np.tile(np.repeat(np.arange(len(texts)), lengths), 2)
    keys, key_idx = np.unique(np.append(pairs, second_word), return_inverse=True)
    _, first_idx, inverse = np.unique(
        key_idx * len(texts) + text_idx, return_index=True, return_inverse=True
    )
    # Use the context of a word's first occurrence per text, or a page repeating it would look diverse.
    right_context = np.tile(right_context, 2)[first_idx[inverse[len(pairs) :]]]
    bucket = np.append(left_context, first_word) % 2 * 2 + np.tile(right_context % 2, 2)
    count_cols = ["ordinary", *PARITY_BUCKETS]
    flat_idx = (
        labels[text_idx[first_idx]] * (1 + bucket[first_idx]) * len(keys)
        + key_idx[first_idx]
    )
    counts = np.bincount(flat_idx, minlength=len(count_cols) * len(keys))
    return pa.record_batch(
        [keys, *np.split(counts, len(count_cols))], ["pair", *count_cols]
    )


def _adjacent_words(words: np.ndarray, shift: int) -> np.ndarray:
    """Return each word's previous (shift 1) or next (shift -1) word, within the same text."""
    return np.where(words == BOUNDARY, BOUNDARY, np.roll(words, shift))
