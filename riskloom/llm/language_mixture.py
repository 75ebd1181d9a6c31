"""Vectorised language mixture estimation for batches of texts (after Lui, Lau and Baldwin, 2014).

Each word is assumed to come from a single language, and its likelihood under that language is
computed from its character n-grams. Matrices have one row per language.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.characters import (
    HASH_MULTIPLIER,
    CodePointBuffer,
    unicode_category_predicate,
)

BUCKET_BITS = 18
LONGEST_NGRAM = 3
EM_STEPS = 8
# Caps one word's log-likelihood penalty against a language, so that a name or URL cannot dominate.
MAX_WORD_EVIDENCE = 10.0
_SPACE = np.uint64(ord(" "))


def ngram_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets, the column count per word and the word count per text.

    The bucket matrix has one row per n-gram length, and one column for each letter and for the
    space after each word. An n-gram never extends past the space before its word.
    """
    characters = CodePointBuffer(pc.utf8_lower(texts))
    in_word = characters.where(unicode_category_predicate("LM"))
    has_letter = characters.count(str.isalpha) > 0
    in_word[1:] &= np.repeat(has_letter, characters.lengths + 1)
    starts, ends, word_counts = characters.runs(in_word)

    masked_codes = np.where(in_word, characters.codes.view(np.uint64), _SPACE)
    stream = masked_codes[in_word | np.roll(in_word, 1)]
    word_widths = ends - starts + 1
    word_offsets = np.cumsum(word_widths) - word_widths
    buckets = np.empty((LONGEST_NGRAM, len(stream)), np.int64)
    prefix_hashes = np.uint64(0)
    for row in buckets:
        hashes = (prefix_hashes + stream) * HASH_MULTIPLIER
        row[:] = hashes >> np.uint64(64 - BUCKET_BITS)
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[word_offsets] = ~_SPACE << np.uint64(32)
    return buckets, word_widths, word_counts


def infer_language_shares(
    texts: pa.Array, log_probabilities: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each language's share of each text (0 if not selected) and the word count per text."""
    buckets, word_widths, word_counts = ngram_buckets(texts)
    shares = np.zeros((len(log_probabilities), len(texts)))
    if len(word_widths) and len(log_probabilities):
        buckets &= log_probabilities.shape[1] - 1
        word_offsets = np.cumsum(word_widths) - word_widths
        log_prob_sums = [
            np.add.reduceat(row.take(buckets).sum(axis=0), word_offsets)
            for row in log_probabilities
        ]
        log_likelihoods = np.array(log_prob_sums) / LONGEST_NGRAM
        likelihoods = np.exp(
            np.maximum(
                log_likelihoods - log_likelihoods.max(axis=0), -MAX_WORD_EVIDENCE
            )
        )
        shares[:, word_counts > 0] = _select_languages(
            likelihoods, word_counts[word_counts > 0], penalty
        )
    return shares, word_counts


def _select_languages(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Greedily add languages per text, by descending share, while the penalised likelihood rises."""
    num_languages = len(likelihoods)
    num_texts = len(word_counts)
    unrestricted_shares, _ = _run_em(
        likelihoods, word_counts, np.ones((num_languages, num_texts), bool), EM_STEPS
    )
    rank = np.argsort(-unrestricted_shares, axis=0, kind="stable").argsort(axis=0)

    best_shares = np.zeros((num_languages, num_texts))
    best_scores = np.full(num_texts, -np.inf)
    active_texts = np.arange(num_texts)
    for mixture_size in range(1, num_languages + 1):
        steps = EM_STEPS if mixture_size > 1 else 1
        shares, scores = _run_em(
            likelihoods, word_counts, rank[:, active_texts] < mixture_size, steps
        )
        scores -= mixture_size * penalty * (1 + np.log(word_counts))
        is_better = scores > best_scores[active_texts]
        active_texts = active_texts[is_better]
        if not len(active_texts):
            break
        best_shares[:, active_texts], best_scores[active_texts] = (
            shares[:, is_better],
            scores[is_better],
        )
        likelihoods = likelihoods.compress(np.repeat(is_better, word_counts), axis=1)
        word_counts = word_counts[is_better]
    return best_shares / best_shares.sum(axis=0)


def _run_em(
    likelihoods: np.ndarray, word_counts: np.ndarray, allowed: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over the allowed languages and return their shares and each text's log-likelihood."""
    text_offsets = np.cumsum(word_counts) - word_counts
    shares = allowed / allowed.sum(axis=0)
    for _ in range(steps):
        joint = np.repeat(shares.astype(np.float32), word_counts, axis=1) * likelihoods
        marginal = joint.sum(axis=0)
        shares = np.add.reduceat(joint / marginal, text_offsets, axis=1) / word_counts
        shares = np.maximum(shares, 1e-9 * allowed)
    return shares, np.add.reduceat(np.log(marginal), text_offsets, dtype=np.float64)
