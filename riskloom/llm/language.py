"""Language identification with support for multilingual documents.

Spark counts hashed character n-grams per language over all labelled documents. Executors then
estimate each text's language proportions by expectation-maximisation, in one pass without a
shuffle; see ``language_mixture``.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import (
    SLICE_BYTES,
    apply_text_kernel,
    list_array,
    text_or_empty,
    text_slices,
)
from riskloom.llm.language_mixture import (
    BUCKET_BITS,
    infer_language_shares,
    ngram_buckets,
)

UNDETERMINED = "und"
_PREDICTION_SCHEMA = (
    "lang string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of each n-gram bucket, with the languages in sorted order."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_cells: int = 1 << 22) -> "LanguageModel":
        """Fit the model on the ``text`` of all documents whose ``lang`` is not null.

        The model has at most ``max_cells`` parameters, so many languages mean fewer buckets and
        more hash collisions. Duplicate rows are counted each time they occur.
        """
        labelled_docs = docs.where(F.col("lang").isNotNull())
        language_rows = (
            labelled_docs.select("lang").distinct().limit(max_cells + 1).collect()
        )
        if len(language_rows) > max_cells:
            raise ValueError(
                f"{max_cells} cells are too few for one bucket per language"
            )
        languages = sorted(row.lang for row in language_rows)
        num_buckets = 1 << min(
            BUCKET_BITS, (max_cells // max(len(languages), 1)).bit_length() - 1
        )

        totals = (
            labelled_docs.select("lang", text_or_empty("text").alias("text"))
            .mapInArrow(_count_ngrams, "lang string, bucket long, count long")
            .groupBy("lang", (F.col("bucket") % num_buckets).alias("bucket"))
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(languages), num_buckets))
        language_idx = pc.index_in(
            totals["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        counts[language_idx, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
        return cls(tuple(languages), _smooth_counts(counts))

    def identify(self, text: Column | str = "text", penalty: float = 4.0) -> Column:
        """Return a struct of the primary ``lang``, a ``score`` in [0, 1] and the full ``mixture``.

        Another language is added if it raises the log-likelihood by ``penalty`` times
        1 + log(word count). The score is the primary language's share, reduced for very short
        texts. Ties go to the language that sorts first. If the text is null or has no letters, or
        the model has no languages, the result is "und" with score 0 and an empty mixture.
        """
        language_codes = [UNDETERMINED, *self.languages]
        log_probabilities = self.log_probabilities

        def predict_batch(texts: pa.Array) -> pa.Array:
            shares, word_counts = infer_language_shares(
                texts, log_probabilities, penalty
            )
            shares_by_text = np.vstack([np.zeros(len(texts)), shares]).T
            order = np.argsort(-shares_by_text, axis=1, kind="stable")
            sorted_shares = np.take_along_axis(shares_by_text, order, axis=1)
            is_present = sorted_shares > 0
            labels = pa.array(language_codes)
            mixture_fields = [labels.take(order[is_present]), sorted_shares[is_present]]
            mixture = pa.StructArray.from_arrays(mixture_fields, ["lang", "share"])
            fields = {
                "lang": labels.take(order[:, 0]),
                "score": sorted_shares[:, 0] * word_counts / (word_counts + 1),
                "mixture": list_array(mixture, is_present.sum(axis=1)),
            }
            return pa.StructArray.from_arrays(fields.values(), fields.keys())

        # Each slice's matrices have one row per language, so use smaller slices for many languages.
        return apply_text_kernel(
            predict_batch,
            _PREDICTION_SCHEMA,
            text,
            SLICE_BYTES // (1 + len(language_codes) // 64),
        )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        for language_idx, language in enumerate(languages.dictionary):
            texts = batch["text"].filter(pc.equal(languages.indices, language_idx))
            counts = sum(
                np.bincount(
                    ngram_buckets(texts[text_slice])[0].ravel(),
                    minlength=1 << BUCKET_BITS,
                )
                for text_slice in text_slices(texts)
            )
            nonzero_buckets = np.flatnonzero(counts)
            columns = [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                counts[nonzero_buckets],
            ]
            yield pa.record_batch(columns, ["lang", "bucket", "count"])


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts to log-probabilities, interpolated with the mean and uniform distributions.

    An n-gram that is unseen in every language therefore favours none of them.
    """
    language_probs = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean_probs = language_probs.sum(axis=0) / max(len(language_probs), 1)
    return np.log(
        0.98 * language_probs + 0.01 * mean_probs + 0.01 / counts.shape[1]
    ).astype(np.float32)
