"""Sum unigram and bigram weights (terms) per text, using a lookup table of any size.

The most frequent n-grams are broadcast and looked up while the texts are scanned. N-grams beyond
the broadcast limit stay in a DataFrame and are joined; a Bloom filter keeps the many n-grams that
have no term out of that shuffle. Terms are fixed-point integers, so a text's total is exactly the
same regardless of how the table is split between the broadcast and the join.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import or_zero
from riskloom.llm.batches import apply_text_kernel, list_array, text_or_empty
from riskloom.llm.key_filter import KeyFilter
from riskloom.llm.word_pairs import STEM_MASK, WORD_MASK, word_pairs
from riskloom.operators.skew import lookup_join
from riskloom.policy import SEED
from riskloom.sources.workspace import materialize

# 24 MB at 12 bytes per entry.
MAX_BROADCAST_TERMS = 2_000_000
_FIXED_POINT_SCALE = 1 << 22
_MAX_GRADE = 1024


@dataclass(frozen=True)
class ShippedTerms:
    """Broadcast lookup table of sorted keys and terms. Missing words fall back to their stem."""

    keys: np.ndarray
    terms: np.ndarray
    unknown_word: int

    @classmethod
    def collect(cls, terms_df: DataFrame) -> "ShippedTerms":
        """Collect (key, term) rows to the driver. The single null key represents unknown words.

        Sorting is done in NumPy because Arrow's memory pool would retain every intermediate copy.
        """
        table = terms_df.select(
            or_zero(F.col("key")).alias("key"), "term", F.isnull("key")
        ).toArrow()
        keys, values, is_unknown = (
            np.concatenate(
                [chunk.to_numpy(zero_copy_only=False) for chunk in column.chunks]
            )
            for column in table.columns
        )
        del table
        order = np.lexsort([keys, is_unknown])
        return cls(keys[order[:-1]], values[order[:-1]], int(values[order[-1]]))

    def totals(self, texts: pa.Array) -> pa.Array:
        """Return the sum of broadcast terms and the word count for each text."""
        pairs, lengths = word_pairs(texts)
        unique_pairs, inverse = np.unique(pairs, return_inverse=True)
        stem_terms = self._look_up(unique_pairs & STEM_MASK, self.unknown_word)
        terms = self._look_up(unique_pairs & WORD_MASK, stem_terms) + self._look_up(
            unique_pairs, 0
        )
        totals = np.add.reduceat(terms[inverse], np.cumsum(lengths) - lengths)
        return pa.StructArray.from_arrays([totals, lengths - 1], ["total", "words"])

    def others(self, texts: pa.Array, key_filter: KeyFilter) -> pa.Array:
        """Return (key, uses) per text for the non-broadcast n-grams that pass ``key_filter``."""
        pairs, lengths = word_pairs(texts)
        keys, inverse = np.unique(
            np.append(pairs, pairs & WORD_MASK), return_inverse=True
        )
        text_idx = np.tile(np.repeat(np.arange(len(texts)), lengths), 2)
        needs_join = key_filter.accepts(keys)
        needs_join[np.flatnonzero(needs_join)] = ~self._find(keys[needs_join])[1]
        flat_idx, counts = np.unique(
            (text_idx * len(keys) + inverse)[needs_join[inverse]], return_counts=True
        )
        entries = pa.StructArray.from_arrays(
            [keys[flat_idx % len(keys)], counts], ["key", "uses"]
        )
        return list_array(
            entries, np.bincount(flat_idx // len(keys), minlength=len(texts))
        )

    def _find(self, query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.searchsorted(self.keys, query_keys)
        found = positions < len(self.keys)
        found[found] = self.keys[positions[found]] == query_keys[found]
        return positions, found

    def _look_up(self, query_keys: np.ndarray, default: np.ndarray | int) -> np.ndarray:
        positions, found = self._find(query_keys)
        terms = np.full(len(query_keys), default, np.int64)
        terms[found] = self.terms[positions[found]]
        return terms


@dataclass(frozen=True)
class TermTable:
    """Broadcast terms, plus a (key, term) table of what each remaining n-gram adds to the total."""

    shipped: ShippedTerms
    rest: DataFrame
    rest_count: int
    rest_filter: KeyFilter

    @classmethod
    def build(
        cls, terms_df: DataFrame, max_shipped: int = MAX_BROADCAST_TERMS
    ) -> "TermTable":
        """Build from (key, documents, term) rows. The single null key represents unknown words.

        All stems are broadcast (``STEM_MASK`` allows up to 2**21), along with at most
        ``max_shipped`` of the unigrams and bigrams with the highest document frequency.
        """
        key = F.col("key")
        frequency_bucket = F.floor(F.log2("documents") * 16).cast("int")
        is_fallback = key.eqNullSafe(key.bitwiseAND(STEM_MASK))
        graded_df = terms_df.select(
            "key",
            F.rint(F.col("term") * _FIXED_POINT_SCALE).cast("int").alias("term"),
            F.when(is_fallback, _MAX_GRADE).otherwise(frequency_bucket).alias("grade"),
        )
        graded_df = materialize(graded_df, "terms")
        cutoff, rest_count = _find_broadcast_cutoff(graded_df, max_shipped)
        broadcast_terms = ShippedTerms.collect(
            graded_df.where(F.col("grade") >= cutoff)
        )

        stems_df = graded_df.where(F.col("grade") == _MAX_GRADE).select(
            key.alias("stem"), F.col("term").alias("of_stem")
        )
        rare_df = graded_df.where(F.col("grade") < cutoff)
        stemmed_df = rare_df.withColumn("stem", key.bitwiseAND(STEM_MASK))
        fallback = F.coalesce("of_stem", F.lit(broadcast_terms.unknown_word))
        delta = F.col("term") - F.when(key.between(0, WORD_MASK), fallback).otherwise(0)
        rest_df = stemmed_df.join(F.broadcast(stems_df), "stem", "left").select(
            "key", delta.alias("term")
        )
        return cls(
            broadcast_terms, rest_df, rest_count, KeyFilter.build(rare_df, rest_count)
        )

    def totals(self, docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return (doc_id, *extra_cols, total, words) per row. Null text is treated as empty."""
        terms_bc = self._shared_terms

        def kernel(texts: pa.Array) -> pa.Array:
            return ShippedTerms(**terms_bc.value).totals(texts)

        broadcast_totals = apply_text_kernel(kernel, "total long, words long", "text")
        totals_df = docs.select(
            "doc_id", *extra_cols, _digest(), broadcast_totals.alias("_tally")
        )
        total = F.col("_tally.total")
        if self.rest_count:
            rest_df = materialize(self._rest_totals(docs), "term-totals")
            digests_df = docs.select(_digest())
            totals_df = lookup_join(
                totals_df,
                rest_df,
                rest_df.count(),
                ["_digest"],
                "doc_id",
                keep_unmatched=True,
                like=digests_df,
            )
            total += or_zero(F.col("_rest"))
        result_df = totals_df.withColumns(
            {"total": total / _FIXED_POINT_SCALE, "words": F.col("_tally.words")}
        )
        return result_df.drop("_digest", "_tally", "_rest")

    @cached_property
    def _shared_terms(self) -> Broadcast:
        """Broadcast once for all query plans; each closure would otherwise copy the arrays."""
        return self.rest.sparkSession.sparkContext.broadcast(vars(self.shipped))

    @cached_property
    def _shared_filter(self) -> Broadcast:
        return self.rest.sparkSession.sparkContext.broadcast(self.rest_filter.blocks)

    def _rest_totals(self, docs: DataFrame) -> DataFrame:
        """Return one (_digest, _rest) row per distinct text containing a non-broadcast term."""
        terms_bc = self._shared_terms
        filter_bc = self._shared_filter

        def kernel(texts: pa.Array) -> pa.Array:
            return ShippedTerms(**terms_bc.value).others(
                texts, KeyFilter(filter_bc.value)
            )

        candidates = apply_text_kernel(
            kernel, "array<struct<key: long, uses: long>>", "text"
        )
        keys_df, sample_df = (
            df.select("doc_id", _digest(), candidates.alias("others")).select(
                "doc_id", "_digest", F.inline_outer("others")
            )
            for df in (docs, docs.sample(0.01, SEED))
        )
        matched_df = lookup_join(
            keys_df, self.rest, self.rest_count, ["key"], "doc_id", like=sample_df
        )
        by_digest = matched_df.drop("doc_id").distinct().groupBy("_digest")
        return by_digest.agg(F.sum(F.col("uses") * F.col("term")).alias("_rest"))


def _digest() -> Column:
    return F.unhex(F.md5(text_or_empty("text"))).alias("_digest")


def _find_broadcast_cutoff(graded_df: DataFrame, limit: int) -> tuple[int, int]:
    """Return the lowest grade that keeps at most ``limit`` n-grams, and the row count below it.

    Uses a histogram of at most about a thousand grades (frequency buckets) to avoid a global sort.
    """
    histogram = sorted(
        graded_df.where(F.col("grade") < _MAX_GRADE).groupBy("grade").count().collect()
    )
    cutoff = _MAX_GRADE
    while histogram and histogram[-1]["count"] <= limit:
        cutoff, row_count = histogram.pop()
        limit -= row_count
    return cutoff, sum(row_count for _, row_count in histogram)
