"""Toxicity scoring with class-conditional Kneser-Ney language models.

A text is scored by its per-word log-likelihood ratio between the toxic and the non-toxic
("ordinary") model. Independently estimated models would differ by chance on every rare word, and
that noise would mask a few insults in a long text. Class-specific counts are therefore only trusted
for *distinctive* n-grams: those that are far more frequent in the toxic class, across many
documents and in diverse contexts. All other n-grams are smoothed almost entirely with counts shared
by both models, and a rare word backs off to its stem if the stem is distinctive. Requiring context
diversity also stops thousands of duplicates of one toxic page from biasing its harmless words. If
such duplicates outnumber an n-gram's other documents, it is evaluated on those other documents.

Counting and smoothing run in Spark over all labelled documents. Model size is unbounded: terms that
exceed the broadcast limit are joined instead (see ``term_table``).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import sums
from riskloom.functions.numeric import or_zero
from riskloom.llm.batches import text_or_empty, text_slices
from riskloom.llm.documents import collect_sample, sample
from riskloom.llm.kneser_ney import ClassModels
from riskloom.llm.term_table import MAX_BROADCAST_TERMS, TermTable
from riskloom.llm.word_pairs import (
    ANY_WORD,
    PARITY_BUCKETS,
    STEM_MASK,
    WORD_BITS,
    WORD_MASK,
    count_pairs,
)
from riskloom.sources.workspace import Scratch

# A distinctive word needs a significant G statistic (p of about 1e-4), a minimum ratio of toxic to
# non-toxic rate, and diverse contexts. If nearly all its documents repeat a preceding word, as
# duplicates do, the evidence must come from its other contexts.
MIN_EVIDENCE = 14.0
MIN_RATE_RATIO = 5.0
MAX_REPEATED_SHARE = 0.9
# Bigrams are far more numerous, and only context diversity separates a phrase from duplicated text.
MIN_PAIR_EVIDENCE = 28.0
MAX_PAIR_IMBALANCE = 0.5
# Minimum document frequency for a non-distinctive n-gram to get its own vocabulary entry.
MIN_DOCUMENTS = 3
# Pseudo-count of non-toxic words added to each text, so that noise does not dominate short texts.
PRIOR_WORDS = 10

Numbers = TypeVar("Numbers", Column, np.ndarray)


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratio terms and the logistic calibration that maps the ratio to a probability.

    ``ordinary_ratio`` is the mean per-word log-likelihood ratio of non-toxic texts.
    """

    terms: TermTable
    ordinary_ratio: float
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        calibration_rows: int = 20_000,
        max_shipped: int = MAX_BROADCAST_TERMS,
    ) -> "ToxicityModel":
        """Fit on (doc_id, text, label) rows, where the label is 1 for toxic and 0 for non-toxic.

        Calibration uses a sample of at most ``calibration_rows`` rows. ``max_shipped`` limits the
        number of unigrams and bigrams broadcast to tasks and does not affect scores. Duplicate rows
        are counted each time they occur. Without examples of both classes all scores are low,
        unless every example is toxic.
        """
        with Scratch(train_df.sparkSession, "toxicity") as scratch:
            terms = TermTable.build(
                fit_class_models(train_df, scratch).log_ratio_terms(), max_shipped
            )
        totals_df = terms.totals(sample(train_df, calibration_rows), "label")
        scored = collect_sample(
            totals_df, F.struct("total", "words"), calibration_rows
        ).flatten()
        non_empty = scored.filter(scored["value.words"].to_numpy() > 0)
        labels, total, word_count = (column.to_numpy() for column in non_empty.columns)
        baseline = float(
            total[labels == 0].sum() / max(word_count[labels == 0].sum(), 1)
        )
        return cls(
            terms,
            baseline,
            *_fit_logistic_regression(
                _smoothed_word_average(total, word_count, baseline), labels
            ),
        )

    def scores(self, docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Return (doc_id, *extra_cols, score) for every row, including duplicates and null ids.

        The score is the probability that the whole text is toxic, or 0 if it is null or has no words.
        """
        ratio = _smoothed_word_average(
            F.col("total"), F.col("words"), self.ordinary_ratio
        )
        logit = ratio * self.slope + self.intercept
        score = F.when(F.col("words") > 0, (1 + F.tanh(logit / 2)) / 2).otherwise(0.0)
        return (
            self.terms.totals(docs, *extra_cols)
            .withColumn("score", score)
            .drop("total", "words")
        )

    def drop_toxic(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving duplicates and all columns."""
        scored_df = self.scores(docs, F.struct("*").alias("row"))
        return scored_df.where(F.col("score") < threshold).select("row.*")


def fit_class_models(train_df: DataFrame, scratch: Scratch) -> ClassModels:
    """Fit the non-toxic and toxic language models on (text, label), as tables in ``scratch``."""
    words_df, pairs_df = _mark_distinctive(
        scratch.save(_count_word_pairs(train_df)), scratch
    )
    return ClassModels.from_counts(words_df, pairs_df, scratch)


def _smoothed_word_average(
    total: Numbers, word_count: Numbers, baseline: float
) -> Numbers:
    return (total + PRIOR_WORDS * baseline) / (word_count + PRIOR_WORDS)


def _count_word_pairs(train_df: DataFrame) -> DataFrame:
    """Aggregate counts by (word, pair), rolling up each word's rare bigrams under a null pair.

    ``kinds`` is the number of distinct bigrams in a row. ``toxic_kinds`` is the toxic share of that
    number, with each bigram split between the classes in proportion to its document counts.

    Each toxic text adds 1 or -1 to ``tilt`` based on the hash parity of the preceding word, and to
    ``tilt_after`` based on the following word; these cancel out across diverse contexts.
    ``kinds_tilt`` is ``tilt_after`` with each distinct bigram weighted equally. ``scattered``
    estimates the number of non-duplicate toxic texts from the smallest parity bucket, so adding
    duplicates never lowers it.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                yield count_pairs(
                    batch["text"][row_slice], batch["label"][row_slice].to_numpy()
                )

    texts_df = train_df.select(
        text_or_empty("text").alias("text"), F.col("label").cast("long")
    )
    schema = ", ".join(f"{name} long" for name in ("pair", "ordinary", *PARITY_BUCKETS))
    counts_df = (
        texts_df.mapInArrow(count_partition, schema)
        .groupBy("pair")
        .agg(*sums("ordinary", *PARITY_BUCKETS))
    )
    even_even, even_odd, odd_even, odd_odd = map(F.col, PARITY_BUCKETS)
    metrics = {
        "toxic": even_even + even_odd + odd_even + odd_odd,
        "tilt": odd_even + odd_odd - even_even - even_odd,
        "tilt_after": even_odd + odd_odd - even_even - odd_even,
        "scattered": len(PARITY_BUCKETS) * F.least(*PARITY_BUCKETS),
    }
    pairs_df = counts_df.withColumns(metrics)
    doc_count = F.col("ordinary") + F.col("toxic")

    def sum_normalized(name: str) -> Column:
        # Sum in fixed point (units of 1/16) so the result is exact and independent of row order.
        return F.sum(F.rint(16 * F.col(name) / doc_count).cast("long")) / 16

    word = F.col("pair").bitwiseAND(WORD_MASK).alias("word")
    pair_or_null = F.when(
        (doc_count >= MIN_DOCUMENTS) | _is_any_word(), F.col("pair")
    ).alias("pair")
    return pairs_df.groupBy(word, pair_or_null).agg(
        *sums("ordinary", *metrics),
        F.count("*").alias("kinds"),
        sum_normalized("toxic").alias("toxic_kinds"),
        sum_normalized("tilt_after").alias("kinds_tilt"),
    )


def _is_any_word() -> Column:
    return F.shiftright("pair", WORD_BITS).eqNullSafe(ANY_WORD)


def _mark_distinctive(
    counts_df: DataFrame, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Flag distinctive n-grams; return word/stem and bigram tables for ``ClassModels.from_counts``."""
    ordinary = F.col("ordinary")
    toxic = F.col("toxic")
    doc_count = (ordinary + toxic).alias("documents")

    def sum_rows(value: Column, unigram_rows: bool) -> Column:
        return F.sum(F.when(_is_any_word() == unigram_rows, value))

    words_df = counts_df.groupBy(F.col("word").alias("key")).agg(
        *[sum_rows(F.col(name), True).alias(name) for name in ("ordinary", "toxic")],
        sum_rows(F.col("kinds") - F.col("toxic_kinds"), False).alias("ordinary_kinds"),
        *[
            sum_rows(F.col(name), False).alias(name)
            for name in ("toxic_kinds", "kinds_tilt")
        ],
        sum_rows(ordinary + toxic, False).alias("uses"),
    )
    # In near-duplicate pages, edits give a word many preceding words but the same following word.
    # Those bigrams accumulate in ``kinds_tilt`` and are subtracted; other documents cancel out.
    is_repeated = toxic - F.col("toxic_kinds") > MAX_REPEATED_SHARE * toxic
    diverse_contexts = F.col("toxic_kinds") - F.when(
        is_repeated, F.abs("kinds_tilt")
    ).otherwise(0)
    words_df = scratch.save(
        words_df.withColumn("varied_kinds", diverse_contexts).drop("kinds_tilt")
    )

    def toxic_share(agg_func: Callable[[str], Column], suffix: str = "") -> Column:
        toxic_count, ordinary_count = (
            or_zero(agg_func(name + suffix)) + 0.5 for name in ("toxic", "ordinary")
        )
        return toxic_count / (toxic_count + ordinary_count)

    # Every document contains the end-of-text token, so the maximum counts are the document counts.
    doc_share, context_share = words_df.agg(
        toxic_share(F.max), toxic_share(F.sum, "_kinds")
    ).first()
    is_diverse = _is_significantly_toxic(
        F.col("ordinary_kinds"), F.col("varied_kinds"), context_share, MIN_EVIDENCE
    )
    is_distinctive = (
        _is_significantly_toxic(ordinary, toxic, doc_share, MIN_EVIDENCE) & is_diverse
    )
    is_common = ordinary >= MIN_DOCUMENTS
    stems_df = (
        words_df.where(is_distinctive | ~is_common)
        .groupBy(F.col("key").bitwiseAND(STEM_MASK).alias("key"))
        .agg(*sums(*words_df.columns[1:]))
        .where(is_distinctive)
    )
    # A bigram is only used if both its words are in the vocabulary, so toxic documents also count
    # towards a word's inclusion, unless the word backs off to a distinctive stem.
    backs_off_to_stem = (
        F.col("key").bitwiseAND(STEM_MASK) == F.col("stem")
    ) & ~is_common
    stem_keys_df = F.broadcast(stems_df.select(F.col("key").alias("stem")))
    vocab_df = (
        words_df.where(is_distinctive | (ordinary + toxic >= MIN_DOCUMENTS))
        .join(stem_keys_df, backs_off_to_stem & ~is_distinctive, "anti")
        .union(stems_df)
    )
    # The last bigram of a longer phrase only has diverse context on its right.
    is_phrase = (
        F.least(F.abs("tilt"), F.abs("tilt_after")) <= MAX_PAIR_IMBALANCE * toxic
    )
    # Duplicates inflate the toxic share of documents, but barely affect that of distinct bigrams.
    is_phrase |= _is_significantly_toxic(
        ordinary, F.col("scattered"), context_share, MIN_PAIR_EVIDENCE
    )
    is_distinctive_pair = (
        _is_significantly_toxic(ordinary, toxic, doc_share, MIN_PAIR_EVIDENCE)
        & is_phrase
    )
    pairs_df = counts_df.where(F.col("pair").isNotNull() & ~_is_any_word())
    return (
        vocab_df.select(
            "key",
            F.col("ordinary_kinds").alias("ordinary"),
            F.col("toxic_kinds").alias("toxic"),
            is_distinctive.alias("distinctive"),
            "uses",
            doc_count,
        ),
        pairs_df.select(
            F.col("pair").alias("key"),
            ordinary,
            toxic,
            is_distinctive_pair.alias("distinctive"),
            doc_count,
        ),
    )


def _is_significantly_toxic(
    ordinary: Column, toxic: Column, base_rate: float, min_g_statistic: float
) -> Column:
    """Check whether the toxic share is far above ``base_rate`` and significant under a G-test."""
    total = F.greatest(ordinary + toxic, F.lit(1))
    g_statistic = sum(
        F.when(
            observed > 0, 2 * observed * F.log(observed / (total * share))
        ).otherwise(0)
        for observed, share in ((ordinary, 1 - base_rate), (toxic, base_rate))
    )
    meets_rate_ratio = toxic / base_rate >= MIN_RATE_RATIO * ordinary / (1 - base_rate)
    return meets_rate_ratio & (g_statistic >= min_g_statistic)


def _fit_logistic_regression(
    ratios: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression by Newton's method with step halving; return (slope, intercept).

    Weak L2 regularization towards a zero slope and a negative intercept keeps the coefficients
    finite when the classes are perfectly separable.
    """
    features = np.column_stack([ratios, np.ones(len(ratios))])
    prior = np.array([0.0, -2.0])
    penalty = np.array([1e-4, 1e-1])

    def loss(coef: np.ndarray) -> float:
        logits = features @ coef
        return (np.logaddexp(0, logits) - labels * logits).sum() + penalty @ (
            coef - prior
        ) ** 2 / 2

    coef = prior
    for _ in range(50):
        probs = (1 + np.tanh(features @ coef / 2)) / 2
        gradient = features.T @ (probs - labels) + penalty * (coef - prior)
        hessian = features.T * (probs * (1 - probs)) @ features + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        coef = min((coef - step / 2**halvings for halvings in range(6)), key=loss)
    return float(coef[0]), float(coef[1])
