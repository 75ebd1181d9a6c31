"""Interpolated Kneser-Ney bigram models for the ordinary and toxic classes, stored as DataFrames.

Smoothing runs in Spark, so the models scale with the corpus and need not fit on one machine.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.aggregates import sums
from riskloom.functions.numeric import or_zero
from riskloom.llm.word_pairs import WORD_BITS, WORD_MASK
from riskloom.operators.skew import lookup_join
from riskloom.sources.records import create_local_dataframe
from riskloom.sources.workspace import Scratch

CLASSES = ("ordinary", "toxic")
DISCOUNT = 0.75
# Weight of the per-class count against the pooled count, for n-grams that are not distinctive.
OWN_WEIGHT = 0.02
_WORD_COUNTS_SCHEMA = "key long, ordinary double, toxic double, distinctive boolean, documents long, uses long"
_UNKNOWN_WORD_ROW = (None, 0.0, 0.0, False, 0, 0)


@dataclass(frozen=True)
class ClassModels:
    """Smoothed unigram and bigram tables for both classes.

    P(word | previous) = (bigram mass + backoff mass of previous * P(word)) / total of previous.

    ``words`` has (key, documents, backoff) plus, per class, P(word) and ``<class>_total``. The row
    with a null key represents all out-of-vocabulary words. ``pairs`` has (key, documents) plus,
    per class, the bigram mass and ``<class>_backed_off``, the mass it gets from backoff alone.
    """

    words: DataFrame
    pairs: DataFrame

    @classmethod
    def from_counts(
        cls, words: DataFrame, pairs: DataFrame, scratch: Scratch
    ) -> "ClassModels":
        """Build the models by smoothing (key, ordinary, toxic, distinctive, documents) counts.

        In ``words``, the class counts are continuation counts and ``uses`` is the raw count.
        Bigrams containing a distinctive word are dropped, so they back off to the unigram model,
        where that word is scored on its own.
        """
        unknown_word = create_local_dataframe(
            words.sparkSession, [_UNKNOWN_WORD_ROW], _WORD_COUNTS_SCHEMA
        )
        words = scratch.save(words.unionByName(unknown_word))
        vocab_size, *totals = words.agg(F.count("*"), *sums(*CLASSES)).first()
        class_shares = {
            name: (total + 1) / (sum(totals) + 2)
            for name, total in zip(CLASSES, totals)
        }
        words = _with_word_probabilities(
            words, class_shares, mean_count=sum(totals) / vocab_size
        )

        def join_non_distinctive_words(
            df: DataFrame, join_key: str, vocab: DataFrame, *columns
        ) -> DataFrame:
            non_distinctive = vocab.where(~F.col("distinctive")).select(
                F.col("key").alias(join_key), *columns
            )
            return lookup_join(
                df, non_distinctive, vocab_size, [join_key], spread_by="key"
            )

        pairs = pairs.select(
            "key",
            "documents",
            F.shiftrightunsigned("key", WORD_BITS).alias("previous"),
            F.col("key").bitwiseAND(WORD_MASK).alias("last"),
            *[
                _discounted_count(name, class_shares[name]).alias(name)
                for name in CLASSES
            ],
        )
        last_word_probs = [F.col(name).alias(f"{name}_last") for name in CLASSES]
        pairs = join_non_distinctive_words(pairs, "last", words, *last_word_probs)
        words = scratch.save(_with_context_masses(words, pairs))
        pairs = join_non_distinctive_words(
            pairs, "previous", words, "backoff"
        ).withColumns(
            {
                f"{name}_backed_off": F.col("backoff") * F.col(f"{name}_last")
                for name in CLASSES
            }
        )
        return cls(words, pairs)

    def log_ratio_terms(self) -> DataFrame:
        """Return (key, documents, term), each n-gram occurrence's term in the log-likelihood ratio.

        Every word, and the text boundary, is predicted once and is the context once, so a single
        term covers both roles. A bigram's term is its gain over backing off.
        """

        def compute_log_ratio(df: DataFrame, factors: list[Column]) -> DataFrame:
            ordinary, toxic = factors
            return df.select("key", "documents", F.log(toxic / ordinary).alias("term"))

        word_factors = [F.col(name) / F.col(f"{name}_total") for name in CLASSES]
        pair_factors = [
            1 + F.col(name) / F.col(f"{name}_backed_off") for name in CLASSES
        ]
        word_terms = compute_log_ratio(self.words, word_factors)
        return word_terms.union(compute_log_ratio(self.pairs, pair_factors))


def _discounted_count(class_name: str, class_share: float) -> Column:
    """Return a class's discounted count, rescaled to the size of both classes combined.

    The count is shrunk towards the pooled count unless the n-gram is distinctive.
    """
    class_count = F.greatest(F.col(class_name) - DISCOUNT, F.lit(0.0)) / class_share
    pooled_count = F.greatest(sum(map(F.col, CLASSES)) - DISCOUNT, F.lit(0.0))
    weight = F.when(F.col("distinctive"), 1.0).otherwise(OWN_WEIGHT)
    return _quantise_mass(pooled_count + weight * (class_count - pooled_count))


def _quantise_mass(mass: Column) -> Column:
    """Round up to a multiple of 2**-16, so that sums do not depend on row order."""
    return F.ceil(mass * 2**16) / 2**16


def _with_word_probabilities(
    words: DataFrame, class_shares: dict[str, float], mean_count: float
) -> DataFrame:
    """Replace each class's continuation counts with a probability distribution over words."""
    smoothing_mass = _quantise_mass(
        DISCOUNT * (sum(map(F.col, CLASSES)) + 1) / (mean_count + 1)
    )
    masses = words.withColumns(
        {
            name: _discounted_count(name, class_shares[name]) + smoothing_mass
            for name in CLASSES
        }
    )
    totals = masses.agg(*sums(*CLASSES)).first()
    return masses.withColumns({name: F.col(name) / totals[name] for name in CLASSES})


def _with_context_masses(words: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add each context word's backoff mass and its total mass per class."""
    context_stats = pairs.groupBy("previous").agg(
        F.sum("documents").alias("seen"),
        F.count("*").alias("kinds"),
        *[F.sum(name).alias(f"{name}_listed") for name in CLASSES],
    )
    is_context = (F.col("key") == F.col("previous")) & ~F.col("distinctive")
    residual_count = F.greatest(F.col("uses") - or_zero(F.col("seen")), F.lit(1))
    backoff = residual_count + DISCOUNT * or_zero(F.col("kinds"))
    return words.join(context_stats, is_context, "left").select(
        "key",
        "documents",
        "distinctive",
        *CLASSES,
        backoff.alias("backoff"),
        *[
            (backoff + or_zero(F.col(f"{name}_listed"))).alias(f"{name}_total")
            for name in CLASSES
        ],
    )
