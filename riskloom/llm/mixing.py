"""Mix sources to target weights with weighted fair queueing, using built-in Spark SQL functions.

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual
finish time is its queue's cumulative word count divided by the source's target. The queues are
merged by finish time and the stream is truncated at the word budget, so every segment of the
stream has the target source proportions. Both running sums (per source and global) are
range-partitioned, so no source is sorted in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import distinct_rows_by_key, row_key
from riskloom.operators.skew import SlicedWindow, lookup_join
from riskloom.policy import SEED
from riskloom.sources.records import union_by_name
from riskloom.sources.workspace import Scratch, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_COPIES_PER_ROW = 1_000


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace. Null text counts as 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def round_robin_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight), assigning weights round-robin in code point order, nulls last."""
    sources = docs.select("source").distinct()
    ranked = SlicedWindow(sources, [], [F.isnull("source"), F.col("source")]).rank(
        "rank"
    )
    weight_index = ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return ranked.select("source", F.get(weights, weight_index).alias("weight"))


@dataclass(frozen=True)
class Mix:
    """A plan for sampling ``docs`` to target source weights.

    ``queues`` has one row per document. ``stream`` has one row per selected copy, where
    ``position`` is the copy's word offset in the stream.
    """

    docs: DataFrame
    queues: DataFrame
    stream: DataFrame

    @classmethod
    def plan(
        cls,
        docs: DataFrame,
        weights: DataFrame,
        budget_share: float = 1.0,
        max_epochs: int = 3,
        seed: int = SEED,
    ) -> "Mix":
        """Allocate ``budget_share`` of all words across sources by ``weights`` (source, weight).

        Each target is capped at ``max_epochs`` times the source's size, and the excess is
        redistributed to the other sources by weight. Documents are never split, so each source
        ends within one document of its target. A null source is treated as a regular source, and
        sources without a positive weight get no allocation. Texts that are null or have no words
        are never selected. Duplicate rows count as separate documents. Ties in finish time are
        broken by hash, so the mix is deterministic for a given set of rows.
        """
        with Scratch(docs.sparkSession, "mixing") as scratch:
            doc_sizes = scratch.save(
                docs.select(
                    row_key(docs).alias("key"),
                    "source",
                    word_count().alias("size"),
                    F.xxhash64(F.lit(seed), "doc_id", "source", "text").alias("draw"),
                    F.monotonically_increasing_id().alias("number"),
                )
            )
            sources = scratch.save(_join_source_weights(doc_sizes, weights))
            source_count, total_words = sources.agg(
                F.count("*"), F.sum("source_size")
            ).first()
            budget = budget_share * (total_words or 0)
            targets = _with_targets(sources, budget, max_epochs)

            random_order = [F.col("draw"), F.col("number")]
            source_window = SlicedWindow(
                doc_sizes, ["source"], random_order, is_stored=True
            )
            running_totals = source_window.running_sums(sent="size")
            queues = lookup_join(
                running_totals,
                targets,
                source_count,
                ["source"],
                "number",
                like=doc_sizes,
            )
            queues = materialize(queues, "mix-queues")
            return cls(
                docs, queues, materialize(_merge_queues(queues, budget), "mix-stream")
            )

    def allocation(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, copies) for every input row."""
        copy_counts = self.stream.groupBy("number").count()
        copies = F.coalesce("count", F.lit(0))
        return self.queues.join(copy_counts, "number", "left").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * copies).alias("taken"),
            "source",
            copies.alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return one full input row per selected copy, in no particular order."""
        # Pre-aggregate per task so a row with millions of duplicates adds only a few join rows.
        batch = F.floor(F.col("number") / _COPIES_PER_ROW)
        copy_counts = self.stream.groupBy("key", batch.alias("batch")).count()
        selected = distinct_rows_by_key(self.docs).join(copy_counts, "key")
        return selected.select(
            F.inline(F.array_repeat("row", F.col("count").cast("int")))
        )

    def documents_in_order(self) -> DataFrame:
        """Return the rows of ``documents`` in stream order, at the cost of sorting full rows."""
        selected = distinct_rows_by_key(self.docs).join(self.stream, "key")
        return selected.orderBy("position").select("row.*")


def _join_source_weights(doc_sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """Return (source, source_size, weight), using the largest weight if a source has several."""
    combined = union_by_name(
        [doc_sizes.select("source", "size"), weights.select("source", "weight")]
    )
    weight = F.greatest(
        F.max(F.nanvl(F.col("weight").cast("double"), F.lit(0.0))), F.lit(0.0)
    )
    sources = combined.groupBy("source").agg(
        F.sum("size").alias("source_size"), weight.alias("weight")
    )
    return sources.dropna(subset="source_size")


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Compute each source's word target by water-filling.

    Increases the words per unit of weight until the budget is met or every source is capped.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    weighted_sources = sources.where(weight > 0)
    words_per_weight = 0.0
    prev_uncapped_count = None
    while True:
        is_uncapped = capacity > weight * words_per_weight
        uncapped_count, uncapped_weight, capped_words = weighted_sources.agg(
            F.count_if(is_uncapped),
            F.sum(F.when(is_uncapped, weight)),
            F.sum(F.when(~is_uncapped, capacity)),
        ).first()
        if uncapped_count in (0, prev_uncapped_count):
            target = F.least(capacity.cast("double"), weight * words_per_weight)
            return sources.select("source", "source_size", target.alias("target"))
        words_per_weight = max(
            words_per_weight, (budget - (capped_words or 0)) / uncapped_weight
        )
        prev_uncapped_count = uncapped_count


def _merge_queues(queues: DataFrame, budget: float) -> DataFrame:
    """Return (key, number, position) for the copies whose midpoint is within the budget.

    Only copies that start before their source's target are candidates. This stops one source from
    overshooting while the other queues are delayed by long documents.
    """
    size = F.col("size")
    source_size = F.col("source_size")
    target = F.col("target")
    start = F.col("sent") - size
    epochs = F.sequence(F.lit(0), F.ceil((target - start) / source_size) - 1)
    candidates = (
        queues.where((size > 0) & (start < target))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("finish", (F.col("epoch") * source_size + F.col("sent")) / target)
        .select("key", "number", "draw", "size", "finish")
    )
    finish_window = SlicedWindow(
        candidates, [], [F.col("finish"), F.col("draw"), F.col("number")]
    )
    stream = finish_window.running_sums(through="size").where(
        F.col("through") - size / 2 <= budget
    )
    return stream.select("key", "number", (F.col("through") - size).alias("position"))
