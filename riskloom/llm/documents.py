"""Row keys, label joins and sampling for document tables.

A document table has ``doc_id``, ``text`` and any other columns. Ids may be null or duplicated.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.draws import uniform_draw
from riskloom.operators.skew import lookup_join
from riskloom.policy import SEED


def row_key(docs: DataFrame) -> Column:
    """Return a compact, non-null struct key shared by identical rows. It sorts by id, nulls last."""
    other_columns = [name.replace("`", "``") for name in docs.columns if name != "text"]
    digest = F.xxhash64(
        "text", F.to_json(F.struct(*[F.col(f"`{name}`") for name in other_columns]))
    )
    # Cast to the exact type the key has once stored, so that joining on it needs no second shuffle.
    stored_type = f"struct<unnumbered: boolean, doc_id: {dict(docs.dtypes)['doc_id']}, digest: long>"
    return F.struct(F.isnull("doc_id"), "doc_id", digest).cast(stored_type)


def distinct_rows_by_key(docs: DataFrame) -> DataFrame:
    """Deduplicate the documents and return (key, row).

    Nesting the input columns in ``row`` prevents name collisions with intermediate columns.
    """
    keyed_docs = docs.select(row_key(docs).alias("key"), F.struct("*").alias("row"))
    return keyed_docs.dropDuplicates(["key"])


def is_held_out(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id assigns the row to ``fold``. Null ids are in no fold."""
    assigned_fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return assigned_fold.eqNullSafe(fold)


def join_labels(docs: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Return (doc_id, text, label) for the documents labelled 0 or 1 in ``label_column``.

    Other label values and null ids are ignored. If an id has conflicting labels, 1 takes priority.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_column).isin(0, 1)
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_column).cast("int").alias("label")
    )
    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    return lookup_join(
        texts, resolved_labels, valid_labels.count(), ["doc_id"], spread_by="text"
    )


def sample(docs: DataFrame, sample_size: int) -> DataFrame:
    """Deterministically sample about ``sample_size`` documents, or all if there are fewer."""
    return docs.where(_sampling_key() < sample_size / max(docs.count(), sample_size))


def collect_examples(examples: DataFrame, value: Column, limit: int) -> pa.Table:
    """Collect (label, value) for a deterministic sample of up to ``limit`` distinct examples."""
    return collect_sample(sample(examples, limit), value, limit)


def collect_sample(sampled: DataFrame, value: Column, limit: int) -> pa.Table:
    """Like ``collect_examples``, but for rows already sampled ahead of an expensive step."""
    values = sampled.select("doc_id", "label", value.alias("value")).distinct()
    return (
        values.orderBy(_sampling_key(), "label", "value")
        .limit(limit)
        .drop("doc_id")
        .toArrow()
    )


def _sampling_key() -> Column:
    return uniform_draw("documents", SEED, "doc_id")
