"""Tests for broadcasting the term table to executors."""

from pyspark import SparkContext

from riskloom.llm.term_table import TermTable
from tests.llm.corpora import table


def test_terms_are_broadcast_once_across_queries(spark, monkeypatch):
    terms_df = spark.range(200_000).selectExpr(
        "IF(id > 0, xxhash64(id), NULL) AS key", "3L AS documents", "0.5D AS term"
    )
    term_table = TermTable.build(terms_df)
    broadcast_values = []
    original_broadcast = SparkContext.broadcast

    def spy_broadcast(sc, value):
        broadcast_values.append(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", spy_broadcast)
    docs_df = table(spark, "documents", [(1, "two words")])
    assert [term_table.totals(docs_df).collect() for _ in range(3)] == [
        [(1, 1.5, 2)]
    ] * 3
    assert len(broadcast_values) == 1
