"""Column profiles are exact, and each task processes only a small fraction of the table."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from riskloom.operators import profiling
from riskloom.operators.profiling import column_profile
from riskloom.queries.cleaning import COLUMN_PROFILE_SQL, publish_sql_tables
from riskloom.sources.catalog import publish_table
from tests.comparison import assert_matches_sql
from tests.samples import make_txn, write_tables


def test_single_large_file_is_profiled_in_small_partitions(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    row_count = 500_000
    profiled_dfs = []
    session.conf.set("spark.sql.shuffle.partitions", 2)
    session.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    original_conf = session.conf.getAll
    columns = [F.xxhash64("id", F.lit(n)).alias(f"c{n}") for n in range(6)]
    source_df = session.range(row_count, numPartitions=1).select(columns)
    session.sql("CREATE NAMESPACE profiles")
    publish_table(source_df, "profiles.large", str(tmp_path))

    def spy(df):
        profiled_dfs.append(df)
        return column_profile(df)

    monkeypatch.setattr(profiling, "column_profile", spy)
    profile = profiling.profile_table(session, "profiles.large")
    assert [row.distinct_count for row in profile.collect()] == [row_count] * len(
        columns
    )
    assert profile.sparkSession is session and session.conf.getAll == original_conf

    [df] = profiled_dfs
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= row_count / 5
    assert int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) >= len(
        partition_sizes
    )
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_numeric_values_are_widened_only_after_aggregation(spark):
    profile = column_profile(
        spark.range(3).selectExpr("id", "CAST(id AS decimal(17,2)) AS money")
    )
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "decimal(25,2)" not in plan.partition("Generate")[2]


@pytest.mark.parametrize("kind", ["double", "decimal(18,0)", "decimal(24,3)"])
def test_values_exceeding_compact_decimal_range_are_preserved(spark, kind):
    df = spark.range(2).select((F.col("id") * 10**17).cast(kind).alias("number"))
    assert column_profile(df).collect() == [("number", 1, 2, 0, 2, 0, Decimal(10**17))]


def test_nulls_duplicate_ids_and_extreme_values_are_profiled_exactly(spark, tmp_path):
    max_amount = "9999999999999.99"
    rows = [
        make_txn(
            2**63 - 1,
            amount=max_amount,
            old_balance_orig=f"-{max_amount}",
            name_orig="",
            is_fraud=None,
        ),
        make_txn(
            -(2**63),
            amount=None,
            step=None,
            txn_type=None,
            name_orig=None,
            is_fraud=None,
        ),
        *[make_txn(0, amount=0, step=-(2**31), name_orig="C1 ", is_fraud=None)] * 2,
    ]
    data_dir = write_tables(tmp_path, txn_log=rows)
    assert_matches_sql(
        publish_sql_tables(spark, data_dir), COLUMN_PROFILE_SQL, data_dir
    )
