"""Build dashboard fact tables, dimensions and measures from risk-scored transactions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom import policy
from riskloom.functions import clock, transactions
from riskloom.functions.aggregates import fraud_count, sums, total_amount, txn_count
from riskloom.functions.numeric import (
    MONEY_TOTAL_TYPE,
    flag,
    to_hundredths,
    or_zero,
    percent,
    ratio,
    rounded_ratio,
)
from riskloom.functions.risk import is_alert, is_critical
from riskloom.operators.risk import build_risk_level_definitions
from riskloom.operators.skew import SlicedWindow
from riskloom.sources.records import create_local_dataframe, union_by_name
from riskloom.sources.schemas import MONEY_COLUMNS

DASHBOARD_FILTERS = ("txn_type", "risk_level", "day")


def build_compact_fact(scored: DataFrame) -> DataFrame:
    """Build the compact fact table, with consecutive IDs starting at 1 in ``txn_id`` order."""
    numbered = SlicedWindow(scored, [], [F.col("txn_id")], is_stored=True).rank(
        "transaction_id"
    )
    return select_fact_columns(numbered, "transaction_id")


def select_fact_columns(scored: DataFrame, id_column: str = "txn_id") -> DataFrame:
    """Select an existing ID column followed by the columns of the compact fact table."""
    return scored.select(
        id_column,
        "step",
        clock.day().alias("day"),
        clock.hour().alias("hour"),
        F.col("txn_type").alias("type_key"),
        "amount",
        "fraud_probability",
        "anomaly_score_norm",
        "risk_score",
        F.col("risk_level").alias("risk_level_key"),
        "predicted_fraud",
        F.col("is_fraud").alias("is_fraud_actual"),
        "name_orig",
        "name_dest",
    )


def additive_aggregates() -> list[Column]:
    """Return aggregates that roll up from any grain to the type dimension and KPI counters."""
    return [
        txn_count(),
        F.count("amount").alias("amount_count"),
        total_amount(),
        fraud_count("frauds"),
        F.count_if(transactions.is_legitimate()).alias("legitimate"),
        F.count_if(is_alert()).alias("alerts"),
        F.count_if(is_critical()).alias("critical_alerts"),
        F.sum(to_hundredths(F.col("risk_score"))).alias("risk_hundredths"),
    ]


def type_dimension(scored: DataFrame) -> DataFrame:
    """Aggregate volume, amount, fraud and mean risk score per raw ``txn_type`` value."""
    return _build_type_dimension(scored.groupBy("txn_type").agg(*additive_aggregates()))


def _build_type_dimension(totals: DataFrame) -> DataFrame:
    amount_count = F.sum("amount_count")
    frauds = F.sum("frauds")
    mean_risk = rounded_ratio(
        F.sum("risk_hundredths"), F.sum("txn_count") * 100, digits=2
    )
    is_high_risk = transactions.standardised_type().isin(*policy.HIGH_RISK_TYPES)
    grouped = totals.dropna(subset="txn_type").groupBy("txn_type")
    return grouped.agg(
        amount_count.alias("transactions"),
        or_zero(F.sum("total_amount")).cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        frauds.alias("frauds"),
        mean_risk.alias("avg_risk"),
        rounded_ratio(frauds * 100, amount_count).alias("fraud_rate_pct"),
        F.when(is_high_risk, "High").otherwise("Standard").alias("monitoring_priority"),
    ).withColumnRenamed("txn_type", "type_key")


def build_risk_dimension(spark: SparkSession) -> DataFrame:
    """Build the dimension of the four risk levels, keyed by name."""
    return build_risk_level_definitions(spark).withColumnRenamed(
        "risk_level", "risk_level_key"
    )


def build_time_dimension(df: DataFrame) -> DataFrame:
    """Build the time dimension, with calendar fields for every hour that has a transaction."""
    steps = df.select("step").dropna().distinct()
    return steps.withColumns(
        {
            "day": clock.day(),
            "hour": clock.hour(),
            "week": clock.week(),
            "period_label": clock.part_of_day(),
        }
    )


def build_origin_dimension(df: DataFrame) -> DataFrame:
    """Build the origin dimension, with activity and flags per sending account."""
    return _build_account_dimension(
        df, "origin", "name_orig", transactions.sender_was_emptied()
    )


def build_destination_dimension(df: DataFrame) -> DataFrame:
    """Build the destination dimension, with activity and flags per receiving account."""
    return _build_account_dimension(
        df, "destination", "name_dest", transactions.receiver_was_empty()
    )


def _build_account_dimension(
    df: DataFrame, role: str, account_column: str, is_empty: Column
) -> DataFrame:
    grouped = df.dropna(subset=account_column).groupBy(
        F.lit(role).alias("role"), F.col(account_column).alias("account")
    )
    return grouped.agg(
        txn_count(),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.max(flag(transactions.is_fraud())).alias("fraud_flag"),
        F.max(flag(is_empty)).alias("empty_flag"),
    ).withColumn("merchant_flag", flag(transactions.is_merchant(F.col("account"))))


def _surrogate_key(prefix: str, column: str) -> Column:
    """Derive a deterministic surrogate key, so the fact table needs no lookup join.

    Unlike a hash, hex encoding cannot collide. It also keeps values distinct in BI tools that
    ignore case and padding when matching keys.
    """
    return F.concat(F.lit(prefix), F.hex(column))


def build_wide_fact(scored: DataFrame) -> DataFrame:
    """Build the fact table of the five-dimension star schema, with balances and both labels."""
    return scored.select(
        F.col("txn_id").cast("string").alias("transaction_id"),
        F.col("step").alias("time_step"),
        _surrogate_key("T", "txn_type").alias("type_id"),
        _surrogate_key("O", "name_orig").alias("origin_customer_id"),
        _surrogate_key("D", "name_dest").alias("destination_customer_id"),
        _surrogate_key("R", "risk_level").alias("risk_level_id"),
        *MONEY_COLUMNS,
        "is_fraud",
        "is_flagged_fraud",
        "fraud_probability",
        "anomaly_score",
        F.col("risk_score").alias("composite_risk_score"),
    )


def build_wide_dimensions(scored: DataFrame) -> dict[str, DataFrame]:
    """Return the dimensions for ``build_wide_fact`` by table name, each with its key first."""
    levels = build_risk_level_definitions(scored.sparkSession)
    return {
        "dim_transaction_type": type_dimension(scored).select(
            _surrogate_key("T", "type_key").alias("type_id"),
            F.col("type_key").alias("transaction_type"),
            "monitoring_priority",
        ),
        "dim_time": build_time_dimension(scored).withColumnRenamed("step", "time_step"),
        "dim_customer_origin": build_origin_dimension(scored).select(
            _surrogate_key("O", "account").alias("origin_customer_id"), "*"
        ),
        "dim_customer_destination": build_destination_dimension(scored).select(
            _surrogate_key("D", "account").alias("destination_customer_id"), "*"
        ),
        "dim_risk_level": levels.select(
            _surrogate_key("R", "risk_level").alias("risk_level_id"), "*"
        ),
    }


def build_compact_dimensions(totals: DataFrame) -> dict[str, DataFrame]:
    """Return the dimensions for ``build_compact_fact`` by table name, each with its key first.

    ``totals`` holds the ``additive_aggregates`` per type and step.
    """
    return {
        "dim_transaction_type": _build_type_dimension(totals),
        "dim_risk_level": build_risk_dimension(totals.sparkSession),
        "dim_date": build_time_dimension(totals).drop("period_label"),
    }


def build_relationships(
    fact_name: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """List the many-to-one relationships to configure in a BI tool, one per dimension."""
    spark = next(iter(dimensions.values())).sparkSession
    rows = [
        (fact_name, name, dimension.columns[0])
        for name, dimension in dimensions.items()
    ]
    return create_local_dataframe(
        spark, rows, "many_side string, one_side string, key_column string"
    )


def compute_measures_by_attribute(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], attributes: Sequence[str]
) -> DataFrame:
    """Aggregate the compact fact table's volume, fraud count and amount by dimension attributes.

    The fact table is pre-aggregated by its foreign keys, so the joins process a few thousand
    rows instead of every transaction. Rows with a null key are kept, with null attributes.
    """
    aggregated = fact.groupBy(
        *[dimension.columns[0] for dimension in dimensions.values()]
    ).agg(
        txn_count(),
        F.count_if(F.col("is_fraud_actual") == 1).alias("fraud_count"),
        total_amount(),
    )
    for dimension in dimensions.values():
        join_key, *non_key_columns = dimension.columns
        selected_columns = [name for name in non_key_columns if name in attributes]
        aggregated = aggregated.join(
            dimension.select(join_key, *selected_columns), join_key, "left"
        )
    totals = aggregated.groupBy(*attributes).agg(
        *sums("txn_count", "fraud_count", "total_amount")
    )
    return totals.withColumn(
        "total_amount", F.col("total_amount").cast(MONEY_TOTAL_TYPE)
    )


def find_key_violations(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Find keys that are missing from their dimension or duplicated in it.

    Each dimension's first column is its primary key, and the fact table has a foreign key of the
    same name. All keys are checked with one fact table scan and one aggregation, which hot keys
    cannot skew.
    """
    keys = {
        name: F.col(dimension.columns[0]).cast("string")
        for name, dimension in dimensions.items()
    }
    foreign_keys = fact.select(*[key.alias(name) for name, key in keys.items()])
    primary_keys = [
        dimension.select(
            F.lit(name).alias("dimension"),
            keys[name].alias("key"),
            F.lit(1).alias("defined"),
        )
        for name, dimension in dimensions.items()
    ]
    return (
        union_by_name(
            [
                foreign_keys.unpivot([], list(keys), "dimension", "key").dropna(),
                *primary_keys,
            ]
        )
        .groupBy("dimension", "key")
        .agg(F.count("defined").alias("dimension_rows"))
        .where(F.col("dimension_rows") != 1)
    )


def _cells(scored: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Compute the per-group sums and counts needed to derive every measure at any coarser grain."""
    fraud_amount = F.when(transactions.is_fraud(), F.col("amount"))
    grouped = scored.withColumn("day", clock.day()).groupBy(*group_columns)
    return grouped.agg(
        txn_count("total_transactions"),
        fraud_count("fraud_transactions"),
        F.count_if(F.col("risk_score") >= policy.HIGH.score_min).alias(
            "high_risk_alerts"
        ),
        F.count_if(is_alert()).alias("high_critical_alerts"),
        F.count_if(is_critical()).alias("critical_alerts"),
        total_amount(),
        F.sum(fraud_amount).alias("fraud_amount"),
        F.count(fraud_amount).alias("fraud_amounts"),
        F.sum(to_hundredths(F.col("risk_score"))).alias("risk_hundredths"),
    )


def _measure_columns() -> list[Column | str]:
    total_transactions = F.col("total_transactions")
    return [
        total_transactions,
        "fraud_transactions",
        percent(F.col("fraud_transactions"), total_transactions).alias(
            "fraud_rate_pct"
        ),
        "high_risk_alerts",
        "high_critical_alerts",
        "critical_alerts",
        F.col("total_amount").cast(MONEY_TOTAL_TYPE),
        ratio(F.col("fraud_amount"), F.col("fraud_amounts")).alias("avg_fraud_amount"),
        ratio(F.col("risk_hundredths"), total_transactions * 100).alias(
            "avg_risk_score"
        ),
    ]


def compute_measures(scored: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute the dashboard measures by ``group_columns``, which may include ``day``."""
    return _cells(scored, group_columns).select(*group_columns, *_measure_columns())


def build_measure_cube(
    scored: DataFrame, filter_columns: Sequence[str] = DASHBOARD_FILTERS
) -> DataFrame:
    """Compute the measures for every subset of ``filter_columns``.

    ``rolled_up`` is the grouping ID, with a bit set for each omitted column. The input is
    pre-aggregated to the finest grain, so the cube expands only those rows, not every transaction.
    """
    aggregated = _cells(scored, filter_columns)
    totals = sums(*aggregated.columns[len(filter_columns) :])
    cube = aggregated.cube(*filter_columns).agg(
        F.grouping_id().cast("int").alias("rolled_up"), *totals
    )
    return cube.select("rolled_up", *filter_columns, *_measure_columns())
