"""Exact statistics for every column of a table, computed in a single scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    NumericType,
    StructField,
)

from riskloom.functions.numeric import MONEY_TOTAL_TYPE
from riskloom.sources.records import create_local_dataframe

SPLIT_SIZE = "4m"
# Spark stores decimals up to this precision in a long; wider ones take three times the space.
_COMPACT_DIGITS = 18


def profile_table(spark: SparkSession, name: str) -> DataFrame:
    """Eagerly compute the ``column_profile`` of a catalog table, using small tasks.

    Each task holds an entry per distinct value of every column, which takes many times the size
    of its input. The profile therefore runs in a separate session with small input splits and one
    shuffle partition per split, capped at the caller's partition count times the column count.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_SIZE)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", SPLIT_SIZE)

    df = session.table(name)
    base_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partitions = min(
        max(df.rdd.getNumPartitions(), base_partitions),
        base_partitions * len(df.columns),
    )
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    profile = column_profile(df)
    return create_local_dataframe(spark, profile.collect(), profile.schema)


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, row, null and distinct counts, and numeric min and max."""
    needs_wide_decimal = any(_needs_wide_decimal(field.dataType) for field in df.schema)
    decimal_type = (
        MONEY_TOTAL_TYPE if needs_wide_decimal else DecimalType(_COMPACT_DIGITS, 2)
    )

    def to_cell_struct(field: StructField) -> Column:
        is_numeric = F.lit(isinstance(field.dataType, NumericType))
        value = df[field.name]
        is_integral = F.lit(isinstance(field.dataType, IntegralType))
        return F.struct(
            F.lit(df.columns.index(field.name) + 1).alias("position"),
            F.when(is_integral, value).cast("long").alias("whole"),
            F.when(is_numeric & ~is_integral, value)
            .cast(decimal_type)
            .alias("decimal"),
            F.when(~is_numeric, value).cast("string").alias("text"),
        )

    cells = df.select(F.inline(F.array(*map(to_cell_struct, df.schema))))
    value_counts = cells.groupBy(cells.columns).count()
    is_null = F.isnull("whole") & F.isnull("decimal") & F.isnull("text")
    stats = value_counts.groupBy("position").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(is_null, F.col("count"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.coalesce(F.min("whole"), F.min("decimal"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("min_value"),
        F.coalesce(F.max("whole"), F.max("decimal"))
        .cast(MONEY_TOTAL_TYPE)
        .alias("max_value"),
    )
    positions = [(name, position) for position, name in enumerate(df.columns, start=1)]
    columns_df = create_local_dataframe(
        df.sparkSession, positions, "column_name string, position int"
    )
    profile = columns_df.join(F.broadcast(stats), "position", "left")
    count_cols = ["row_count", "null_count", "distinct_count"]
    return profile.select("column_name", *stats.columns).fillna(0, count_cols)


def _needs_wide_decimal(kind: DataType) -> bool:
    if isinstance(kind, DecimalType):
        return kind.precision > _COMPACT_DIGITS or kind.scale != 2
    return isinstance(kind, NumericType) and not isinstance(kind, IntegralType)
