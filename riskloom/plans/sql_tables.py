"""Publishing of raw and clean transactions as catalog tables for SQL users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators import cleaning
from riskloom.operators.profiling import profile_table
from riskloom.sources import files, schemas
from riskloom.sources.catalog import publish_table
from riskloom.sources.records import union_by_name
from riskloom.sources.tables import enforce_schema


def publish(raw_df: DataFrame, namespace: str, location: str) -> DataFrame:
    """Replace ``transactions`` and ``transactions_clean`` in a namespace of the session's catalog.

    Both are stored under ``location``, with the public column names. Returns a profile of every
    column as SQL users will find it.
    """
    spark = raw_df.sparkSession
    typed_df = enforce_schema(raw_df, schemas.TXN_LOG)
    spark.sql(
        "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER({namespace}) LOCATION {location}",
        namespace=namespace,
        location=files.qualify_path(spark, location),
    )

    def publish_and_profile(name: str, df: DataFrame) -> DataFrame:
        renamed_df = df.withColumnsRenamed(schemas.SOURCE_COLUMN_NAMES)
        qualified_name = f"{namespace}.{name}"
        publish_table(renamed_df, qualified_name, f"{location}/{name}")
        return profile_table(spark, qualified_name).select(
            F.lit(name).alias("table_name"), "*"
        )

    profiles = run_concurrently(
        spark,
        lambda: publish_and_profile("transactions", typed_df),
        lambda: publish_and_profile("transactions_clean", cleaning.clean(typed_df)),
    )
    return union_by_name(profiles)
