"""Publish tables to the Spark catalog so analysts can query them with SQL."""

from pyspark.sql import DataFrame

from riskloom.sources import files

# A Parquet row group cannot be split across tasks, so its size limits scan parallelism.
ROWS_PER_ROW_GROUP = 100_000


def publish_table(df: DataFrame, table_name: str, folder: str) -> DataFrame:
    """Write ``df`` as a new version in ``folder`` and point external table ``table_name`` at it.

    Queries see the previous version until the write completes. No files are deleted.
    """
    spark = df.sparkSession
    path = files.get_next_version_path(spark, folder)
    df.write.option("parquet.block.row.count.limit", ROWS_PER_ROW_GROUP).parquet(path)
    location = files.qualify_path(spark, path)
    if spark.catalog.tableExists(table_name):
        spark.sql(
            "ALTER TABLE IDENTIFIER({name}) SET LOCATION {to}",
            name=table_name,
            to=location,
        )
    else:
        spark.catalog.createTable(
            table_name, location, "parquet", df.schema.toNullable()
        )
    return spark.table(table_name)
