"""Top-k ranking."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, *order_by: Column) -> DataFrame:
    """Return the top ``k`` rows with a leading ``rank`` column. ``order_by`` must have no ties.

    Each task keeps only its local top ``k``, so the window processes just the final ``k`` rows.
    """
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("rank"), *df.columns
    )
