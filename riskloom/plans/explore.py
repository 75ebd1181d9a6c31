"""Export the source tables for the exploratory charts."""

from pyspark.sql import DataFrame

from riskloom.operators import exploration, features
from riskloom.sources.tables import write_csv


def compute_feature_correlations(
    df: DataFrame, high_amount_cutoff: float | None
) -> DataFrame:
    """Compute the correlation matrix of the numeric features and the label."""
    numeric_df = df.select(*features.numeric_features(high_amount_cutoff), "is_fraud")
    return exploration.correlations(numeric_df, numeric_df.columns)


def run(df: DataFrame, high_amount_cutoff: float | None, output: str) -> None:
    """Write the counts by class, type and day, the amount histograms and the correlations."""
    write_csv(exploration.category_counts(df), f"{output}/category_counts")
    write_csv(exploration.amount_histogram(df), f"{output}/amount_histogram")
    write_csv(
        compute_feature_correlations(df, high_amount_cutoff), f"{output}/correlations"
    )
