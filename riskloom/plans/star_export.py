"""Export of risk-scored transactions as star schemas for BI tools."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.operators import evaluation, kpis, star, thresholds
from riskloom.sources.tables import publish_table, write_table
from riskloom.sources.workspace import materialize

FACT_TABLE = "fact_transactions"
WIDE_FACT_TABLE = "fact_transactions_scored"
KPI_TABLE = "kpi_measures"
RELATIONSHIPS_TABLE = "relationships"


class ReferentialIntegrityError(RuntimeError):
    """Raised when joining a fact table to its dimensions would drop or duplicate rows."""


def compute_kpis(scored_df: DataFrame) -> DataFrame:
    """Build the KPI cards, deriving model quality and the threshold from the scored rows."""
    return _build_kpis_from_totals(*_materialize_totals(scored_df))


def export_compact(
    scored_df: DataFrame, output: str, kpi_cards_df: DataFrame | None = None
) -> DataFrame:
    """Publish and return the fact table, also writing three dimensions and the KPIs.

    All tables are written as both Parquet and CSV.
    """

    def publish_small_tables() -> dict[str, DataFrame]:
        type_step_df, probability_df = _materialize_totals(scored_df)
        dimensions = star.build_compact_dimensions(type_step_df)
        tables = {
            RELATIONSHIPS_TABLE: star.build_relationships(FACT_TABLE, dimensions),
            **dimensions,
        }
        written_tables, _ = run_concurrently(
            scored_df.sparkSession,
            lambda: _write_all(
                tables, lambda df, name: publish_table(df, output, name)
            ),
            lambda: publish_table(
                (
                    _build_kpis_from_totals(type_step_df, probability_df)
                    if kpi_cards_df is None
                    else kpi_cards_df
                ),
                output,
                KPI_TABLE,
            ),
        )
        return {name: written_tables[name] for name in dimensions}

    fact_df, dimensions = run_concurrently(
        scored_df.sparkSession,
        lambda: publish_table(star.build_compact_fact(scored_df), output, FACT_TABLE),
        publish_small_tables,
    )
    check_keys(fact_df, dimensions)
    return fact_df


def export_wide(scored_df: DataFrame, output: str) -> DataFrame:
    """Write the wide fact table and its five dimensions as Parquet; return the fact table."""
    tables = {
        WIDE_FACT_TABLE: star.build_wide_fact(scored_df),
        **star.build_wide_dimensions(scored_df),
    }
    written_tables = _write_all(
        tables, lambda df, name: write_table(df, f"{output}/{name}")
    )
    fact_df = written_tables.pop(WIDE_FACT_TABLE)
    check_keys(fact_df, written_tables)
    return fact_df


def export_accounts(txns_df: DataFrame, output: str) -> DataFrame:
    """Write only the origin and destination dimensions; return their union."""
    tables = {
        "dim_origin": star.build_origin_dimension(txns_df),
        "dim_destination": star.build_destination_dimension(txns_df),
    }
    origins_df, destinations_df = _write_all(
        tables, lambda df, name: write_table(df, f"{output}/{name}")
    ).values()
    return origins_df.union(destinations_df)


def check_keys(fact_df: DataFrame, dimensions: Mapping[str, DataFrame]) -> None:
    """Raise ``ReferentialIntegrityError`` unless every key matches exactly one dimension row."""
    if violations := star.find_key_violations(fact_df, dimensions).take(5):
        raise ReferentialIntegrityError(
            f"keys without exactly one dimension row, for example {violations}"
        )


def _materialize_totals(scored_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize additive totals by (type, step) and by fraud probability in a single scan."""
    grouping_sets = [["txn_type", "step"], ["fraud_probability"]]
    grouped = scored_df.groupingSets(
        grouping_sets, "txn_type", "step", "fraud_probability"
    )
    is_by_probability = (F.grouping("step") == 1).alias("by_probability")
    totals_df = materialize(
        grouped.agg(is_by_probability, *star.additive_aggregates()), "star-totals"
    )
    return totals_df.where(~F.col("by_probability")), totals_df.where("by_probability")


def _build_kpis_from_totals(
    type_step_df: DataFrame, probability_df: DataFrame
) -> DataFrame:
    quality_df = kpis.compute_quality_from_curve(
        evaluation.score_curve(probability_df, evaluation.CLASSIFIER_SCORE_COLUMNS)
    )
    recommendation_df = thresholds.recommend_threshold(
        thresholds.sweep_thresholds_from_counts(probability_df)
    )
    return kpis.build_kpi_cards(
        kpis.compute_counters_from_totals(type_step_df), quality_df, recommendation_df
    )


def _write_all(
    tables: Mapping[str, DataFrame], write_fn: Callable[[DataFrame, str], DataFrame]
) -> dict[str, DataFrame]:
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *[partial(write_fn, df, name) for name, df in tables.items()]
            ),
        )
    )
