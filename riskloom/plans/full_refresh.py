"""Resumable end-to-end job that builds the star schema, alert queue and report from the raw log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.settings import DEFAULT_SETTINGS, ModelSettings
from riskloom.operators import kpis, thresholds, validation
from riskloom.plans import clean_table, reports, star_export, training, tuning
from riskloom.plans.progress import StageTracker, compute_fingerprint
from riskloom.policy import DEFAULT_COSTS, Costs
from riskloom.sources import schemas
from riskloom.sources.inputs import read_with_schema, read_transactions
from riskloom.sources.records import read_record, count_rows_by_table, write_record
from riskloom.sources.tables import CSV_DIALECT

_PARQUET_TABLES = (
    clean_table.CLEAN_TABLE,
    training.SCORED_TABLE,
    star_export.FACT_TABLE,
    "dim_transaction_type",
    "dim_date",
    "dim_risk_level",
    star_export.KPI_TABLE,
)
_CSV_TABLES = (training.TOP_RISK_TABLE, tuning.SWEEP_TABLE)


def run(
    spark: SparkSession,
    source: str,
    output: str,
    source_format: str = "parquet",
    settings: ModelSettings = DEFAULT_SETTINGS,
    costs: Costs = DEFAULT_COSTS,
) -> DataFrame:
    """Run the stages not yet marked complete in ``output`` and return row counts per table.

    A stage is marked complete only after all its tables are written, and downstream stages read
    only from completed stages, so they never see partial output. Rerunning the same command
    resumes the job; if the input files or settings have changed, every stage is rerun.
    """
    raw = read_transactions(spark, source, source_format)
    tracker = StageTracker(
        spark, f"{output}/progress", f"{compute_fingerprint(raw)} {settings} {costs}"
    )

    def read_scored() -> DataFrame:
        return read_with_schema(
            spark, f"{output}/{training.SCORED_TABLE}", schemas.SCORED_TRANSACTIONS
        )

    def validate() -> None:
        clean_table.validate(raw, f"{output}/validation")
        write_record(
            validation.compute_load_counters(raw), f"{output}/validation/load_counters"
        )

    def export_star() -> None:
        holdout_metrics = read_record(
            spark, f"{output}/{training.METRICS_DIR}", kpis.METRICS_SCHEMA
        )
        recommendation = thresholds.flatten_rules(tuning.read_rules(spark, output))
        scored = read_scored()
        kpi_cards = kpis.build_kpi_cards(
            kpis.compute_portfolio_counters(scored), holdout_metrics, recommendation
        )
        star_export.export_compact(scored, output, kpi_cards)

    tracker.run(validate=validate, clean=lambda: clean_table.build(raw, output))
    tracker.run(train=lambda: training.run(raw, output, settings))
    tracker.run(
        tune=lambda: tuning.run(read_scored(), output, costs),
        alerts=lambda: reports.publish_alert_queue(read_scored(), output),
    )
    tracker.run(
        star=export_star, report=lambda: reports.write_executive_report(spark, output)
    )
    return _count_table_rows(spark, output)


def _count_table_rows(spark: SparkSession, output: str) -> DataFrame:
    tables = {name: spark.read.parquet(f"{output}/{name}") for name in _PARQUET_TABLES}
    for name in _CSV_TABLES:
        tables[name] = spark.read.options(**CSV_DIALECT).csv(
            f"{output}/csv/{name}", multiLine=True
        )
    tables[tuning.ALERT_RULES_DIR] = tuning.read_rules(spark, output)
    return count_rows_by_table(tables, "table_name")
