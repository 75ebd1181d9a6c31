"""Command-line interface with one subcommand per job.

Each job is a function that takes a SparkSession and its options. Parameters without a default
become positional arguments, the rest become ``--options``, and the docstring is the help text.
"""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.settings import ModelSettings
from riskloom.operators.risk import select_alerts, add_risk_columns
from riskloom.plans import (
    audit_export,
    clean_table,
    full_refresh,
    governance,
    reports,
    scoring,
    sql_tables,
    star_export,
    training,
    tuning,
)
from riskloom.plans.dashboard_refresh import DashboardSummary
from riskloom.plans.incremental_clean import IncrementalCleanTable
from riskloom.plans.ingest import LandingZone
from riskloom.plans.tracker import InvestigationTracker
from riskloom.policy import DEFAULT_COSTS, Costs
from riskloom.session import build_session
from riskloom.sources import inputs
from riskloom.sources.inputs import (
    SUPPORTED_FORMATS,
    read_with_schema,
    read_scores,
    read_transactions,
)
from riskloom.sources.schemas import CASE_EDITS, TXN_FEED
from riskloom.streaming import case_status, monitoring, round_trips, routing
from riskloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger, read_stream

_OPTION_HELP = {
    "source": "the raw transactions",
    "scores": "a score log, or the scored transactions of a training run",
    "source_format": f"how the input is stored: {', '.join(SUPPORTED_FORMATS)}",
    "csv_files": "a file, folder or pattern of landed CSV files",
    "feed": "the folder of the transaction feed's Parquet files",
    "edits": "the folder of the analysts' edits, as Parquet",
    "models": "a folder of saved models",
    "namespace": "the catalog namespace that gets the tables",
    "output": "the folder to write to",
    "legitimate_share": "the share of legitimate training rows that the classifier learns from",
    "missed_fraud_cost": "dollars lost per missed fraud",
    "false_alarm_cost": "dollars spent per false alarm",
    "since": "leave the summary of scoring runs before this date (YYYY-MM-DD) as it is",
    "every": "keep running at this interval, such as '1 minute'; otherwise stop when caught up",
}


def preview(spark, source, source_format="parquet"):
    """Show the first ten transactions using the declared schema."""
    return inputs.preview(read_transactions(spark, source, source_format))


def ingest(spark, csv_files, output):
    """Load CSV files into the raw table, mapping columns by header, and quarantine invalid data."""
    landing_zone = LandingZone(spark, output)
    landing_zone.load(csv_files)
    return landing_zone.load_record().orderBy(
        F.desc("status"), F.desc("rejected_rows"), "file_name"
    )


def validate(spark, source, output, source_format="parquet"):
    """Report all failed data quality checks."""
    clean_table.validate(read_transactions(spark, source, source_format), output)


def clean(spark, source, output, source_format="parquet"):
    """Build the clean table and its data quality findings."""
    clean_table.build(read_transactions(spark, source, source_format), output)


def publish(spark, source, namespace, output, source_format="parquet"):
    """Publish the raw and clean transactions as catalog tables, and profile their columns."""
    return sql_tables.publish(
        read_transactions(spark, source, source_format), namespace, output
    )


def merge(spark, source, feed, output, source_format="parquet"):
    """Update the clean table incrementally: load the history once, then merge feed batches."""
    table = IncrementalCleanTable(spark, output)
    table.load_history(read_transactions(spark, source, source_format))
    table.merge_feed(read_with_schema(spark, feed, TXN_FEED))


def audit(spark, source, output, source_format="parquet"):
    """Export the results of all monitoring queries."""
    return audit_export.run(read_transactions(spark, source, source_format), output)


def train(spark, source, output, source_format="parquet", legitimate_share=1.0):
    """Train both models, score every transaction, and save the models and reports."""
    settings = ModelSettings(legitimate_share=legitimate_share)
    return training.run(
        read_transactions(spark, source, source_format), output, settings
    ).metrics


def backtest(spark, source, output, source_format="parquet"):
    """Run out-of-time validation on the classifier."""
    governance.validate_out_of_time(
        read_transactions(spark, source, source_format), output
    )


def retrain(spark, scores, edits, feed, output, source_format="parquet"):
    """Retrain the classifier on analyst feedback and use it to score the feed."""
    governance.retrain_with_feedback(
        read_scores(spark, scores, source_format),
        read_with_schema(spark, edits, CASE_EDITS),
        read_with_schema(spark, feed, TXN_FEED),
        output,
    )


def score(spark, source, models, output, source_format="parquet"):
    """Score new transactions with saved models."""
    scoring.score_batch(read_transactions(spark, source, source_format), models, output)


def tune(
    spark,
    scores,
    output,
    source_format="parquet",
    missed_fraud_cost=DEFAULT_COSTS.missed_fraud,
    false_alarm_cost=DEFAULT_COSTS.false_alarm,
):
    """Find the lowest-cost alert threshold and publish the alert rules."""
    costs = Costs(missed_fraud_cost, false_alarm_cost)
    return tuning.run(read_scores(spark, scores, source_format), output, costs)


def star(spark, scores, output, source_format="parquet"):
    """Export the compact and five-dimension star schemas."""
    scored_df = add_risk_columns(read_scores(spark, scores, source_format))
    star_export.export_compact(scored_df, f"{output}/compact")
    star_export.export_wide(scored_df, f"{output}/wide")


def queue(spark, scores, output, source_format="parquet"):
    """Publish the alert queue."""
    reports.publish_alert_queue(
        add_risk_columns(read_scores(spark, scores, source_format)), output
    )


def track(spark, scores, edits, output, source_format="parquet"):
    """Open cases for new alerts and merge a batch of edits into the tracker."""
    tracker = InvestigationTracker(spark, output)
    tracker.open_cases(
        select_alerts(add_risk_columns(read_scores(spark, scores, source_format)))
    )
    tracker.merge(read_with_schema(spark, edits, CASE_EDITS))


def dashboard(spark, scores, output, source_format="parquet", since=""):
    """Refresh the daily summary and weekly model metrics from a score log."""
    scores_df = read_scores(spark, scores, source_format)
    start_date = date.fromisoformat(since) if since else None
    DashboardSummary(spark, f"{output}/daily_summary").refresh(scores_df, start_date)
    governance.update_metrics_history(scores_df, f"{output}/model_metrics")


def report(spark, output):
    """Write the executive report's figures from the metrics and rules stored in a directory."""
    return reports.write_executive_report(spark, output).get("headline")


def refresh(spark, source, output, source_format="parquet", legitimate_share=1.0):
    """Run or resume the full pipeline, from the raw log to the star schema and alert queue."""
    settings = ModelSettings(legitimate_share=legitimate_share)
    return full_refresh.run(spark, source, output, source_format, settings)


def watch(spark, source, feed, output, source_format="parquet", every=""):
    """Clean the transaction stream and raise structuring, spike and round-trip alerts."""
    history_df = read_transactions(spark, source, source_format)
    stream_df = read_stream(spark, feed, TXN_FEED)
    trigger = _trigger(every)
    active_queries = [
        monitoring.start_cleaning(stream_df, f"{output}/clean_feed", trigger),
        monitoring.start_hourly_volume(stream_df, f"{output}/hourly_volume", trigger),
        monitoring.start_structuring_alerts(
            stream_df, f"{output}/structuring_alerts", trigger
        ),
        monitoring.start_spike_alerts(
            stream_df, history_df, f"{output}/amount_spikes", trigger
        ),
        round_trips.start_round_trips(stream_df, f"{output}/round_trips", trigger),
    ]
    # Poll each query with a one-second timeout so that a failure in any of them is raised.
    while active_queries:
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]


def route(spark, feed, models, output, every=""):
    """Score the transaction stream with saved models and route each transaction to its tier."""
    stream_df = read_stream(spark, feed, TXN_FEED)
    routing.start_routing(stream_df, models, output, _trigger(every)).awaitTermination()


def follow(spark, edits, output, every=""):
    """Update each case's status from the stream of edits."""
    stream_df = read_stream(spark, edits, CASE_EDITS)
    path = f"{output}/case_status"
    case_status.start_case_status(stream_df, path, _trigger(every)).awaitTermination()


TRANSACTION_LOG_JOBS = (preview, ingest, validate, clean, publish, merge, audit)
MODEL_JOBS = (train, backtest, retrain, score, tune, refresh)
REPORTING_JOBS = (star, queue, track, dashboard, report)
STREAMING_JOBS = (watch, route, follow)


def _trigger(every: str) -> Trigger:
    return {"processingTime": every} if every else AVAILABLE_NOW_TRIGGER


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Transaction risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in (*TRANSACTION_LOG_JOBS, *MODEL_JOBS, *REPORTING_JOBS, *STREAMING_JOBS):
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        _, *params = inspect.signature(job).parameters.values()
        for param in params:
            help_text = _OPTION_HELP[param.name]
            if param.default is param.empty:
                subparser.add_argument(param.name, help=help_text)
            else:
                flag = "--" + param.name.replace("_", "-")
                arg_type = type(param.default)
                subparser.add_argument(
                    flag, type=arg_type, default=param.default, help=help_text
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its summary DataFrame, if any."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    summary = job(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(summary, DataFrame):
        summary.show(50, truncate=False)
