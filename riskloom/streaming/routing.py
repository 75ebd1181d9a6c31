"""Score streaming transactions and route each one to its alert tier."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom import policy
from riskloom.functions.risk import route
from riskloom.models.bundle import ModelBundle
from riskloom.operators.risk import add_risk_columns
from riskloom.sources.tables import read_or_empty
from riskloom.streaming import runtime
from riskloom.streaming.copies import deduplicate_stream
from riskloom.streaming.runtime import AVAILABLE_NOW_TRIGGER, Trigger

SCORED_FEED = "scored_feed"
LIVE_ALERTS = "live_alert_queue"

_ROUTES_SCHEMA = (
    "txn_id bigint, is_fraud int, fraud_probability double, anomaly_score_norm double, "
    "risk_score double, route string"
)


def score_and_route(models: ModelBundle, df: DataFrame) -> DataFrame:
    """Add both model scores, the risk columns (scaled to the training range) and ``route``."""
    scored_df = add_risk_columns(models.score(df), models.anomaly_range)
    return scored_df.withColumn("route", route(F.col("risk_score")))


def start_routing(
    feed: DataFrame,
    model_dir: str,
    output_dir: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Append each transaction to ``scored_feed`` exactly once and queue critical or high alerts."""
    spark = feed.sparkSession
    path = f"{output_dir}/{SCORED_FEED}"
    models = ModelBundle.load(spark, model_dir)
    if not (models.forest and models.detector and models.anomaly_range):
        raise ValueError(
            f"routing needs both models and their anomaly range, which {model_dir} lacks"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = runtime.write_batch(
            spark, score_and_route(models, batch_df), path, batch_id
        )
        alerts_df = scored_df.where(
            F.col("route").isin(policy.CRITICAL.route, policy.HIGH.route)
        )
        runtime.write_batch(spark, alerts_df, f"{output_dir}/{LIVE_ALERTS}", batch_id)

    return runtime.start_foreach_batch_query(
        deduplicate_stream(feed, ["txn_id"]), path, process_batch, trigger
    )


def read_routes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the scores and route of every transaction processed by ``start_routing`` so far."""
    return read_or_empty(spark, f"{output_dir}/{SCORED_FEED}", _ROUTES_SCHEMA)
