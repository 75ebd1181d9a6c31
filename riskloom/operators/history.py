"""Enrich transactions with the prior activity of their accounts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.clock import HOURS_PER_DAY
from riskloom.functions.numeric import MONEY_TOTAL_TYPE, flag, or_zero
from riskloom.functions.risk import is_alert
from riskloom.operators.skew import SlicedWindow, prefilter_by_keys, salted_join
from riskloom.sources.records import union_by_name
from riskloom.sources.workspace import materialize

# Key columns and history metrics for each party to an alert.
_PARTY_SPECS = {
    "sender": (["name_orig"], ["txns", "alerts", "amount"]),
    "receiver": (["name_dest"], ["txns", "alerts", "amount", "senders"]),
    "pair": (["name_orig", "name_dest"], ["txns"]),
}


def build_alert_histories(scored: DataFrame) -> DataFrame:
    """Return each alert with prior activity totals for its sender, receiver and account pair.

    Prior means a lower ``txn_id``. A metric is null if any of its key columns is null in the alert.
    Instead of being joined to their histories, alerts are unioned in as probe rows with no measures
    and read their values from one running sum, which stays distributed even for skewed accounts.
    """
    alert_cols = ["txn_id", "name_orig", "name_dest", "amount", "risk_score"]
    alerts = materialize(scored.where(is_alert()).select(*alert_cols), "drill-through")
    with_measures = scored.withColumns({"txns": F.lit(1), "alerts": flag(is_alert())})

    def to_events(df: DataFrame, party: str, *measures: str) -> DataFrame:
        keys, _ = _PARTY_SPECS[party]
        tag_cols = F.lit(party).alias("party"), F.lit(bool(measures)).alias(
            "is_history"
        )
        return df.dropna(subset=keys).select(*tag_cols, *keys, "txn_id", *measures)

    sent, received = (
        prefilter_by_keys(with_measures, alerts, [key])
        for key in ("name_orig", "name_dest")
    )
    pairs = received.dropna(subset="name_orig").groupBy("name_orig", "name_dest")
    first_pair_txns = pairs.agg(
        F.min("txn_id").alias("txn_id"), F.lit(1).alias("senders")
    )
    timeline = union_by_name(
        [
            to_events(sent, "sender", "txns", "alerts", "amount"),
            to_events(received, "receiver", "txns", "alerts", "amount"),
            to_events(first_pair_txns, "receiver", "senders"),
            to_events(
                prefilter_by_keys(with_measures, alerts, ["name_orig", "name_dest"]),
                "pair",
                "txns",
            ),
            *[to_events(alerts, party) for party in _PARTY_SPECS],
        ]
    )
    window = SlicedWindow(
        timeline,
        ["party", "name_orig", "name_dest"],
        [F.col("txn_id"), F.col("is_history")],
    )
    totals = window.running_sums(
        **{f"{name}_before": name for name in _PARTY_SPECS["receiver"][1]}
    )

    def party_metric(party: str, name: str) -> Column:
        value = F.max(F.when(F.col("party") == party, or_zero(F.col(f"{name}_before"))))
        return value.cast(MONEY_TOTAL_TYPE if name == "amount" else "long").alias(
            f"{party}_{name}"
        )

    metrics = [
        party_metric(party, name)
        for party, (_, names) in _PARTY_SPECS.items()
        for name in names
    ]
    alert_metrics = totals.where(~F.col("is_history")).groupBy("txn_id").agg(*metrics)
    return alerts.join(alert_metrics, "txn_id", "left")


def find_transfer_funded_cash_outs(
    clean: DataFrame, within_hours: int = HOURS_PER_DAY
) -> DataFrame:
    """Return cash-outs from accounts that received transfers in the lookback window.

    The window includes the cash-out's own hour. Each row has the count and sum of those transfers
    and details of the latest one. The window runs over one row per account and hour, which avoids
    joining individual transfers to cash-outs.
    """
    is_cash_out = F.col("txn_type") == "CASH_OUT"
    is_transfer = (F.col("txn_type") == "TRANSFER") & (
        F.col("name_orig") != F.col("name_dest")
    )
    relevant = clean.where(is_cash_out | is_transfer).dropna(
        subset=["step", "name_orig"]
    )
    txns = materialize(
        relevant.select(
            "txn_id",
            "step",
            "name_orig",
            "amount",
            is_cash_out.alias("is_cash_out"),
            F.when(is_cash_out, F.col("name_orig"))
            .otherwise(F.col("name_dest"))
            .alias("account"),
        ),
        "cash-outs",
    )

    def when_transfer(value: Column) -> Column:
        return F.when(~F.col("is_cash_out"), value)

    account_window = Window.partitionBy("account").orderBy(F.col("step").cast("long"))
    lookback_window = account_window.rangeBetween(-within_hours, 0)
    hourly_totals = txns.groupBy("account", "step").agg(
        F.max("is_cash_out").alias("has_cash_out"),
        F.count_if(~F.col("is_cash_out")).alias("transfers"),
        F.sum(when_transfer(F.col("amount"))).alias("received"),
        F.max(when_transfer(F.struct("step", "txn_id", "name_orig"))).alias("latest"),
    )
    funded_hours = hourly_totals.select(
        "account",
        "step",
        "has_cash_out",
        F.sum("transfers").over(lookback_window).alias("transfer_count"),
        F.sum("received")
        .over(lookback_window)
        .cast(MONEY_TOTAL_TYPE)
        .alias("transferred_amount"),
        F.max("latest").over(lookback_window).alias("latest"),
    ).where("has_cash_out AND transfer_count > 0")
    return salted_join(
        txns.where("is_cash_out"), funded_hours, ["account", "step"], "txn_id"
    ).select(
        "txn_id",
        "step",
        "name_orig",
        "amount",
        "transfer_count",
        "transferred_amount",
        F.col("latest.txn_id").alias("last_transfer_id"),
        F.col("latest.name_orig").alias("last_sender"),
        (F.col("step") - F.col("latest.step")).alias("hours_apart"),
    )
