"""Monitoring rules and volume reports, each computed directly from the raw log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning, monitoring
from riskloom.operators.skew import prefilter_by_keys
from riskloom.queries.inputs import CLEAN_CTE, FRAUD_COUNT_SQL, load_clean_log
from riskloom.sources.tables import load, publish_table
from riskloom.sources.workspace import new_scratch_path


def large_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions above the reporting threshold."""
    return monitoring.large_transactions(load_clean_log(spark, data_dir))


LARGE_TRANSACTIONS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE amount > 200000"


def large_high_risk_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transfers and cash-outs above the reporting threshold."""
    return monitoring.find_large_high_risk_transactions(load_clean_log(spark, data_dir))


LARGE_HIGH_RISK_TRANSACTIONS_SQL = (
    f"{LARGE_TRANSACTIONS_SQL} AND suspicious_type_flag = 1"
)


def top_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 transactions by amount."""
    return monitoring.top_amounts(
        cleaning.clean_largest(load(spark, data_dir, "txn_log"), 10), 10
    )


TOP_AMOUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY amount DESC, txn_id)::INT AS rank, *
FROM clean WHERE amount IS NOT NULL QUALIFY rank <= 10
"""


def high_risk_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions for each high-risk transaction type."""
    return monitoring.count_high_risk_types(load_clean_log(spark, data_dir))


HIGH_RISK_TYPE_COUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT txn_type, count(*) AS txn_count FROM clean WHERE suspicious_type_flag = 1 GROUP BY ALL
"""


def structuring_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders with over five transactions in a day totalling above the reporting threshold."""
    return monitoring.structuring_days(load_clean_log(spark, data_dir))


STRUCTURING_DAYS_SQL = f"""
WITH {CLEAN_CTE}
SELECT name_orig, day, count(*) AS txn_count, sum(amount)::DECIMAL(25,2) AS total_amount
FROM clean GROUP BY ALL HAVING txn_count > 5 AND total_amount > 200000
"""


def repeated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sender-receiver pairs with more than 10 transactions."""
    return monitoring.repeated_pairs(load_clean_log(spark, data_dir))


REPEATED_PAIRS_SQL = f"""
WITH {CLEAN_CTE}
SELECT name_orig, name_dest, count(*) AS transfer_count
FROM clean GROUP BY ALL HAVING transfer_count > 10
"""


def circular_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with transactions in both directions."""
    return monitoring.circular_pairs(load_clean_log(spark, data_dir))


CIRCULAR_PAIRS_SQL = f"""
WITH {CLEAN_CTE}, pairs AS (SELECT name_orig, name_dest, count(*) AS n FROM clean GROUP BY ALL)
SELECT there.name_orig, there.name_dest, there.n AS forward_count, back.n AS reverse_count,
    there.n * back.n AS match_count
FROM pairs there
JOIN pairs back ON there.name_orig = back.name_dest AND there.name_dest = back.name_orig
"""


def top_money_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sender-receiver pairs by total amount."""
    return monitoring.top_money_flows(load_clean_log(spark, data_dir))


TOP_MONEY_FLOWS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY sum(amount) DESC, name_orig, name_dest)::INT AS rank,
    name_orig, name_dest, sum(amount)::DECIMAL(25,2) AS total_amount
FROM clean WHERE amount IS NOT NULL GROUP BY name_orig, name_dest QUALIFY rank <= 10
"""


def busiest_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 senders by transaction count."""
    return monitoring.busiest_senders(load_clean_log(spark, data_dir))


BUSIEST_SENDERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, name_orig)::INT AS rank,
    name_orig, count(*) AS txn_count
FROM clean GROUP BY name_orig QUALIFY rank <= 10
"""


def top_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 receivers by transaction count."""
    return monitoring.top_receivers(load_clean_log(spark, data_dir))


TOP_RECEIVERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, name_dest)::INT AS rank,
    name_dest, count(*) AS received_count
FROM clean GROUP BY name_dest QUALIFY rank <= 10
"""


def top_fraud_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 senders by fraud count."""
    return monitoring.top_fraud_senders(load_clean_log(spark, data_dir))


TOP_FRAUD_SENDERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY {FRAUD_COUNT_SQL} DESC, name_orig)::INT AS rank,
    name_orig, {FRAUD_COUNT_SQL} AS fraud_count
FROM clean GROUP BY name_orig QUALIFY rank <= 10
"""


def peak_fraud_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hourly steps by fraud count."""
    return monitoring.peak_fraud_hours(load_clean_log(spark, data_dir))


PEAK_FRAUD_HOURS_SQL = f"""
WITH {CLEAN_CTE}
SELECT row_number() OVER (ORDER BY {FRAUD_COUNT_SQL} DESC, step)::INT AS rank,
    step, {FRAUD_COUNT_SQL} AS fraud_count
FROM clean GROUP BY step QUALIFY rank <= 10
"""


def sender_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full transaction rows with a sender balance discrepancy above $1."""
    return monitoring.find_sender_mismatches(load_clean_log(spark, data_dir))


SENDER_MISMATCHES_SQL = (
    f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE abs(balance_error) > 1"
)


def receiver_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full transaction rows with a receiver balance discrepancy above $1."""
    return monitoring.find_receiver_mismatches(load_clean_log(spark, data_dir))


RECEIVER_MISMATCHES_SQL = (
    f"WITH {CLEAN_CTE} SELECT * FROM clean WHERE abs(dest_balance_error) > 1"
)


def balance_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exception report of sender and receiver balance mismatches."""
    return monitoring.balance_exceptions(load_clean_log(spark, data_dir))


BALANCE_EXCEPTIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT txn_id, 'sender' AS side, name_orig AS account, step, txn_type, amount,
    balance_error AS error_amount
FROM clean WHERE abs(balance_error) > 1
UNION ALL
SELECT txn_id, 'receiver', name_dest, step, txn_type, amount, dest_balance_error
FROM clean WHERE abs(dest_balance_error) > 1
"""


def sender_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count balance mismatches per sender."""
    return monitoring.sender_error_counts(load_clean_log(spark, data_dir))


SENDER_ERROR_COUNTS_SQL = f"""
SELECT name_orig, count(*) AS error_count FROM ({SENDER_MISMATCHES_SQL}) GROUP BY ALL
"""


def sender_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the basic and advanced rule-based risk scores for each sender."""
    return monitoring.sender_risk_scores(load_clean_log(spark, data_dir))


SENDER_RISK_SCORES_SQL = f"""
WITH {CLEAN_CTE}
SELECT name_orig,
    2 * count(*) FILTER (amount > 200000)
        + count(*) FILTER (amount > 100000 AND amount <= 200000) AS basic_score,
    count(*) FILTER (amount > 200000) + count(*) FILTER (suspicious_type_flag = 1) AS advanced_score
FROM clean GROUP BY ALL
"""


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume, fraud count, fraud rate and average amount per transaction type."""
    return monitoring.fraud_by_type(load_clean_log(spark, data_dir))


FRAUD_BY_TYPE_SQL = f"""
WITH {CLEAN_CTE}
SELECT txn_type, suspicious_type_flag, count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count,
    100 * fraud_count / txn_count AS fraud_rate,
    (floor((sum(amount) * 100)::BIGINT / count(amount) + 0.5) / 100)::DECIMAL(15,2) AS avg_amount
FROM clean GROUP BY txn_type, suspicious_type_flag
"""


def fraud_by_amount_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction and fraud counts for the low, medium and high amount buckets."""
    return monitoring.fraud_by_amount_range(load_clean_log(spark, data_dir))


FRAUD_BY_AMOUNT_RANGE_SQL = f"""
WITH {CLEAN_CTE}
SELECT if(amount < 10000, 'Low', if(amount < 100000, 'Medium', 'High')) AS amount_range,
    count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count
FROM clean GROUP BY ALL
"""


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hourly steps by transaction count."""
    return monitoring.hourly_volume(load_clean_log(spark, data_dir))


HOURLY_VOLUME_SQL = f"""
WITH {CLEAN_CTE}
SELECT step, count(*) AS txn_count, row_number() OVER (ORDER BY count(*) DESC, step) AS rank
FROM clean GROUP BY step
"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transaction and fraud counts per day."""
    return monitoring.daily_activity(load_clean_log(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
WITH {CLEAN_CTE}
SELECT day, count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count FROM clean GROUP BY ALL
"""


def fraud_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return fraud metrics by day, by type, by both and in total."""
    trend = monitoring.compute_fraud_trend(load_clean_log(spark, data_dir))
    return publish_table(trend, new_scratch_path(spark, "trend"), "fraud_trend")


FRAUD_TREND_SQL = f"""
WITH {CLEAN_CTE}
SELECT ['day_type', 'day', 'type', 'total'][1 + grouping(day, txn_type)] AS grain, day, txn_type,
    count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count, 100 * fraud_count / txn_count AS fraud_rate
FROM clean GROUP BY CUBE (day, txn_type) HAVING txn_count > 0
"""


def flag_versus_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the bank's legacy rule flag against the fraud label."""
    return monitoring.flag_versus_fraud(load_clean_log(spark, data_dir))


FLAG_VERSUS_FRAUD_SQL = f"""
WITH {CLEAN_CTE} SELECT is_fraud, is_flagged_fraud, count(*) AS txn_count FROM clean GROUP BY ALL
"""


def missed_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fraudulent transactions that the bank's legacy rule did not flag.

    Fraud is rare, so only the candidate rows are cleaned, together with any duplicates that could
    supersede them during deduplication.
    """
    raw_df = load(spark, data_dir, "txn_log")
    candidates_df = prefilter_by_keys(
        raw_df, monitoring.missed_fraud(raw_df), cleaning.DEDUP_KEY
    )
    return monitoring.missed_fraud(cleaning.clean(candidates_df))


MISSED_FRAUD_SQL = f"""
WITH {CLEAN_CTE} SELECT * FROM clean WHERE is_fraud = 1 AND is_flagged_fraud = 0
"""
