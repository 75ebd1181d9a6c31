"""Queries for sender behaviour over time, computed from the raw transaction log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import behaviour, cleaning, history
from riskloom.queries.inputs import CLEAN_CTE, load_clean_log
from riskloom.sources.tables import load
from riskloom.sources.workspace import materialize


def sender_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average transaction amount per sender."""
    return behaviour.sender_averages(load_clean_log(spark, data_dir))


SENDER_AVERAGES_SQL = f"""
WITH {CLEAN_CTE}
SELECT name_orig, count(amount) AS amount_count, sum(amount)::DOUBLE / count(amount) AS avg_amount
FROM clean GROUP BY ALL
"""


def amount_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose amount exceeds three times the sender's average.

    Duplicates share a sender and amount, so either all of them are spikes or none is. Filtering
    the raw rows first means only the few spikes need to be deduplicated with all their columns.
    """
    raw_df = load(spark, data_dir, "txn_log")
    clean_df = cleaning.clean(raw_df)
    spikes_df = behaviour.spikes_against(
        raw_df, behaviour.sender_totals(clean_df), like=raw_df
    )
    return cleaning.clean(spikes_df).select(*clean_df.columns, "avg_amount")


AMOUNT_SPIKES_SQL = f"""
WITH {CLEAN_CTE}
SELECT *, (sum(amount) OVER sender)::DOUBLE / count(amount) OVER sender AS avg_amount
FROM clean WHERE name_orig IS NOT NULL
WINDOW sender AS (PARTITION BY name_orig)
QUALIFY amount::DECIMAL(19,2) * count(amount) OVER sender > 3 * sum(amount) OVER sender
"""


def dormant_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders with fewer than three transactions."""
    return behaviour.dormant_senders(load_clean_log(spark, data_dir))


DORMANT_SENDERS_SQL = f"""
WITH {CLEAN_CTE}
SELECT name_orig, count(*) AS txn_count FROM clean GROUP BY ALL HAVING txn_count < 3
"""


def reactivations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return senders that became active again after at least two weeks of inactivity."""
    return behaviour.find_reactivations(load_clean_log(spark, data_dir))


REACTIVATIONS_SQL = f"""
WITH {CLEAN_CTE}
SELECT name_orig, step, lag(step) OVER (PARTITION BY name_orig ORDER BY step) AS previous_step,
    step::BIGINT - previous_step AS idle_hours,
    count(*) AS txn_count, sum(amount)::DECIMAL(25,2) AS total_amount
FROM clean WHERE name_orig IS NOT NULL AND step IS NOT NULL
GROUP BY name_orig, step QUALIFY idle_hours >= 336
"""


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the running total of its sender's amounts."""
    return behaviour.running_totals(load_clean_log(spark, data_dir))


RUNNING_TOTALS_SQL = f"""
WITH {CLEAN_CTE}
SELECT txn_id, name_orig, step,
    sum(amount) OVER (PARTITION BY name_orig ORDER BY step NULLS LAST)::DECIMAL(25,2)
        AS running_total
FROM clean
"""


def amount_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each sender's transactions by amount, descending."""
    return behaviour.amount_ranks(load_clean_log(spark, data_dir))


AMOUNT_RANKS_SQL = f"""
WITH {CLEAN_CTE}
SELECT txn_id, name_orig, amount,
    rank() OVER (PARTITION BY name_orig ORDER BY amount DESC NULLS FIRST) AS rank
FROM clean
"""


def previous_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the amount of its sender's previous transaction."""
    return behaviour.previous_amounts(load_clean_log(spark, data_dir))


PREVIOUS_AMOUNTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT txn_id, name_orig, step, amount,
    lag(amount) OVER (PARTITION BY name_orig ORDER BY step NULLS LAST, txn_id) AS prev_amount
FROM clean
"""


def fed_cash_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash-outs by accounts that received a transfer in the preceding 24 hours."""
    return history.find_transfer_funded_cash_outs(load_clean_log(spark, data_dir))


TRANSFER_FUNDED_CASH_OUTS_SQL = f"""
WITH {CLEAN_CTE}
SELECT paid.txn_id, paid.step, paid.name_orig, paid.amount, count(*) AS transfer_count,
    sum(fed.amount)::DECIMAL(25,2) AS transferred_amount,
    last(fed.txn_id ORDER BY fed.step, fed.txn_id) AS last_transfer_id,
    last(fed.name_orig ORDER BY fed.step, fed.txn_id) AS last_sender,
    min(paid.step - fed.step) AS hours_apart
FROM clean paid JOIN clean fed ON fed.name_dest = paid.name_orig
WHERE paid.txn_type = 'CASH_OUT' AND fed.txn_type = 'TRANSFER' AND fed.name_orig <> fed.name_dest
    AND paid.step::BIGINT - fed.step BETWEEN 0 AND 24
GROUP BY ALL
"""


def rule_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-rule hit counts for each sender that triggers at least one monitoring rule."""
    rule_input_df = load_clean_log(spark, data_dir).select(
        "txn_id", "day", "name_orig", "name_dest", "amount", "balance_error"
    )
    return behaviour.count_rule_hits_by_sender(
        materialize(rule_input_df, "rule-profile")
    )


RULE_PROFILE_SQL = f"""
WITH {CLEAN_CTE}, judged AS (
    SELECT *,
        count(*) OVER same_day > 5 AND sum(amount) OVER same_day > 200000 AS is_structured,
        count(*) OVER (PARTITION BY name_orig, name_dest) > 10 AS is_repeated,
        name_orig <> name_dest AND EXISTS (
            FROM clean back
            WHERE back.name_orig = sent.name_dest AND back.name_dest = sent.name_orig
        ) AS is_returned,
        amount::DECIMAL(19,2) * count(amount) OVER sender > 3 * sum(amount) OVER sender AS is_spike
    FROM clean sent WHERE name_orig IS NOT NULL
    WINDOW sender AS (PARTITION BY name_orig), same_day AS (PARTITION BY name_orig, day)
), counted AS (
    SELECT name_orig,
        count(*) FILTER (amount > 200000) AS large_count,
        count(DISTINCT day) FILTER (is_structured) AS structuring_days,
        count(DISTINCT name_dest) FILTER (is_repeated) AS repeated_receivers,
        count(DISTINCT name_dest) FILTER (is_returned) AS circular_partners,
        count(*) FILTER (is_spike) AS spike_count,
        count(*) FILTER (abs(balance_error) > 1) AS error_count
    FROM judged GROUP BY name_orig
)
SELECT *, (sign(large_count) + sign(structuring_days) + sign(repeated_receivers)
    + sign(circular_partners) + sign(spike_count) + sign(error_count))::INT AS rules_hit
FROM counted WHERE rules_hit > 0
"""
