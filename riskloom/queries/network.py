"""Graph queries over the transfers in the raw log.

The reference SQL computes the same results by brute force, so it is only suitable for small tables.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import network
from riskloom.queries.inputs import CLEAN_CTE, FRAUD_COUNT_SQL, load_clean_log

TRANSFER_EDGES_CTE = f"""{CLEAN_CTE}, links AS MATERIALIZED (
    SELECT name_orig AS src, name_dest AS dst, step, amount, is_fraud
    FROM clean WHERE txn_type = 'TRANSFER' AND name_orig <> name_dest
)"""


def flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components, with transfer and fraud counts per component."""
    return network.find_transfer_networks(load_clean_log(spark, data_dir))


TRANSFER_NETWORKS_SQL = f"""
WITH RECURSIVE {TRANSFER_EDGES_CTE},
neighbours AS MATERIALIZED (SELECT src, dst FROM links UNION SELECT dst, src FROM links),
heard(account, name) AS (
    SELECT src, src FROM neighbours
    UNION
    SELECT dst, name FROM heard JOIN neighbours ON src = account WHERE name < dst
), members AS (SELECT account, min(name) AS group_id FROM heard GROUP BY account)
SELECT account, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    group_transfers, group_frauds
FROM members JOIN (
    SELECT group_id, count(*) AS group_transfers, {FRAUD_COUNT_SQL} AS group_frauds
    FROM links JOIN members ON src = account GROUP BY group_id
) USING (group_id)
"""


def flow_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfer rings: strongly connected components of two or more accounts."""
    return network.find_transfer_rings(load_clean_log(spark, data_dir))


TRANSFER_RINGS_SQL = f"""
WITH RECURSIVE {TRANSFER_EDGES_CTE}, reach(origin, target) AS (
    SELECT src, dst FROM links
    UNION
    SELECT origin, dst FROM reach JOIN links ON src = target
), members AS (
    SELECT origin AS account, min(target) AS ring_id, count(*) AS ring_size
    FROM (SELECT origin, target FROM reach INTERSECT SELECT target, origin FROM reach)
    GROUP BY origin
)
SELECT members.*, ring_amount
FROM members JOIN (
    SELECT sender.ring_id, sum(amount)::DECIMAL(25,2) AS ring_amount
    FROM links JOIN members sender ON src = sender.account
    JOIN members receiver ON dst = receiver.account AND sender.ring_id = receiver.ring_id
    GROUP BY ALL
) USING (ring_id)
"""


def three_party_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find three-account transfer cycles (A -> B -> C -> A)."""
    return network.find_three_party_cycles(load_clean_log(spark, data_dir))


THREE_PARTY_CYCLES_SQL = f"""
WITH {TRANSFER_EDGES_CTE},
legs AS (SELECT src, dst, sum(amount)::DECIMAL(25,2) AS amount FROM links GROUP BY ALL)
SELECT ab.src AS account_a, bc.src AS account_b, ca.src AS account_c,
    ab.amount AS amount_ab, bc.amount AS amount_bc, ca.amount AS amount_ca
FROM legs ab JOIN legs bc ON bc.src = ab.dst JOIN legs ca ON ca.src = bc.dst AND ca.dst = ab.src
WHERE ab.src < bc.src AND ab.src < ca.src
"""


def fraud_funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest step at which fraudulent funds could have reached each account."""
    return network.trace_fraud_funds(load_clean_log(spark, data_dir))


FRAUD_FUNDS_TRACE_SQL = f"""
WITH RECURSIVE {TRANSFER_EDGES_CTE}, arrivals(account, arrived, direct) AS (
    SELECT dst, step, 1 FROM links WHERE is_fraud = 1 AND step IS NOT NULL
    UNION
    SELECT dst, step, 0 FROM arrivals JOIN links ON src = account AND step >= arrived
)
SELECT account, min(arrived) AS first_step, max(direct) AS direct FROM arrivals GROUP BY account
"""
