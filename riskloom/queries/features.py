"""Queries for feature engineering and exploratory data analysis."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import drift, exploration, features
from riskloom.plans import explore, feature_tables
from riskloom.queries.inputs import DISTINCT_CTE, FRAUD_COUNT_SQL, load_deduplicated_log
from riskloom.sources.schemas import MONEY_COLUMNS
from riskloom.sources.tables import load
from riskloom.sources.workspace import materialize, new_scratch_path


def engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature columns of every distinct transaction."""
    return feature_tables.write_features(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "features")
    )


FEATURES_CTE = f"""{DISTINCT_CTE}, features AS (
    SELECT txn_id, amount::DOUBLE AS amount,
        old_balance_orig::DOUBLE AS old_balance_orig, new_balance_orig::DOUBLE AS new_balance_orig,
        old_balance_dest::DOUBLE AS old_balance_dest, new_balance_dest::DOUBLE AS new_balance_dest,
        (new_balance_orig + amount - old_balance_orig)::DOUBLE AS error_balance_orig,
        (old_balance_dest + amount - new_balance_dest)::DOUBLE AS error_balance_dest,
        if(old_balance_orig > 0 AND new_balance_orig = 0, 1, 0) AS orig_zeroed_out,
        if(old_balance_dest = 0, 1, 0) AS dest_was_empty,
        amount::DOUBLE / nullif(old_balance_orig + 1, 0)::DOUBLE AS amt_to_orig_bal,
        if(name_dest LIKE 'M%', 1, 0) AS is_merchant_dest,
        (step % 24 + 24) % 24 AS hour,
        if(amount > (SELECT quantile_cont(amount::DOUBLE, 0.99) FROM distinct_rows), 1, 0)
            AS high_amount,
        floor(step / 24)::INT AS day, is_fraud
    FROM distinct_rows
)"""
ENGINEERED_FEATURES_SQL = f"WITH {FEATURES_CTE} SELECT * FROM features"


def model_input_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature vector of every distinct transaction."""
    return feature_tables.write_vectors(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "vectors")
    )


MODEL_INPUT_VECTORS_SQL = f"""
WITH {FEATURES_CTE}, numbers AS (
    SELECT txn_id, [{", ".join(features.NUMERIC_FEATURES)}] AS numbers,
        (SELECT list_sort(list_distinct(list(txn_type))) FROM txn_log) AS spellings
    FROM features
)
SELECT txn_id,
    [coalesce(x, 0) FOR x IN numbers]
        || [if(x = txn_type, 1, 0)::DOUBLE FOR x IN spellings] AS features,
    is_fraud
FROM numbers JOIN distinct_rows USING (txn_id)
"""


def standardization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all rows with a scaler fit on the training period; return per-feature stats."""
    return feature_tables.standardize(
        load(spark, data_dir, "txn_log"), new_scratch_path(spark, "standardized")
    )


STANDARDIZATION_SQL = f"""
WITH {FEATURES_CTE}, entries AS (
    SELECT day < 24 AS trains, feature, coalesce(x, 0) AS x
    FROM features UNPIVOT INCLUDE NULLS (x FOR feature IN ({", ".join(features.NUMERIC_FEATURES)}))
)
SELECT feature, avg(x) FILTER (trains) AS mean,
    if(count(DISTINCT x) FILTER (trains) = 1, 1, stddev_pop(x) FILTER (trains)) AS scale,
    (min(x) - mean) / scale AS scaled_min, (max(x) - mean) / scale AS scaled_max
FROM unnest({list(features.NUMERIC_FEATURES)}) listed(feature) LEFT JOIN entries USING (feature)
GROUP BY feature
"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of monetary features between log and feed."""
    feed_df = (
        load(spark, data_dir, "txn_feed").select("txn_id", *MONEY_COLUMNS).distinct()
    )
    return drift.population_stability(load(spark, data_dir, "txn_log"), feed_df)


FEATURE_DRIFT_SQL = """
WITH both_tables AS (
    SELECT is_new, amount, old_balance_orig, new_balance_orig, old_balance_dest, new_balance_dest,
        new_balance_orig + amount - old_balance_orig AS error_balance_orig,
        old_balance_dest + amount - new_balance_dest AS error_balance_dest
    FROM (
        SELECT false AS is_new, * FROM txn_log
        UNION ALL BY NAME SELECT DISTINCT true AS is_new, * FROM txn_feed
        UNION ALL BY NAME SELECT NULL AS is_new
    )
), entries AS (
    FROM both_tables UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE is_new)))
), deciles AS (
    SELECT feature, list(x ORDER BY x) AS ordered,
        [ordered[(len(ordered) * k + 9) // 10] FOR k IN range(1, 10)] AS cuts
    FROM entries WHERE NOT is_new AND x IS NOT NULL GROUP BY feature
), bins AS (
    SELECT feature, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows
    FROM entries LEFT JOIN (SELECT feature, cuts FROM deciles) USING (feature)
    GROUP BY feature, x IS NULL, len([cut FOR cut IN cuts IF cut < x])
), shares AS (
    SELECT *,
        greatest(old_rows / nullif(sum(old_rows) OVER (PARTITION BY feature), 0), 0.0001) AS p,
        greatest(new_rows / nullif(sum(new_rows) OVER (PARTITION BY feature), 0), 0.0001) AS q
    FROM bins
)
SELECT feature, sum(old_rows)::BIGINT AS baseline_rows, sum(new_rows)::BIGINT AS new_rows,
    if(sum(old_rows) > 0 AND sum(new_rows) > 0, sum((q - p) * ln(q / p)), NULL) AS psi
FROM shares GROUP BY feature
"""


def exploration_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts, fraud counts and fraud rates by class, type and day."""
    return exploration.category_counts(load_deduplicated_log(spark, data_dir))


EXPLORATION_COUNTS_SQL = f"""
WITH {DISTINCT_CTE}
SELECT dimension, category, count(*) AS txn_count, {FRAUD_COUNT_SQL} AS fraud_count,
    100 * fraud_count / nullif(count(*) FILTER (is_fraud IN (0, 1)), 0) AS fraud_rate
FROM (
    SELECT is_fraud, unnest(['class', 'type', 'day']) AS dimension,
        unnest([is_fraud::TEXT, txn_type, floor(step / 24)::INT::TEXT]) AS category
    FROM distinct_rows
)
WHERE category IS NOT NULL GROUP BY dimension, category
"""


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log-scale amount histograms for fraudulent and legitimate transactions."""
    return exploration.amount_histogram(load_deduplicated_log(spark, data_dir))


AMOUNT_HISTOGRAM_SQL = f"""
WITH {DISTINCT_CTE}, points AS (
    SELECT is_fraud, ln(1 + amount) AS x FROM distinct_rows WHERE is_fraud IN (0, 1) AND amount > -1
), classes AS (
    SELECT is_fraud, count(*) AS n, if(is_fraud = 1, 30, 60) AS bins,
        min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM points GROUP BY is_fraud
), edges AS (
    SELECT *, low + (high - low) * bin_no / bins AS bin_start,
        low + (high - low) * (bin_no + 1) / bins AS bin_end
    FROM (SELECT *, unnest(range(bins))::INT AS bin_no FROM classes)
)
SELECT edges.is_fraud, bin_no, bin_start, bin_end, count(x) AS txn_count,
    count(x) / any_value(n * (high - low) / bins) AS density
FROM edges LEFT JOIN points
    ON points.is_fraud = edges.is_fraud AND x >= bin_start AND (x < bin_end OR bin_no = bins - 1)
GROUP BY ALL
"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the numeric features and the label."""
    deduped_df = materialize(load_deduplicated_log(spark, data_dir), "correlations")
    return explore.compute_feature_correlations(
        deduped_df, features.high_amount_cutoff(deduped_df)
    )


FEATURE_CORRELATIONS_SQL = f"""
WITH {FEATURES_CTE}, entries AS (
    FROM (SELECT * EXCLUDE (day) FROM features UNION ALL BY NAME SELECT NULL AS txn_id)
    UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE txn_id)))
)
SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.x, b.x), 'NaN') AS correlation
FROM entries a JOIN entries b ON a.txn_id IS NOT DISTINCT FROM b.txn_id GROUP BY ALL
"""
