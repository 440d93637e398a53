"""Queries for exact summary statistics, correlations and distribution plot data."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.queries.fragments import (
    MIXED_LABEL_RATE,
    CLICKS_WITH_TIME,
    TRAIN_WITH_TIME,
    correlations_sql,
    union_all,
)
from cartcast.reports import hourly, statistics
from cartcast.schema import LABEL, NUMERIC_FIELDS
from cartcast.sources.logs import read_clicks, read_train


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, stddev, min, max and exact quartiles of the level, rating and label columns."""
    return statistics.describe(read_train(spark, data_dir))


DESCRIBE_COLUMNS_SQL = union_all(
    f"""SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
               quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3,
               max(x) AS max_value
        FROM (SELECT {name}::DOUBLE AS x FROM train_log)"""
    for name in statistics.MEASURED_COLUMNS
)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns in the training set."""
    return statistics.field_correlations(read_train(spark, data_dir))


CORRELATION_MATRIX_SQL = correlations_sql(
    TRAIN_WITH_TIME, (*NUMERIC_FIELDS, LABEL, "day", "hour")
)


def top_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations for the top ten columns by signed correlation with the label."""
    return statistics.closest_to_label(read_train(spark, data_dir))


TOP_CORRELATED_SQL = f"""
WITH matrix AS MATERIALIZED ({CORRELATION_MATRIX_SQL}),
ranked AS (
    SELECT column_a AS name, row_number() OVER (ORDER BY column_a <> 'is_trade', r DESC, column_a)::INT AS rank
    FROM matrix WHERE column_b = 'is_trade' AND r IS NOT NULL QUALIFY rank <= 10)
SELECT column_a, column_b, a.rank AS rank_a, b.rank AS rank_b, r
FROM matrix JOIN ranked AS a ON a.name = column_a JOIN ranked AS b ON b.name = column_b"""


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of brand conversion rates and log-transformed item and user click counts."""
    return statistics.popularity_histograms(read_train(spark, data_dir))


HISTOGRAM_SQL = f"""
WITH numbers AS (
    SELECT 'brand_rate' AS series, coalesce({MIXED_LABEL_RATE}, 0) AS x FROM train_log GROUP BY item_brand_id
    UNION ALL SELECT 'item_log_clicks', ln(count(*)) FROM train_log GROUP BY item_id
    UNION ALL SELECT 'user_log_clicks', ln(count(*)) FROM train_log GROUP BY user_id),
axes AS (
    SELECT series, min(x) AS lo, max(x) AS hi, list(x) AS xs,
           2 * (quantile_cont(x, 0.75) - quantile_cont(x, 0.25)) / cbrt(count(*)) AS h,
           if(hi = lo, 1, least(50, if(h = 0, floor(sqrt(count(*))), ceil((hi - lo) / h))))::INT AS k
    FROM numbers GROUP BY series)
SELECT series, bin, lo + bin * (hi - lo) / k AS lower_edge, lo + (bin + 1) * (hi - lo) / k AS upper_edge,
       len([x FOR x IN xs IF hi = lo OR least(k - 1, floor((x - lo) / (hi - lo) * k + 1e-9)) = bin]) AS value_count
FROM (SELECT *, unnest(range(k))::INT AS bin FROM axes)"""


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily kernel density estimates of click hour and clicks per user."""
    return statistics.daily_densities(read_clicks(spark, data_dir))


DENSITY_CURVE_SQL = f"""
WITH numbers AS (
    SELECT 'hour' AS series, day, hour AS v FROM {CLICKS_WITH_TIME}
    UNION ALL SELECT 'user_clicks', day, count(*) FROM {CLICKS_WITH_TIME} GROUP BY day, user_id),
grid AS (
    SELECT series, day, h, point, lo - 3 * h + point * (hi - lo + 6 * h) / 99 AS x
    FROM (SELECT series, day, min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h,
                 unnest(range(100))::INT AS point
          FROM numbers WHERE day BETWEEN 1 AND 8 GROUP BY series, day HAVING count(DISTINCT v) > 1))
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density)
FROM (SELECT series, day, point, x, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS density
      FROM grid JOIN numbers USING (series, day) GROUP BY ALL)"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of log-transformed click volume per hour and label, to identify stable hours."""
    return hourly.volume_box_stats(read_train(spark, data_dir))


BOX_STATS_SQL = f"""
WITH volumes AS (
    SELECT hour, is_trade, ln(count(*) OVER (PARTITION BY day, hour, is_trade)) AS v
    FROM {TRAIN_WITH_TIME} WHERE day BETWEEN 1 AND 7),
boxes AS (
    SELECT hour, is_trade, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
           quantile_cont(v, 0.75) AS q3
    FROM volumes GROUP BY ALL)
SELECT hour, is_trade, n, q1, median, q3,
       least(q1, min(v) FILTER (v >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS low_whisker,
       greatest(q3, max(v) FILTER (v <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS high_whisker
FROM boxes JOIN volumes USING (hour, is_trade) GROUP BY hour, is_trade, n, q1, median, q3"""
