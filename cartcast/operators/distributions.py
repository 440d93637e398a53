"""Summary statistics for histograms, density curves, box plots and error bars.

All but the bootstrap take a frequency table of ``value`` and ``weight``, so the clicks
are aggregated before any sort or explode.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartcast.operators.lookup import Lookup, join_lookup
from cartcast.operators.ranking import exact_quantiles
from cartcast.sources.scratch import checkpoint

EDGE_TOLERANCE = 1e-9
NEGLIGIBLE_DENSITY = 1e-12


def frequencies(df: DataFrame, value: Column, by: Sequence[str | Column]) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group, as ``weight``."""
    counts = df.groupBy(*by, value.cast("double").alias("value")).agg(
        F.count("*").alias("weight")
    )
    return counts.filter("value IS NOT NULL")


def histogram(counts: DataFrame, series: str, max_bins: int = 50) -> DataFrame:
    """Compute an equal-width histogram for each ``series``, including empty bins.

    The bin width follows the Freedman-Diaconis rule, or the square-root rule if the interquartile range is zero.
    A value on an inner edge falls into the upper bin.
    """
    counts = checkpoint(counts)
    num_bins_sql = f"""int(least({max_bins},
        CASE WHEN max_value = min_value THEN 1
             WHEN q3 = q1 THEN floor(sqrt(n))
             ELSE ceil((max_value - min_value) / (2 * (q3 - q1) / cbrt(n)))
        END)) AS bins"""
    quantiles = exact_quantiles(counts, series)
    bin_specs = Lookup.of(
        quantiles.selectExpr(
            series, "min_value AS low", "max_value - min_value AS span", num_bins_sql
        )
    )
    bin_index_sql = f"if(span = 0, 0, least(bins - 1, int(floor((value - low) / span * bins + {EDGE_TOLERANCE}))))"
    binned = join_lookup(counts, bin_specs, [series], spread_by=["value"]).withColumn(
        "bin", F.expr(bin_index_sql)
    )
    empty_bins = bin_specs.table.selectExpr(
        "*", "explode(sequence(0, bins - 1)) AS bin", "0L AS weight"
    )
    return (
        binned.drop("value")
        .unionByName(empty_bins)
        .groupBy(
            series,
            "bin",
            F.expr("low + bin * span / bins AS lower_edge"),
            F.expr("low + (bin + 1) * span / bins AS upper_edge"),
        )
        .agg(F.sum("weight").alias("value_count"))
    )


def density_curves(
    counts: DataFrame, by: Sequence[str], num_points: int = 100
) -> DataFrame:
    """Estimate a Gaussian kernel density with Scott's bandwidth for each group with at least two distinct values.

    The grid extends three bandwidths beyond the min and max. Each group's distinct values are shuffled to one
    task, which is fine for hours, levels and counts: N rows yield fewer than sqrt(2N) distinct counts.
    """
    group_window = Window.partitionBy(*by)
    aggregates = {
        "n": "sum(weight)",
        "total": "sum(weight * value)",
        "low": "min(value)",
        "high": "max(value)",
    }
    sum_of_squares = F.expr("sum(weight * pow(value - total / n, 2))").over(
        group_window
    )
    grid = (
        counts.withColumns(
            {
                name: F.expr(agg_sql).over(group_window)
                for name, agg_sql in aggregates.items()
            }
        )
        .withColumn("squares", sum_of_squares)
        .filter("low < high")
        .withColumn("h", F.expr("sqrt(squares / (n - 1)) * pow(n, -0.2)"))
        .withColumn("point", F.expr(f"explode(sequence(0, {num_points - 1}))"))
        .withColumn(
            "x",
            F.expr(f"low - 3 * h + point * (high - low + 6 * h) / {num_points - 1}"),
        )
    )
    kernel = F.expr(
        "weight / n * exp(-pow((x - value) / h, 2) / 2) / (h * sqrt(2 * pi()))"
    )
    curves = grid.groupBy(*by, "point").agg(
        F.max("x").alias("x"), F.sum(kernel).alias("density")
    )
    return curves.withColumn(
        "density", F.expr(f"if(density < {NEGLIGIBLE_DENSITY}, 0, density)")
    )


def box_plot_stats(
    counts: DataFrame, by: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Compute n, quartiles and whiskers for groups with few distinct values, such as one per day.

    Each whisker ends at the furthest value within ``iqr_multiplier`` interquartile ranges of the box.
    """
    stats = counts.groupBy(*by).agg(
        F.expr("sum(weight) AS n"),
        F.expr("percentile(value, array(0.25, 0.5, 0.75), weight) AS quartiles"),
        F.expr("collect_set(value) AS values"),
    )
    max_whisker_length = f"({iqr_multiplier} * (q3 - q1) + {EDGE_TOLERANCE})"
    return stats.selectExpr(
        "*", "quartiles[0] AS q1", "quartiles[1] AS median", "quartiles[2] AS q3"
    ).selectExpr(
        *by,
        "n",
        "q1",
        "median",
        "q3",
        f"least(q1, array_min(filter(values, value -> value >= q1 - {max_whisker_length}))) AS low_whisker",
        f"greatest(q3, array_max(filter(values, value -> value <= q3 + {max_whisker_length}))) AS high_whisker",
    )


def bootstrap_means(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    confidence: float = 0.95,
    num_resamples: int = 2000,
    seed: int = 0,
) -> DataFrame:
    """Compute n, mean and a percentile bootstrap confidence interval for groups with few rows, such as one per day.

    Resampling uses a seeded hash, so the interval is deterministic across runs.
    """
    groups = df.groupBy(*by).agg(F.expr(f"sort_array(collect_list({value})) AS values"))
    groups = groups.selectExpr(
        "*", "size(values) AS n", f"{_array_mean_sql('values')} AS mean"
    )
    resample_sql = f"transform(values, (value, draw) -> values[int(pmod(xxhash64({seed}, resample, draw), n))])"
    resampled = groups.withColumn(
        "resample", F.expr(f"explode(sequence(1, {num_resamples}))")
    )
    quantiles = {"ci_low": (1 - confidence) / 2, "ci_high": (1 + confidence) / 2}
    bounds = [
        f"percentile_disc({p}) WITHIN GROUP (ORDER BY drawn_mean) AS {name}"
        for name, p in quantiles.items()
    ]
    means = resampled.withColumn("drawn_mean", F.expr(_array_mean_sql(resample_sql)))
    return means.groupBy(*by, "n", "mean").agg(*map(F.expr, bounds))


def _array_mean_sql(array_sql: str) -> str:
    """Build SQL for an array's mean, summing offsets from the group minimum so that constant arrays stay exact."""
    return f"values[0] + aggregate({array_sql}, 0D, (total, item) -> total + (item - values[0])) / size(values)"
