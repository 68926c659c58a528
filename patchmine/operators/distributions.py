"""Exact quantiles, outlier trimming and histograms for integer sizes.

The statistics are computed from a *frequency table*: one row per distinct size and group, with its ``frequency``.
Sizes that sum to n have at most sqrt(2n) distinct values, so the table stays small regardless of the input row
count, and window functions over it are cheap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    least,
    lit,
    percentile,
    sqrt,
    try_divide,
    when,
)

FREQUENCY = "frequency"


def build_frequency_table(df: DataFrame, value: str, *by: str) -> DataFrame:
    """Count the occurrences of each non-null value within each group."""
    return (
        df.filter(col(value).isNotNull())
        .groupBy(*by, value)
        .agg(F.count("*").alias(FREQUENCY))
    )


def quantile(value: str, q: float) -> Column:
    """Compute the exact quantile over a frequency table, using linear interpolation."""
    return percentile(value, q, col(FREQUENCY))


def mean(value: str) -> Column:
    """Compute the mean over a frequency table."""
    return F.sum(col(value) * col(FREQUENCY)) / F.sum(FREQUENCY)


def sample_stddev(value: str) -> Column:
    """Compute the sample standard deviation over a frequency table, or null for a single observation."""
    # Decimal sums of integers are exact, so the sum-of-squares formula avoids catastrophic cancellation.
    decimal_value = col(value).cast("decimal(38, 0)")
    count = F.sum(FREQUENCY)
    total = F.sum(decimal_value * col(FREQUENCY))
    sum_squares = F.sum(decimal_value * decimal_value * col(FREQUENCY))
    return sqrt(
        try_divide(
            (count * sum_squares - total * total).cast("double") / count, count - 1
        )
    )


def trim_upper_quantile(
    frequencies: DataFrame, value: str, q: float, *by: str
) -> DataFrame:
    """Keep the frequency table rows at or below their group's ``q`` quantile, which is added as ``cutoff``."""
    cutoff = quantile(value, q).over(Window.partitionBy(*by))
    return frequencies.withColumn("cutoff", cutoff).filter(col(value) <= col("cutoff"))


def filter_iqr_inliers(df: DataFrame, value: str) -> DataFrame:
    """Keep the rows within 1.5 interquartile ranges of the quartiles, adding both bounds as columns.

    The bounds are collected to the driver and applied as literals, so the rows themselves are never shuffled.
    """
    bounds = (
        build_frequency_table(df, value)
        .agg(*_iqr_bounds(quantile(value, 0.25), quantile(value, 0.75)))
        .first()
    )
    lower, upper = (lit(bound).cast("double") for bound in bounds)
    inliers = df.filter(col(value).between(lower, upper))
    return inliers.withColumns({"lower_bound": lower, "upper_bound": upper})


def trim_iqr_outliers(frequencies: DataFrame, value: str) -> DataFrame:
    """Keep the frequency table rows within 1.5 interquartile ranges of the quartiles."""
    bounds = _iqr_bounds(
        *(quantile(value, q).over(Window.partitionBy()) for q in (0.25, 0.75))
    )
    return (
        frequencies.withColumn("inside", col(value).between(*bounds))
        .filter("inside")
        .drop("inside")
    )


def _iqr_bounds(q1: Column, q3: Column) -> tuple[Column, Column]:
    margin = 1.5 * (q3 - q1)
    return q1 - margin, q3 + margin


def histogram(
    df: DataFrame,
    value: Column,
    low: float,
    high: float,
    bins: int,
    count_as: str,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute a weighted histogram with equal-width bins from ``low`` to ``high``, including empty bins.

    Each bin includes its lower edge, and the last bin also includes ``high``. Out-of-range values are ignored.
    """
    bin_width = (high - low) / bins

    def bin_edge(index: Column) -> Column:
        return when(index == bins, float(high)).otherwise(
            float(low) + index * bin_width
        )

    # Floating-point division can put a value on a bin edge into the wrong bin, so correct it against the edges.
    estimate = least(floor((value - low) / bin_width), lit(bins - 1))
    corrected = (
        estimate
        - (value < bin_edge(estimate)).cast("int")
        + (value >= bin_edge(estimate + 1)).cast("int")
    )
    index = least(corrected, lit(bins - 1))
    binned = df.filter(value.between(low, high)).select(
        index.alias("id"), lit(weight).alias("hit")
    )
    all_bins = df.sparkSession.range(bins, numPartitions=1).withColumn("hit", lit(0))
    counts = (
        binned.unionByName(all_bins).groupBy("id").agg(F.sum("hit").alias(count_as))
    )
    return counts.select(
        col("id").cast("int").alias("bin"),
        bin_edge(col("id")).alias("lower_edge"),
        bin_edge(col("id") + 1).alias("upper_edge"),
        count_as,
    )
