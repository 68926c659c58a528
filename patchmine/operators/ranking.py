"""Top-k rankings. Ties are broken by ascending key, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, row_number, struct, try_divide, when


def top_k(counts: DataFrame, metric_col: str, key_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``metric_col`` with a leading ``rank``. The window runs over those rows only."""
    order = [desc(metric_col), asc(key_col)]
    return (
        counts.orderBy(*order)
        .limit(k)
        .select(row_number().over(Window.orderBy(*order)).alias("rank"), "*")
    )


def top_k_per_group(
    counts: DataFrame, group_col: str, metric_col: str, key_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group. Spark keeps ``k`` rows per group and task before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(group_col).orderBy(desc(metric_col), asc(key_col))
    )
    other_cols = [name for name in counts.columns if name != group_col]
    return counts.select(group_col, rank.alias("rank"), *other_cols).filter(
        col("rank") <= k
    )


def with_percent_of_total(top_df: DataFrame, metric_col: str) -> DataFrame:
    """Add ``percent``, each row's share of the top-k total rather than of the source table's total."""
    return top_df.withColumn(
        "percent", percent(metric_col, F.sum(metric_col).over(Window.partitionBy()))
    )


def percent(numerator: str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(100.0 * col(numerator), denominator)


def label_with_max_weight(label_col: str, weight: Column) -> Column:
    """Return an aggregate that selects the label with the highest non-null weight, or the smallest such label on a tie."""
    return F.min(when(weight.isNotNull(), struct(-weight, label_col)))[label_col]
