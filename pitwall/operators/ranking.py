"""Exact ranks and medians within groups, without sorting a whole group in one task.

Rows are first counted per group and value. The ordered window runs over those counts only, so its
size is the number of distinct values, such as lap times in milliseconds or points totals,
regardless of the group's row count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.relational import skew_join


def cumulative_counts(
    df: DataFrame, group: Sequence[str], by: Sequence[str], descending: bool = False
) -> DataFrame:
    """Count the rows at (`rows_at`) and before (`rows_before`) each value of `by`, per group.

    Rows with a null in `by` are not counted.
    """
    sort_order = [F.desc(name) if descending else F.asc(name) for name in by]
    window = (
        Window.partitionBy(*group)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.dropna(subset=list(by))
        .groupBy(*group, *by)
        .agg(F.count("*").alias("rows_at"))
        .withColumn("rows_before", F.sum("rows_at").over(window) - F.col("rows_at"))
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    group: Sequence[str],
    by: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add each row's rank within its group. Ties share a rank, and null values get a null rank.

    `df` is evaluated twice, so stage it first if it is expensive or sums floating-point numbers.
    """
    ranks = cumulative_counts(df, group, by, descending).select(
        *group, *by, (F.col("rows_before") + 1).alias(output_col)
    )
    return skew_join(df, ranks, [*group, *by], "left")


def with_row_number(
    df: DataFrame,
    output_col: str,
    group: Sequence[str],
    by: Sequence[str],
    then_by: Sequence[str],
) -> DataFrame:
    """Number each group's rows from 1 by the coarse sort key `by`, breaking ties with `then_by`."""
    tie_number = F.row_number().over(Window.partitionBy(*group, *by).orderBy(*then_by))
    return with_rank(df, output_col, group, by).withColumn(
        output_col, F.col(output_col) + tie_number - 1
    )


def medians(
    df: DataFrame, group: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return each group's exact `median` and its `lower_median`, which is an observed value.

    `extra_aggs` are evaluated over the group's distinct values, whose frequencies are in `rows_at`.
    """
    counts = cumulative_counts(df, group, [value_col]).withColumn(
        "size", F.sum("rows_at").over(Window.partitionBy(*group))
    )
    lower = F.max(F.when(F.expr("2 * rows_before < size"), F.col(value_col)))
    upper = F.max(F.when(F.expr("2 * rows_before <= size"), F.col(value_col)))
    return counts.groupBy(*group).agg(
        (lower / 2 + upper / 2).alias("median"),
        lower.alias("lower_median"),
        *extra_aggs
    )
