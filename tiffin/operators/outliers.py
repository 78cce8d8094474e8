"""Outlier scores for group means relative to peer groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from tiffin.operators.joins import lookup

# Variances at or below this threshold are treated as floating-point noise.
_VARIANCE_EPSILON = 1e-9


def score_group_means(
    df: DataFrame, group_col: str, peer_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's mean ``value_col``, peer mean (``usual``) and z-score (``score``).

    The score accounts for both between-group and within-group variance, so a small group needs a
    larger deviation to reach the same score. Both variances are estimated by one-way ANOVA over
    the groups that share the same ``peer_cols`` values.
    """
    size, mean = col("size"), col(value_col)
    group_stats = df.groupBy(group_col, *peer_cols).agg(
        count(value_col).cast("double").alias("size"),
        avg(value_col).alias(value_col),
        (var_pop(value_col) * count(value_col)).alias("scatter"),
    )
    total_size, num_groups = F.sum(size), count("*")
    grand_mean = F.sum(size * mean) / total_size
    within_var = coalesce(
        try_divide(F.sum("scatter"), total_size - num_groups), lit(0.0)
    )
    excess_ss = (
        F.sum(size * mean * mean)
        - total_size * grand_mean * grand_mean
        - (num_groups - 1) * within_var
    )
    between_var = greatest(
        try_divide(excess_ss, total_size - F.sum(size * size) / total_size), lit(0.0)
    )
    peer_stats = group_stats.groupBy(*peer_cols).agg(
        grand_mean.alias("usual"),
        within_var.alias("within"),
        between_var.alias("between"),
    )
    variance = col("between") + col("within") / size
    score = when(variance > _VARIANCE_EPSILON, (mean - col("usual")) / sqrt(variance))
    return lookup(group_stats, peer_stats, peer_cols).select(
        group_col, *peer_cols, mean, "usual", score.alias("score")
    )
