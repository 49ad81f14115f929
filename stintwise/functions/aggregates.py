"""Aggregate expressions shared across plans."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, grouping, lit, when

from stintwise.functions.ratios import rating


def sum_where(condition: Column, column: str) -> Column:
    """Sum a column over the rows matching ``condition``, returning 0 instead of null."""
    return coalesce(F.sum(when(condition, col(column))), lit(0))


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.sum(column).alias(column) for column in columns]


def pooled_net_rating() -> Column:
    """Compute net rating from total plus-minus and possessions, so longer stints weigh more."""
    return rating("sum(plus_minus)", "sum(possessions)")


def team_scope() -> Column:
    """Label the rows of a rollup by team: 'all' for the grand total, 'team' otherwise."""
    return when(grouping("team_id") == 1, "all").otherwise("team")
