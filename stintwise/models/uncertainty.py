"""Bootstrap confidence intervals that separate lineup strength from small-sample noise."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    pandas_udf,
    sort_array,
    struct,
)

from stintwise.defaults import QUALIFYING_MINUTES
from stintwise.functions.aggregates import sum_columns
from stintwise.functions.ratios import seconds_to_minutes
from stintwise.plans.views import LINEUP_KEY

INTERVAL_QUANTILES = (0.05, 0.95)

# This many resamples give each quantile level a standard error of a third of a percentage point.
NUM_RESAMPLES = 4000
SEED = 0


def lineup_margin_uncertainty(
    game_totals: DataFrame, min_minutes: float = QUALIFYING_MINUTES
) -> DataFrame:
    """Return a 90 percent confidence interval for each lineup's mean plus-minus per game.

    A lineup's games are aggregated to a histogram of their margins, which is all that resampling
    needs. Its size is bounded by the range of scores, not by the number of games.
    """
    games = col("games")
    return (
        game_totals.groupBy(*LINEUP_KEY, col("plus_minus").alias("margin"))
        .agg(count("*").alias("games"), *sum_columns("duration_secs"))
        .groupBy(*LINEUP_KEY)
        .agg(
            *sum_columns("games", "duration_secs"),
            (F.sum(col("margin") * games) / F.sum(games)).alias("mean_margin"),
            sort_array(collect_list(struct("margin", "games"))).alias("histogram"),
        )
        .where(seconds_to_minutes("duration_secs") >= min_minutes)
        .withColumn(
            "bounds",
            bootstrap_mean_interval(col("histogram.margin"), col("histogram.games")),
        )
        .select(
            *LINEUP_KEY,
            games,
            "mean_margin",
            col("bounds")[0].alias("low_margin"),
            col("bounds")[1].alias("high_margin"),
        )
    )


def bootstrap_mean_interval(values: Column, counts: Column) -> Column:
    """Bootstrap the mean's ``INTERVAL_QUANTILES`` from ascending integer values and their counts.

    A resample is one seeded multinomial draw from the histogram, so its cost does not depend on the
    number of games, and identical histograms always produce identical bounds.
    """

    # Nested so that they are serialized with the task and executors need not install this package.
    def compute_interval(bin_values: np.ndarray, bin_counts: np.ndarray) -> np.ndarray:
        n = int(bin_counts.sum())
        resampled = np.random.default_rng(SEED).multinomial(
            n, bin_counts / n, NUM_RESAMPLES
        )
        return (
            np.quantile(
                resampled @ bin_values, INTERVAL_QUANTILES, method="inverted_cdf"
            )
            / n
        )

    @pandas_udf("array<double>")
    def interval_udf(value_lists: pd.Series, count_lists: pd.Series) -> pd.Series:
        return pd.Series(map(compute_interval, value_lists, count_lists), dtype=object)

    return interval_udf(values, counts)
