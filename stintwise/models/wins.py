"""Predict the winner of a game from its teams and their starters."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_union,
    avg,
    col,
    count,
    count_if,
    exp,
    explode,
    format_string,
    lit,
    size,
    transform,
)

from stintwise import rules
from stintwise.functions.aggregates import sum_where
from stintwise.functions.ids import concat_sorted_ids
from stintwise.operators.ridge import fit_ridge
from stintwise.sources.scratch import checkpointed

# The standard deviation is about 14 points for final margin residuals and about 2 points per game
# for starter effects. The ratio of the two variances gives the ridge penalty.
MARGIN_NOISE_STDDEV = 14.0
STARTER_PRIOR_STDDEV = 2.0
RIDGE_PENALTY = (MARGIN_NOISE_STDDEV / STARTER_PRIOR_STDDEV) ** 2

# The slope at which the logistic function best approximates the normal CDF.
LOGISTIC_SLOPE = 1.702


@dataclass(frozen=True)
class Forecast:
    """A season's predictions, with the training set's home win rate as a baseline."""

    predictions: DataFrame
    training_games: int
    home_win_share: float

    def errors(self) -> DataFrame:
        """Return one row with the mean squared errors (Brier scores) of the model and baseline."""
        outcome = col("home_won").cast("double")
        return self.predictions.agg(
            lit(self.training_games).cast("long").alias("training_games"),
            count("*").alias("predicted_games"),
            avg((col("win_probability") - outcome) ** 2).alias("model_error"),
            avg((self.home_win_share - outcome) ** 2).alias("baseline_error"),
        )


def decided_games(
    games: DataFrame, schedule: DataFrame, starters: DataFrame
) -> DataFrame:
    """Return scheduled games with a winner and five starters a side, adding the home ``margin``."""
    complete_lineups = starters.where(size("starters") == rules.LINEUP_SIZE)
    examples = games.join(schedule.select("game_id", "season"), "game_id")
    for side in ("home", "away"):
        join_key = ["game_id", f"{side}_team_id"]
        examples = examples.join(
            complete_lineups.toDF(*join_key, f"{side}_starters"), join_key
        )
    margin = col("home_score").cast("double") - col("away_score")
    return examples.withColumn("margin", margin).where(col("margin") != 0)


def forecast_season(examples: DataFrame, season: str) -> Forecast:
    """Train on the ``decided_games`` before ``season`` and predict that season's games.

    The model is a ridge regression of the final margin, which is more informative than win or loss,
    on home court, the teams and the starters. Features unseen in training are treated as average.
    """
    features = {
        "plus": array_append(_side_features("home"), "home court"),
        "minus": _side_features("away"),
    }
    examples = checkpointed(examples.withColumns(features))
    home_won = col("margin") > 0

    training = examples.where(col("season") < season)
    training_games, home_wins = training.agg(count("*"), count_if(home_won)).first()
    observations = training.withColumns({"target": col("margin"), "weight": lit(1.0)})
    coefficients = fit_ridge(observations, RIDGE_PENALTY)

    def sum_coefficients(features_col: str) -> Column:
        return sum_where(array_contains(features_col, col("feature")), "coefficient")

    expected_margin = sum_coefficients("plus") - sum_coefficients("minus")
    probability = 1 / (1 + exp(-LOGISTIC_SLOPE * expected_margin / MARGIN_NOISE_STDDEV))
    predictions = (
        examples.where(col("season") == season)
        .withColumn("feature", explode(array_union("plus", "minus")))
        .join(coefficients, "feature", "left")
        .groupBy(
            "game_id",
            concat_sorted_ids(col("home_starters")).alias("home_lineup"),
            concat_sorted_ids(col("away_starters")).alias("away_lineup"),
            home_won.alias("home_won"),
        )
        .agg(probability.alias("win_probability"))
    )
    home_win_share = home_wins / training_games if training_games else 0.5
    return Forecast(checkpointed(predictions), training_games, home_win_share)


def _side_features(side: str) -> Column:
    starters = transform(
        f"{side}_starters", lambda player: format_string("player %d", player)
    )
    return array_append(starters, format_string("team %d", f"{side}_team_id"))
