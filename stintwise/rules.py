"""Constants for basketball rules and feed conventions.

Game time is stored as integer tenths of a second, so that comparisons and sums are exact.
"""

LINEUP_SIZE = 5
SHOT_CLOCK_SECONDS = 24

TENTHS_PER_SECOND = 10
REGULATION_PERIODS = 4
PERIOD_TENTHS = 7200
OVERTIME_TENTHS = 3000
REGULATION_TENTHS = REGULATION_PERIODS * PERIOD_TENTHS
REGULATION_SECONDS = REGULATION_TENTHS // TENTHS_PER_SECOND

# Feeds zero-pad game ids to this many digits.
GAME_ID_DIGITS = 10

# Sentinel team or player id for unattributed actions, such as the start of a period.
NEUTRAL_ID = 0

# A "player" id in this inclusive range marks a team-level action.
TEAM_ID_RANGE = (1610612000, 1610613000)

# Play-by-play values used to classify actions. They are matched exactly.
FIELD_GOAL_TYPES = ("Made Shot", "Missed Shot")
FREE_THROW_TYPE = "Free Throw"
REBOUND_TYPE = "Rebound"
TURNOVER_TYPE = "Turnover"
SUBSTITUTION_TYPE = "Substitution"
MADE_RESULT = "Made"

# Season types used in the schedule.
REGULAR_SEASON = "Regular Season"
PLAYOFFS = "Playoffs"
