"""Explicit schemas for the raw feeds. Schema inference is never used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimiser knows is empty, so joins with it can be eliminated."""
    return spark.range(1).select().to(schema).limit(0)


FEED_SCHEMAS = {
    "action_feed": build_schema(
        game_id=TEXT,
        action_id=LONG,
        period_num=INT,
        clock=TEXT,
        team_id=LONG,
        team_tricode=TEXT,
        person_id=LONG,
        player_name=TEXT,
        player_name_i=TEXT,
        description=TEXT,
        action_type=TEXT,
        sub_type=TEXT,
        shot_value=INT,
        shot_result=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "rotation_feed": build_schema(
        game_id=TEXT,
        team_id=LONG,
        person_id=LONG,
        in_time_real=INT,
        out_time_real=INT,
        fetched_at=TIMESTAMP,
    ),
    "schedule_feed": build_schema(
        game_id=TEXT, team_id=LONG, season=TEXT, season_type=TEXT, game_date=DATE
    ),
    "team_box_feed": build_schema(
        game_id=TEXT, side=INT, team_id=LONG, points=INT, fetched_at=TIMESTAMP
    ),
    "player_box_feed": build_schema(
        game_id=TEXT,
        team_id=LONG,
        team_tricode=TEXT,
        person_id=LONG,
        start_position=TEXT,
    ),
    "profile_feed": build_schema(
        person_id=LONG,
        player_slug=TEXT,
        display_first_last=TEXT,
        player_position=TEXT,
        height=TEXT,
        weight=TEXT,
        fetched_at=TIMESTAMP,
    ),
    "player_list": build_schema(
        id=LONG, first_name=TEXT, last_name=TEXT, is_active=BOOLEAN
    ),
    "team_list": build_schema(id=LONG, full_name=TEXT, abbreviation=TEXT),
    "roster_feed": build_schema(team_id=LONG, season=TEXT, player_id=LONG, player=TEXT),
    "stint_csv_lines": build_schema(line_id=LONG, file_name=TEXT, csv_line=TEXT),
}
