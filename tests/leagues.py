"""Small league datasets for tests. All games, names and data quality issues are synthetic."""

import random
import uuid
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stintwise.sources.feeds import Feeds
from stintwise.sources.schemas import FEED_SCHEMAS

HOME, AWAY = 1610612701, 1610612702
EARLY_FETCH_AT = datetime(2024, 11, 1, 3, 30, 0, 123456, tzinfo=UTC)
LAST_LOAD_AT = datetime(2025, 1, 18, 6, 0, tzinfo=UTC)
LATE_FETCH_AT = LAST_LOAD_AT + timedelta(days=30)


class FeedRows:
    """Builder for raw feed rows."""

    def __init__(self):
        self.rows = defaultdict(list)

    def add(self, feed: str, **values) -> dict:
        if "game_id" in values:
            values["game_id"] = f"{int(values['game_id']):010d}"
        if "fetched_at" in FEED_SCHEMAS[feed].names:
            values.setdefault("fetched_at", EARLY_FETCH_AT)
        self.rows[feed].append(values)
        return values

    def action(
        self,
        game,
        action_id,
        elapsed_seconds,
        team=0,
        action_type="period",
        value=0,
        **overrides,
    ):
        """Add an action in regulation time, inferring the shot result from its type and value."""
        period = max(1, -int(-elapsed_seconds // 720))
        minutes, seconds = divmod(720 * period - elapsed_seconds, 60)
        defaults = {
            "period_num": period,
            "clock": f"PT{int(minutes):02d}M{seconds:05.2f}S",
            "team_id": team,
            "person_id": 0,
            "action_type": action_type,
            "shot_value": value,
            "shot_result": {"Missed Shot": "Missed"}.get(
                action_type, "Made" if value else ""
            ),
        }
        return self.add(
            "action_feed", game_id=game, action_id=action_id, **(defaults | overrides)
        )

    def spells(self, game, team, players, in_second, out_second, **overrides) -> None:
        times = {
            "in_time_real": round(10 * in_second),
            "out_time_real": round(10 * out_second),
        }
        for player in players:
            self.add(
                "rotation_feed",
                game_id=game,
                team_id=team,
                person_id=player,
                **times,
                **overrides,
            )

    def box_score(
        self, game, home_points, away_points, teams=(HOME, AWAY), **overrides
    ) -> None:
        for side, (team, points) in enumerate(
            zip(teams, (home_points, away_points), strict=True)
        ):
            self.add(
                "team_box_feed",
                game_id=game,
                side=side,
                team_id=team,
                points=points,
                **overrides,
            )

    def schedule(self, game, season="2024-25", teams=(HOME, AWAY), **overrides) -> None:
        for team in teams:
            self.add(
                "schedule_feed", game_id=game, team_id=team, season=season, **overrides
            )

    def table(self, feed: str) -> pa.Table:
        return pa.Table.from_pylist(
            self.rows[feed], to_arrow_schema(FEED_SCHEMAS[feed])
        )

    def feeds(self, spark: SparkSession) -> Feeds:
        tables = {feed: self.table(feed) for feed in FEED_SCHEMAS}
        return Feeds(lambda feed: spark.createDataFrame(tables[feed]))

    def write(self, feed_dir: Path) -> str:
        """Write each feed as a single Parquet file."""
        for feed in FEED_SCHEMAS:
            pq.write_table(self.table(feed), feed_dir / f"{feed}.parquet")
        return str(feed_dir)

    def deliver(self, feed_dir: Path) -> str:
        """Add a new Parquet file to the directory of each feed that has rows."""
        for feed in self.rows:
            (feed_dir / f"{feed}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                self.table(feed), feed_dir / f"{feed}.parquet" / uuid.uuid4().hex
            )
        return str(feed_dir)

    def shuffled_parts(self, num_batches: int) -> list["FeedRows"]:
        """Randomly split all rows into batches, regardless of game or fetch time."""
        batches = [FeedRows() for _ in range(num_batches)]
        rng = random.Random(num_batches)
        for feed, rows in self.rows.items():
            for row in rows:
                rng.choice(batches).rows[feed].append(row)
        return batches


def add_tied_game(
    rows: FeedRows, game: int, box_score: bool = True, **overrides
) -> FeedRows:
    """Add a 5-5 game where the home team substitutes two players on a made three at second 48."""
    rows.spells(game, HOME, [9, 10, 11], 0, 2880, **overrides)
    rows.spells(game, HOME, [12, 13], 0, 48, **overrides)
    rows.spells(game, HOME, [14, 15], 48, 2880, **overrides)
    rows.spells(game, AWAY, [21, 22, 23, 24, 25], 0, 2880, **overrides)
    rows.action(game, 1, 0, **overrides)
    rows.action(game, 2, 20, HOME, "Made Shot", 2, person_id=9, **overrides)
    rows.action(game, 3, 35, AWAY, "Made Shot", 3, person_id=21, **overrides)
    rows.action(game, 4, 48, HOME, "Made Shot", 3, person_id=10, **overrides)
    rows.action(game, 5, 48, HOME, "Substitution", person_id=12, **overrides)
    rows.action(game, 6, 1080, HOME, "Missed Shot", 2, person_id=9, **overrides)
    rows.action(game, 7, 2870, AWAY, "Made Shot", 2, person_id=22, **overrides)
    rows.action(game, 8, 2880, **overrides)
    rows.schedule(game)
    if box_score:
        rows.box_score(game, 5, 5, **overrides)
    return rows


# Synthetic strings that file formats and parsers tend to mangle.
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "  padded  ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    '\\"',
    "\\N",
    "null",
    "two\nlines",
    "cr\rand\r\ncrlf",
    "ends with a break\n",
    "#not a comment",
    "\ufeffmark",
    "tab\tand\x00nul",
    "Zoë Ñúñez 🏀",
    "line\u2028separator",
    "STEAL and BLOCK " * 300,
)
_SURNAMES = (
    "Lee",
    "Leeson",
    "Lee",
    "O'Neal Jr.",
    "Ñúñez",
    "van der Berg",
    "(X+",
    "𝒜b",
    "FORd",
)
_ACTION_TYPES = (
    *["Made Shot", "Missed Shot", "Free Throw", "Rebound", "Substitution"] * 3,
    *["Turnover", "Foul", "", "", None, "Made Shot ", "substitution"],
)
_BAD_CLOCKS = (
    None,
    "",
    "pt01m00.00s",
    "PT1M00.00S",
    "PT01M00.00S\n",
    "PT٠١M00.00S",
    "x" * 16,
)
_WEIGHTS = ("210", " 0205 ", "210 lb", "12345", "-5", "200\n", "", None)
_SQUADS = {
    HOME
    + team: [
        -3 - team,
        9 + team,
        100 + team,
        *range(5_000_000_000 + 10 * team, 2**40)[:6],
    ]
    for team in range(4)
}


def generate_malformed_league(seed: int = 7) -> FeedRows:
    """Generate 24 short games covering every kind of malformed data the readers must handle."""
    rows, rng = FeedRows(), random.Random(seed)
    _add_people(rows, rng)
    for game_index in range(24):
        game = (
            9_999_999_999 - game_index
            if game_index % 6 == 0
            else 22_400_000 + game_index
        )
        teams = rng.sample(sorted(_SQUADS), 2)
        _add_player_box_rows(rows, rng, game, teams, game_index)
        if game_index != 1:
            _add_rotations(
                rows, rng, game, teams[:1] if game_index == 2 else teams, game_index
            )
        if game_index != 3:
            _add_actions(
                rows,
                rng,
                game,
                [*teams, HOME + 9] if game_index == 4 else teams,
                game_index,
            )
    _add_stint_lines(rows)
    for feed, schema in FEED_SCHEMAS.items():
        if "id" not in schema.names and "line_id" not in schema.names:
            rows.rows[feed] += rng.choices(rows.rows[feed], k=len(rows.rows[feed]) // 5)
        rng.shuffle(rows.rows[feed])
    return rows


def _add_people(rows: FeedRows, rng: random.Random) -> None:
    for team, squad in _SQUADS.items():
        if team != HOME:
            rows.add(
                "team_list",
                id=team,
                full_name=rng.choice(EDGE_CASE_TEXTS[1:]),
                abbreviation="DUP",
            )
        for player, surname in zip(squad, _SURNAMES, strict=True):
            first_name = rng.choice(["Kai", "Kim", "𝒦o", "", None])
            names = {"first_name": first_name, "last_name": surname}
            rows.add("player_list", id=player, **names, is_active=rng.random() < 0.7)
            for season in rng.sample(["2022-23", "2023-24", "2024-25", "2024-25"], 3):
                name = rng.choice([f"Kai {surname}", f"Kai {surname}", None])
                rows.add(
                    "roster_feed",
                    team_id=team,
                    season=season,
                    player_id=player,
                    player=name,
                )
            for fetched_at in rng.sample(
                [EARLY_FETCH_AT, LAST_LOAD_AT, LATE_FETCH_AT],
                rng.choice([0, 1, 1, 2, 2]),
            ):
                rows.add(
                    "profile_feed",
                    person_id=player,
                    player_slug=rng.choice(EDGE_CASE_TEXTS),
                    display_first_last=rng.choice(EDGE_CASE_TEXTS[:5]),
                    player_position=rng.choice(
                        ["Guard", "Center", "Guard-Forward", "", None]
                    ),
                    height=rng.choice(["6-7", " ", "", None]),
                    weight=rng.choice(_WEIGHTS),
                    fetched_at=fetched_at,
                )


def _add_player_box_rows(
    rows: FeedRows, rng: random.Random, game: int, teams: list, game_index: int
) -> None:
    season = ("2024-25", "2023-24", "2024-25", "2022-23")[game_index % 4]
    for _ in range(0 if game_index == 5 else rng.choice([1, 1, 2])):
        rows.schedule(
            game,
            season,
            teams,
            season_type=rng.choice(["Regular Season", "Playoffs", "Pre Season", None]),
            game_date=rng.choice([None, *(date(2025, 1, day) for day in range(1, 9))]),
        )
    rows.box_score(game, 50, 48, teams)
    scores = [rng.choice([None, 99, 100, 100, 104, 105, 106]) for _ in teams]
    rows.box_score(
        game,
        *scores,
        [HOME + 9, teams[1]] if game_index == 7 else teams,
        fetched_at=LATE_FETCH_AT,
    )
    if game_index == 8:
        for row in rows.rows["team_box_feed"][-3::2]:
            row["side"] = 2
    for team in teams:
        for player_index, player in enumerate(_SQUADS[team] if game_index != 9 else []):
            position = rng.choice(
                ["G"] * 8 + [" ", None] if player_index < 5 else ["", "", "", None]
            )
            values = {"team_id": team, "person_id": player, "start_position": position}
            rows.add("player_box_feed", game_id=game, **values)


def _add_rotations(
    rows: FeedRows, rng: random.Random, game: int, teams: list, game_index: int
) -> None:
    for team in teams:
        squad = _SQUADS[teams[0] if game_index == 10 else team]
        start = rng.choice([0] * 8 + [-2, 30])
        end = rng.choice([2880, 2880, 3180])
        substitution_times = {*rng.sample(range(60, 2880, 30), 5), 1500, 1500.4, 2700}
        on_court = squad[:5]
        for in_second, out_second in pairwise(
            [start, *sorted(substitution_times), end]
        ):
            rows.spells(game, team, on_court, in_second, out_second)
            on_court = rng.sample(squad[:6] if rng.random() < 0.7 else squad, 5)
        rows.spells(game, team, squad[:1], 35, 45, fetched_at=LATE_FETCH_AT)
        rows.spells(game, team, squad[-1:], 900, rng.choice([900, 800]))
        if game_index == 11:
            rows.spells(game, team, [77], 100, 200, fetched_at=LATE_FETCH_AT)
        if game_index == 13:
            rows.spells(game, team, squad[:5], 4000, 4100)


def _add_actions(
    rows: FeedRows, rng: random.Random, game: int, teams: list, game_index: int
) -> None:
    id_step = rng.choice([1, 1, 7, 2**40])
    action_times = sorted(
        rng.choices([*range(0, 2881, 20), *range(2500, 2881, 5)], k=90)
    )
    for action_number, elapsed_seconds in enumerate(action_times, start=1):
        team = rng.choice([*teams * 8, 0, None])
        player, surname = rng.choice(
            list(zip(_SQUADS.get(team, [0] * 9), _SURNAMES, strict=True))
        )
        substitution = (
            f"SUB: {rng.choice([*_SURNAMES, 'ee', 'Nobody', ''])} FOR {surname}"
        )
        row = rows.action(
            game,
            action_number * id_step,
            elapsed_seconds,
            team,
            rng.choice(_ACTION_TYPES),
            person_id=rng.choice([player] * 9 + [0, None, HOME]),
            player_name=rng.choice([surname] * 3 + ["", None]),
            player_name_i=rng.choice(
                [f"K. {surname}", f"𝒦. {surname[1:]}", "K. ", "K.Lee", None]
            ),
            description=rng.choice(
                [substitution] * 40 + ["SUB: Lee", "a: b: c FOR d", *EDGE_CASE_TEXTS]
            ),
            sub_type=rng.choice(EDGE_CASE_TEXTS[:4]),
            shot_value=rng.choice([0, 1, 2, 3, None]),
            shot_result=rng.choice(["Made", "Made", "Missed", "made", "", None]),
            fetched_at=(
                LATE_FETCH_AT
                if game_index == 14
                else EARLY_FETCH_AT + timedelta(hours=4 * game_index)
            ),
        )
        if game_index == 15 or rng.random() < 0.05:
            row["clock"] = rng.choice(_BAD_CLOCKS)
        elif rng.random() < 0.1:
            row["period_num"] = rng.choice([None, 0, 1, 5, 6, 2**31 - 1])
            row["clock"] = rng.choice([row["clock"], "PT99M99.95S", "PT00M00.45S"])
        if rng.random() < 0.05:
            correction = rng.choice(
                [{"clock": None}, {"shot_value": 3}, {"team_id": teams[0]}]
            )
            rows.add(
                "action_feed",
                **(
                    row | correction | {"fetched_at": LATE_FETCH_AT + timedelta(days=1)}
                ),
            )


def _add_stint_lines(rows: FeedRows) -> None:
    valid_line = f"22100001,{HOME},1,2,54,378.0,30,4,100,2,10,30-4-100-2-10"
    lines = [
        "game_id,team_id,period",
        valid_line,
        valid_line,
        valid_line.replace(str(HOME), str(AWAY)),
        valid_line.replace("378.0", "-0.5"),
        valid_line.replace("378.0", "378."),
        valid_line.replace("378.0", "1e3"),
        valid_line.replace(",30,", ",004,"),
        valid_line.replace(",30,", f",{'9' * 18},"),
        valid_line.replace(",30,", f",{'9' * 19},"),
        valid_line.replace(",54,", ", 54,"),
        valid_line.replace(",54,", ",٥٤,"),
        valid_line.replace(",10,", ",10\n,"),
        valid_line.removesuffix("30-4-100-2-10"),
        valid_line + '"\n',
        valid_line + ",extra",
        *EDGE_CASE_TEXTS,
    ]
    for line_id, line in enumerate(lines):
        rows.add(
            "stint_csv_lines",
            line_id=line_id,
            file_name=f"{line_id % 2}.csv",
            csv_line=line,
        )
