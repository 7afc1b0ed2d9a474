"""Build hockey results from JSON responses with one record per team and game."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gleanery.functions.dates import parse_wall_clock_time
from gleanery.operators.joins import join_on
from gleanery.operators.ordered import OrderedGroups, compute_value_ranks
from gleanery.operators.ratings import compute_adjusted_strengths
from gleanery.operators.rows import explode_numbered, latest_per_key
from gleanery.plans.runs import JobOutputs
from gleanery.sources import fetch_log
from gleanery.sources.fetch_log import FETCH_ORDER_COLUMNS
from gleanery.sources.json_text import parse_json_records
from gleanery.sources.tables import read_table
from gleanery.stores import RunLog
from gleanery.workspace import cached, materialize

GAME_SCHEMA = (
    "gameId bigint, gameDate string, gameTypeId int, team string, opponent string, venue string, "
    "goalsFor int, goalsAgainst int, shotsFor int, wins int, points int"
)
# Maps output column names to API field names.
FIELD_MAPPING = {
    "game_id": "gameId",
    "team": "team",
    "opponent": "opponent",
    "venue": "venue",
    "goals_for": "goalsFor",
    "goals_against": "goalsAgainst",
    "shots_for": "shotsFor",
    "wins": "wins",
    "points": "points",
}
AVERAGE_RATING = 100


@dataclass(frozen=True)
class Season:
    """An inclusive date range and a game type to filter on. Type 2 is the regular season."""

    first_day: date = date(2018, 10, 4)
    last_day: date = date(2019, 5, 16)
    game_type: int = 2


def read_game_lists(responses: DataFrame) -> DataFrame:
    """Parse each current response into `records`. Any invalid date rejects the whole response."""

    def is_invalid_date(text: Column) -> Column:
        return text.isNotNull() & parse_wall_clock_time(text).isNull()

    parsed = parse_json_records(
        fetch_log.current(fetch_log.filter_by_kind(responses, "games")),
        "data",
        GAME_SCHEMA,
    )
    date_error = F.when(F.exists("records.gameDate", is_invalid_date), "bad_date")
    return parsed.withColumn("reason", F.coalesce("reason", date_error))


def extract_season_records(
    game_lists: DataFrame, season: Season = Season()
) -> DataFrame:
    """Return the season's records with lineage columns, including duplicates and corrections."""
    records = explode_numbered(
        fetch_log.filter_accepted(game_lists), "records", "record_no", "game"
    )
    typed_records = records.filter(F.col("game.gameTypeId") == season.game_type).select(
        "site_id",
        *FETCH_ORDER_COLUMNS,
        "record_no",
        parse_wall_clock_time("game.gameDate").alias("game_date"),
        *[F.col(f"game.{field}").alias(name) for name, field in FIELD_MAPPING.items()],
    )
    return typed_records.filter(
        typed_records.game_date.cast("date").between(season.first_day, season.last_day)
    )


def build_season_log(responses: DataFrame, season: Season, log: RunLog) -> DataFrame:
    """Number the season's records by date within each site, and log rejected responses."""
    with cached(read_game_lists(responses)) as game_lists:
        log.write_list("rejects", fetch_log.rejects(game_lists))
        order_columns = ["game_date", "fetch_id", "record_no"]
        ordered = OrderedGroups.of(
            extract_season_records(game_lists, season), ["site_id"], order_columns
        )
    numbered = ordered.with_total_before("earlier", F.lit(1)).rows()
    return numbered.selectExpr(
        "site_id", "earlier + 1 AS position", "game_date", *FIELD_MAPPING
    )


def deduplicate_game_records(records: DataFrame) -> DataFrame:
    """Return the latest record for each team and game, dropping those with a null team or game ID."""
    valid_records = records.filter("game_id IS NOT NULL AND team IS NOT NULL")
    return latest_per_key(
        valid_records,
        ["site_id", "game_id", "team"],
        [*FETCH_ORDER_COLUMNS, "record_no"],
    )


def compute_standings(game_records: DataFrame) -> DataFrame:
    """Compute each team's totals and its `standing` by points, then wins; ties share a rank."""
    sum_columns = ("wins", "points", "goals_for", "goals_against")
    team_totals = game_records.groupBy("site_id", "team").agg(
        F.count("*").alias("games"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in sum_columns],
    )
    team_totals = materialize(team_totals)
    ranks = compute_value_ranks(team_totals, ["site_id"], ["points", "wins"])
    return join_on(team_totals, ranks, ["site_id", "points", "wins"]).selectExpr(
        *team_totals.columns, "int(n_rows - n_lower - n_equal + 1) AS standing"
    )


def compute_ratings(game_records: DataFrame) -> DataFrame:
    """Rate each team by opponent-adjusted goal difference per game; 100 is average."""
    margins = game_records.selectExpr(
        "site_id", "team", "opponent", "bigint(goals_for) - goals_against AS margin"
    )
    strengths = compute_adjusted_strengths(margins.dropna(), ["site_id"])
    rating = (F.col("strength") + AVERAGE_RATING).alias("rating")
    return strengths.select("site_id", "team", "games", rating)


def _read_deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    game_lists = read_game_lists(read_table(spark, data_dir, "api_responses"))
    return deduplicate_game_records(extract_season_records(game_lists))


def game_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = Season.first_day,
    end: date = Season.last_day,
    game_type: int = Season.game_type,
) -> DataFrame:
    """List each league's team records for a game type and date range, numbered in date order."""
    responses = read_table(spark, data_dir, "api_responses")
    return build_season_log(
        responses, Season(start, end, game_type), JobOutputs(spark, out_dir).log
    )


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each league's standings from the deduplicated game records."""
    return compute_standings(_read_deduplicated_records(spark, data_dir))


def team_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by goal difference, adjusted for the strength of their opponents."""
    return compute_ratings(_read_deduplicated_records(spark, data_dir))
