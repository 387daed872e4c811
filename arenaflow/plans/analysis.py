"""Analysis over the loaded warehouse: player seasons, gaps in the stored matches, and features for match prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.functions import matches as M
from arenaflow.operators.entity_pages import claimed_maps
from arenaflow.operators.pages import usable_pages
from arenaflow.operators.positions import number_rows
from arenaflow.operators.worklist import match_url
from arenaflow.plans.snapshot import MATCH_DATES_SQL
from arenaflow.session import ensure_checkpoint_dir, new_run_folder
from arenaflow.sources.tables import read_table

RECENT_DAYS = 90


def match_date(as_of: dt.date) -> Column:
    s1, s2 = F.col("team1_score"), F.col("team2_score")
    return M.resolve_match_date(F.col("date"), F.col("timestamp"), F.col("status"), s1, s2, as_of)[0]


def is_completed() -> Column:
    return M.normalize_status(F.col("status"), F.col("team1_score"), F.col("team2_score")) == "completed"


def player_seasons(stats: DataFrame, matches: DataFrame, maps: DataFrame, as_of: dt.date) -> DataFrame:
    """Statistics per player and year of the match date; averages are weighted by the rounds of each map.

    A map without known rounds counts in the sums but not in the averages.
    """
    dated = matches.select("match_id", match_date(as_of).alias("day")).where(F.col("day").isNotNull())
    rounds = maps.select("match_id", "map_number", (F.col("team1_score") + F.col("team2_score")).alias("rounds"))
    rows = stats.where(F.col("side") == "overall").join(dated, "match_id").join(rounds, ["match_id", "map_number"], "left")
    weight = F.when(F.col("rounds") > 0, F.col("rounds"))

    def average(name: str) -> Column:
        value = F.col(name)
        return (F.sum(value * weight) / F.sum(F.when(value.isNotNull(), weight))).alias(name)

    won, lost = F.col("opening_kills"), F.col("opening_deaths")
    duels = won + lost
    return rows.groupBy("player_id", F.year("day").alias("year")).agg(
        F.max_by("player_name", F.struct("day", "match_id", "map_number")).alias("player_name"),
        F.count("*").alias("maps"),
        *[F.sum(c).alias(c) for c in ("kills", "deaths", "assists")],
        F.try_divide(F.sum("kills"), F.sum("deaths")).alias("kd_ratio"),
        *[average(c) for c in ("rating_2", "adr", "kast")],
        F.try_divide(F.sum(F.when(duels.isNotNull(), won)), F.sum(duels)).alias("opening_success"),
    )


def match_gaps(matches: DataFrame, maps: DataFrame, stats: DataFrame, base: str = config.DEFAULT_SITE) -> DataFrame:
    """Completed matches whose stored maps or scoreboards are incomplete or contradict the winner, with their page."""
    boards = stats.where(F.col("side") == "overall").select("match_id", "map_number", F.lit(1).alias("scored")).distinct()
    stored = maps.join(boards, ["match_id", "map_number"], "left").groupBy("match_id").agg(
        F.count("*").alias("maps_stored"),
        F.count_if(F.col("scored").isNull()).alias("maps_unscored"),
        # Above 0 when team 1 has the higher score on more of the maps.
        F.sum(F.signum(F.col("team1_score") - F.col("team2_score"))).alias("lead"),
    )
    total = F.col("team1_score") + F.col("team2_score")
    one, two, winner = F.col("team1_id"), F.col("team2_id"), F.col("winner_id")
    conflict = (one != two) & (((winner == one) & (F.col("lead") < 0)) | ((winner == two) & (F.col("lead") > 0)))
    rows = matches.where(is_completed()).join(stored, "match_id", "left").select(
        "match_id",
        F.when(total > 5, 1).when(total >= 1, total).cast("bigint").alias("maps_expected"),
        F.coalesce("maps_stored", F.lit(0)).cast("bigint").alias("maps_stored"),
        F.coalesce("maps_unscored", F.lit(0)).cast("bigint").alias("maps_unscored"),
        F.when(conflict, 1).otherwise(0).alias("winner_conflict"),
        match_url(base).alias("url"),
    )
    incomplete = F.coalesce(F.col("maps_stored") != F.col("maps_expected"), F.lit(False))
    return rows.where(
        (F.col("maps_stored") == 0) | incomplete | (F.col("maps_unscored") > 0) | (F.col("winner_conflict") == 1)
    )


def first_team_won() -> Column:
    """1 or 0 by the named winner, else by the score; NULL when neither tells."""
    winner = F.col("winner_id")
    return (
        F.when(winner == F.col("team1_id"), 1).when(winner == F.col("team2_id"), 0)
        .when(F.col("team1_score") > F.col("team2_score"), 1).when(F.col("team2_score") > F.col("team1_score"), 0)
    )


HISTORY = [f"team{seat}_{c}" for c in ("matches_90d", "wins_90d", "idle_days", "rank", "h2h_wins") for seat in (1, 2)]


def dated_games(matches: DataFrame, as_of: dt.date) -> DataFrame:
    """Matches of two different teams: (match_id, match_date, team1_id, team2_id, team1_won, status)."""
    return matches.where(F.col("team1_id") != F.col("team2_id")).select(
        "match_id", match_date(as_of).alias("match_date"), "team1_id", "team2_id", first_team_won().alias("team1_won"),
        M.normalize_status(F.col("status"), F.col("team1_score"), F.col("team2_score")).alias("status"),
    )


def is_decided() -> Column:
    """Whether a dated game is finished and has both a date and a winner."""
    return (F.col("status") == "completed") & F.col("match_date").isNotNull() & F.col("team1_won").isNotNull()


def match_features(matches: DataFrame, rankings: DataFrame, as_of: dt.date) -> DataFrame:
    """Per finished match, what was known about both teams before its day, and whether team 1 won."""
    games = with_history(dated_games(matches, as_of).where(is_decided()), rankings, as_of)
    return games.select("match_id", "match_date", "team1_id", "team2_id", *HISTORY, "team1_won")


def with_history(games: DataFrame, rankings: DataFrame, as_of: dt.date) -> DataFrame:
    """Add the ``HISTORY`` of both teams before ``match_date``; games without a result (NULL) count for no team.

    History is first reduced to one row per team and day (and per pair of teams and day), so the windows
    over it are bounded by the calendar, not by how often a team plays.
    """
    one, two = F.col("team1_id"), F.col("team2_id")
    seats = F.array(
        F.struct(one.alias("team"), two.alias("other"), F.col("team1_won").alias("won")),
        F.struct(two.alias("team"), one.alias("other"), (1 - F.col("team1_won")).alias("won")),
    )
    played = games.select("match_date", F.inline(seats))
    number = F.unix_date("match_date")
    recent = Window.partitionBy("team").orderBy(number).rangeBetween(-RECENT_DAYS, -1)
    before = F.lag("match_date").over(Window.partitionBy("team").orderBy(number))
    form = played.groupBy("team", "match_date").agg(F.count("won").alias("n"), F.sum("won").alias("w")).select(
        "team", "match_date",
        F.coalesce(F.sum("n").over(recent), F.lit(0)).alias("matches_90d"),
        F.coalesce(F.sum("w").over(recent), F.lit(0)).alias("wins_90d"),
        F.datediff("match_date", before).cast("bigint").alias("idle_days"),
    )
    earlier = Window.partitionBy("team", "other").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    duels = played.groupBy("team", "other", "match_date").agg(F.sum("won").alias("w")).select(
        "team", "other", "match_date", F.coalesce(F.sum("w").over(earlier), F.lit(0)).alias("h2h_wins")
    )

    # Each ranking week holds for the days after it, up to the next week; the calendar bounds their number.
    ranked = rankings.select(F.try_to_date("snapshot_date", "yyyy-MM-dd").alias("week"), F.col("team_id").alias("team"), "rank")
    end = F.lit(dt.date(as_of.year + 1, 12, 31))
    weeks = ranked.select("week").where(F.col("week") < end).distinct()
    until = F.coalesce(F.lead("week").over(Window.orderBy("week")), end)
    days = weeks.select("week", until.alias("until")).select(
        "week", F.explode(F.sequence(F.date_add("week", 1), F.col("until"))).alias("match_date")
    )
    best = ranked.groupBy("week", "team").agg(F.min("rank").alias("rank"))
    form = form.join(days, "match_date", "left").join(best, ["week", "team"], "left").drop("week")

    out = games
    for seat, team, other in ((1, "team1_id", "team2_id"), (2, "team2_id", "team1_id")):
        names = {c: f"team{seat}_{c}" for c in ("matches_90d", "wins_90d", "idle_days", "rank")}
        out = out.join(form.withColumnsRenamed({"team": team} | names), [team, "match_date"])
        mine = duels.withColumnsRenamed({"team": team, "other": other, "h2h_wins": f"team{seat}_h2h_wins"})
        out = out.join(mine, [team, other, "match_date"])
    return out


def team_strength(matches: DataFrame) -> DataFrame:
    """Matches, wins and odds against an average team, for every team with a decided match.

    Strengths are the coefficients of a logistic regression on who played whom, with a standard normal prior; a team's
    odds are exp(strength). Matches are first counted per winner and loser, so training works on pairs of teams however
    often they met. The model is one vector with two numbers per team, as Spark's trainers keep it.

    Every pair is entered from both sides, with the teams in separate halves of the vector. The halves then mirror each
    other, each holding the strengths.
    """
    one, two = F.col("team1_id"), F.col("team2_id")
    won = first_team_won()
    decided = matches.where(is_completed() & (one != two) & won.isNotNull())
    pairs = decided.groupBy(
        F.when(won == 1, one).otherwise(two).alias("winner"), F.when(won == 1, two).otherwise(one).alias("loser")
    ).agg(F.count("*").alias("n"))
    ensure_checkpoint_dir(matches.sparkSession)
    pairs = pairs.checkpoint()
    seats = F.array(
        F.struct(F.col("winner").alias("team_id"), F.col("n").alias("wins")),
        F.struct(F.col("loser").alias("team_id"), F.lit(0).cast("bigint").alias("wins")),
    )
    teams = pairs.select("n", F.inline(seats)).groupBy("team_id").agg(F.sum("n").alias("matches"), F.sum("wins").alias("wins"))
    teams = number_rows(teams, ["team_id"], "place").checkpoint()
    size = teams.agg(F.count("*").alias("teams"), F.sum("matches").alias("entries")).first()
    if not size["teams"]:
        return teams.select("team_id", "matches", "wins", F.lit(None).cast("double").alias("odds"))

    # Place 0 up to the last team, and one more that stands for nobody and is written as all zeros.
    place = F.col("place") - 1
    nobody = matches.sparkSession.range(1).select(*[F.lit(float(size["teams"])).alias(c) for c in ("left", "right")])
    halves = OneHotEncoder(inputCols=["left", "right"], outputCols=["a", "b"], dropLast=True).fit(nobody)
    joined = VectorAssembler(inputCols=["a", "b"], outputCol="features")

    def vectors(rows: DataFrame) -> DataFrame:
        return joined.transform(halves.transform(rows))

    at = teams.select("team_id", place.cast("double").alias("at"))
    placed = pairs.join(at.toDF("winner", "w"), "winner").join(at.toDF("loser", "l"), "loser")
    sides = F.array(
        F.struct(F.col("w").alias("left"), F.col("l").alias("right"), F.lit(1.0).alias("label")),
        F.struct(F.col("l").alias("left"), F.col("w").alias("right"), F.lit(0.0).alias("label")),
    )
    trainer = LogisticRegression(
        weightCol="n", regParam=1 / size["entries"], fitIntercept=False, standardization=False, tol=1e-12, maxIter=1000
    )
    model = trainer.fit(vectors(placed.select(F.col("n").cast("double").alias("n"), F.inline(sides))))
    # A trained model holds its session through its training summary, and a session that observed metrics can't be sent
    # to tasks. The stored model has no summary.
    path = new_run_folder(matches.sparkSession, "team_strength")
    model.save(path)
    model = LogisticRegressionModel.load(path)
    alone = teams.select("team_id", "matches", "wins", place.cast("double").alias("left"), F.lit(float(size["teams"])).alias("right"))
    strength = vector_to_array("rawPrediction")[1]
    return model.transform(vectors(alone)).select("team_id", "matches", "wins", F.exp(strength).alias("odds"))


def player_event_coverage(pages: DataFrame, matches: DataFrame, stats: DataFrame) -> DataFrame:
    """Maps per player and event: claimed by the player's statistics page, stored as scoreboards, and missing.

    Only players with such a page are compared; for them, events that are stored but not claimed are listed too.
    """
    seen = usable_pages(pages, ["player_events"]).select(F.col("item_key").try_cast("bigint").alias("player_id"))
    events = matches.where(F.col("event_id").isNotNull()).select("match_id", "event_id")
    boards = stats.where(F.col("side") == "overall").join(seen.distinct(), "player_id", "left_semi")
    stored = boards.select("player_id", "match_id", "map_number").distinct().join(events, "match_id")
    stored = stored.groupBy("player_id", "event_id").agg(F.count("*").alias("stored_maps"))
    claims = claimed_maps(pages).withColumn("claimed", F.lit(True))
    claimed = F.when(F.col("claimed"), F.col("claimed_maps")).otherwise(0)
    held = F.coalesce("stored_maps", F.lit(0))
    return claims.join(stored, ["player_id", "event_id"], "full").select(
        "player_id", "event_id", "event_name",
        claimed.alias("claimed_maps"),
        held.alias("stored_maps"),
        F.when(claimed.isNotNull(), F.greatest(claimed - held, F.lit(0))).alias("missing_maps"),
    )


def player_seasons_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    tables = [read_table(spark, root, t) for t in ("player_match_stats", "matches", "map_results")]
    return player_seasons(*tables, config.as_date(as_of))


def match_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return match_gaps(*[read_table(spark, root, t) for t in ("matches", "map_results", "player_match_stats")])


def team_strength_job(spark: SparkSession, root: str) -> DataFrame:
    return team_strength(read_table(spark, root, "matches"))


def player_event_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    return player_event_coverage(*[read_table(spark, root, t) for t in ("stats_pages", "matches", "player_match_stats")])


def match_features_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    return match_features(read_table(spark, root, "matches"), read_table(spark, root, "world_rankings"), config.as_date(as_of))


# Reference SQL (DuckDB dialect) for the default parameters.
PLAYER_SEASONS_SQL = f"""
WITH r AS (
  SELECT p.*, d.match_date AS day, CASE WHEN m.team1_score + m.team2_score > 0 THEN m.team1_score + m.team2_score END AS w
  FROM player_match_stats p JOIN ({MATCH_DATES_SQL}) d ON d.match_id = p.match_id AND d.match_date IS NOT NULL
  LEFT JOIN map_results m ON m.match_id = p.match_id AND m.map_number = p.map_number
  WHERE side = 'overall')
SELECT player_id, CAST(year(day) AS INTEGER) AS year, last(player_name ORDER BY day, match_id, map_number) AS player_name,
  count(*) AS maps, CAST(sum(kills) AS BIGINT) AS kills, CAST(sum(deaths) AS BIGINT) AS deaths,
  CAST(sum(assists) AS BIGINT) AS assists, sum(kills) / nullif(sum(deaths), 0) AS kd_ratio,
  sum(rating_2 * w) / sum(w) FILTER (WHERE rating_2 IS NOT NULL) AS rating_2,
  sum(adr * w) / sum(w) FILTER (WHERE adr IS NOT NULL) AS adr,
  sum(kast * w) / sum(w) FILTER (WHERE kast IS NOT NULL) AS kast,
  sum(opening_kills) FILTER (WHERE opening_deaths IS NOT NULL) / nullif(sum(opening_kills + opening_deaths), 0) AS opening_success
FROM r GROUP BY player_id, year(day)
"""

MATCH_GAPS_SQL = f"""
WITH b AS (SELECT DISTINCT match_id, map_number FROM player_match_stats WHERE side = 'overall'),
s AS (SELECT m.match_id, count(*) AS n, count(*) FILTER (WHERE b.match_id IS NULL) AS missing,
    count(*) FILTER (WHERE team1_score > team2_score) AS w1, count(*) FILTER (WHERE team2_score > team1_score) AS w2
  FROM map_results m LEFT JOIN b ON b.match_id = m.match_id AND b.map_number = m.map_number GROUP BY m.match_id),
g AS (SELECT d.match_id,
    CASE WHEN team1_score + team2_score > 5 THEN 1 WHEN team1_score + team2_score >= 1 THEN team1_score + team2_score END AS maps_expected,
    coalesce(n, 0) AS maps_stored, coalesce(missing, 0) AS maps_unscored,
    CASE WHEN team1_id <> team2_id AND ((winner_id = team1_id AND w2 > w1) OR (winner_id = team2_id AND w1 > w2))
         THEN 1 ELSE 0 END AS winner_conflict,
    CASE WHEN source_url <> '' THEN source_url
         ELSE '{config.DEFAULT_SITE.rstrip("/")}/matches/' || CAST(d.match_id AS VARCHAR) || '/match' END AS url
  FROM ({MATCH_DATES_SQL}) d LEFT JOIN s ON s.match_id = d.match_id WHERE norm_status = 'completed')
SELECT * FROM g WHERE maps_stored = 0 OR maps_stored <> maps_expected OR maps_unscored > 0 OR winner_conflict = 1
"""


def _seat_sql(seat: int, other: int) -> dict[str, str]:
    past = f"FROM s WHERE s.team = v.team{seat}_id AND s.day < v.match_date"
    return {
        "matches_90d": f"(SELECT count(*) {past} AND s.day >= v.match_date - {RECENT_DAYS})",
        "wins_90d": f"(SELECT CAST(coalesce(sum(won), 0) AS BIGINT) {past} AND s.day >= v.match_date - {RECENT_DAYS})",
        "idle_days": f"(SELECT v.match_date - max(s.day) {past})",
        "rank": f"(SELECT min(rank) FROM k WHERE k.team_id = v.team{seat}_id"
                " AND k.week = (SELECT max(week) FROM k WHERE week < v.match_date))",
        "h2h_wins": f"(SELECT CAST(coalesce(sum(won), 0) AS BIGINT) {past} AND s.other = v.team{other}_id)",
    }


_FEATURES_SQL = ", ".join(
    f"{_seat_sql(seat, 3 - seat)[c]} AS team{seat}_{c}"
    for c in ("matches_90d", "wins_90d", "idle_days", "rank", "h2h_wins") for seat in (1, 2)
)
MATCH_FEATURES_SQL = f"""
WITH u AS (SELECT match_id, match_date, team1_id, team2_id,
    CASE WHEN winner_id = team1_id THEN 1 WHEN winner_id = team2_id THEN 0
         WHEN team1_score > team2_score THEN 1 WHEN team2_score > team1_score THEN 0 END AS team1_won
  FROM ({MATCH_DATES_SQL}) WHERE norm_status = 'completed' AND match_date IS NOT NULL AND team1_id <> team2_id),
v AS (SELECT * FROM u WHERE team1_won IS NOT NULL),
s AS (SELECT match_date AS day, team1_id AS team, team2_id AS other, team1_won AS won FROM v
  UNION ALL SELECT match_date, team2_id, team1_id, 1 - team1_won FROM v),
k AS (SELECT CAST(try_strptime(snapshot_date, '%Y-%m-%d') AS DATE) AS week, team_id, rank FROM world_rankings)
SELECT match_id, match_date, team1_id, team2_id, {_FEATURES_SQL}, team1_won FROM v
"""
