"""Forecasts of coming matches, learnt from finished ones and tried on the latest of them."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arenaflow import config
from arenaflow.plans.analysis import dated_games, is_decided, with_history
from arenaflow.session import ensure_checkpoint_dir
from arenaflow.sources.tables import read_table

TEST_DAYS = 365


def advantages() -> dict[str, Column]:
    """Team 1's lead over team 2 in each respect, between -1 and 1; swapping the teams changes only the sign.

    A team without history has half of its matches won, no rank and no recent activity.
    """
    def lead(value) -> Column:
        return value(1) - value(2)

    def of(seat: int, name: str) -> Column:
        return F.col(f"team{seat}_{name}")

    one, two = of(1, "h2h_wins"), of(2, "h2h_wins")
    return {
        "form": lead(lambda t: (of(t, "wins_90d") + 2) / (of(t, "matches_90d") + 4)),
        "practice": lead(lambda t: of(t, "matches_90d") / (of(t, "matches_90d") + 10)),
        "standing": lead(lambda t: F.coalesce(1 / F.sqrt(of(t, "rank")), F.lit(0.0))),
        "freshness": lead(lambda t: F.coalesce(30 / (30 + of(t, "idle_days")), F.lit(0.0))),
        "duels": (one - two) / (one + two + 2),
    }


def fitted_weights(known: DataFrame, names: list[str]) -> list[float]:
    """Weights of a logistic regression without intercept and with a standard normal prior; all 0 without matches.

    Every match is entered from both sides, so the seats in which teams are stored don't matter.
    """
    matches = known.count()
    if not matches:
        return [0.0] * len(names)
    sides = F.array(*[
        F.struct(*[(sign * F.col(c)).alias(c) for c in names], won.cast("double").alias("label"))
        for sign, won in ((1, F.col("team1_won")), (-1, 1 - F.col("team1_won")))
    ])
    rows = VectorAssembler(inputCols=names, outputCol="features").transform(known.select(F.inline(sides)))
    trainer = LogisticRegression(regParam=1 / matches, fitIntercept=False, standardization=False, tol=1e-10, maxIter=200)
    return [float(w) for w in trainer.fit(rows).coefficients]


def match_forecast(matches: DataFrame, rankings: DataFrame, as_of: dt.date) -> DataFrame:
    """The chance that team 1 wins, for finished matches before ``as_of`` and for all coming ones.

    The model learns from finished matches that are over a year old ('train'). Those of the last year ('test') show how
    good its forecasts are. Of its teams a match knows only what happened before its day, or before ``as_of`` if it is
    still to come ('coming').
    """
    ensure_checkpoint_dir(matches.sparkSession)
    # Written once: dates are read from text by a long expression, which every later use would repeat.
    games = dated_games(matches, as_of).checkpoint()
    start, day, coming = F.lit(as_of), F.col("match_date"), F.col("status").isin("scheduled", "live")
    part = (
        F.when(coming, "coming")
        .when(is_decided() & (day < F.date_sub(start, TEST_DAYS)), "train")
        .when(is_decided() & (day < start), "test")
    )
    games = games.select(
        "match_id", "team1_id", "team2_id", day.alias("played_on"), part.alias("part"),
        F.when(~coming, F.col("team1_won")).alias("team1_won"), F.when(coming, start).otherwise(day).alias("match_date"),
    ).where(F.col("part").isNotNull())
    leads = advantages()
    # Training passes over the rows many times; the windows behind them run once.
    compared = with_history(games, rankings, as_of).select(
        "match_id", F.col("played_on").alias("match_date"), "team1_id", "team2_id", "part", "team1_won",
        *[value.alias(name) for name, value in leads.items()],
    ).checkpoint()
    weights = fitted_weights(compared.where(F.col("part") == "train"), list(leads))
    score = sum((F.lit(w) * F.col(name) for w, name in zip(weights, leads)), F.lit(0.0))
    return compared.select(
        "match_id", "match_date", "team1_id", "team2_id", "part", "team1_won", (1 / (1 + F.exp(-score))).alias("team1_chance")
    )


def match_forecast_job(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    tables = [read_table(spark, root, name) for name in ("matches", "world_rankings")]
    return match_forecast(*tables, config.as_date(as_of))
