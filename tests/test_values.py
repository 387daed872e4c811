"""Value cases for the text-cleaning expressions: each group states one rule and its edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from arenaflow.functions import numbers as N
from arenaflow.functions import urls as U

# rule -> (expression, {input text: expected value}); the texts are made up for the test
RULES = {
    "counts keep the sign and drop grouping": (N.parse_int, {"8,015": 8015, "-31": -31, "place 4": 4, "n/a": None}),
    "decimals drop currency and percent signs": (N.parse_float, {"0.97": 0.97, "€2,048.75": 2048.75, "-3.25%": -3.25}),
    "percents read with or without their sign": (N.parse_percent, {"61.2%": 61.2, "8": 8.0, "": None}),
    "money reads any grouping": (N.parse_money, {"€75 000": 75000, "$1,250": 1250, "TBA": None}),
    "a page's id needs no slug and ignores the query": (
        U.page_id,
        {
            "https://h.example/team/12": 12, "/team/14/c?ref=/x/99/y": 14, "/player/5/a/": 5,
            "/stats/teams/maps/77/b": 77, "https://h.example:80/events": None, "/ranking/teams/top": None,
        },
    ),
    "an id before the last part of a link": (U.id_at, {"/events/31/cup": 31, "/events/cup": None}),
}


@pytest.mark.parametrize("rule", RULES)
def test_rule(spark, rule):
    fn, wanted = RULES[rule]
    rows = spark.createDataFrame([(t,) for t in [*wanted, None]], "text string").select("text", fn(F.col("text")).alias("v"))
    assert {r.text: r.v for r in rows.collect()} == wanted | {None: None}


def test_a_count_and_a_percent_share_a_cell_in_either_order(spark):
    df = spark.createDataFrame([("12 (40.0%)",), ("40.0% (12)",), ("40.0%",), ("12",), (None,)], "cell string")
    count, percent = N.split_count_percent(F.col("cell"))
    assert [tuple(r) for r in df.select(count, percent).collect()] == [
        (12, 40.0), (12, 40.0), (None, 40.0), (12, None), (None, None),
    ]


def test_ratios_round_half_even_and_need_a_divisor(spark):
    df = spark.createDataFrame([(9, 8), (3, 8), (7, 3), (4, 0), (None, 2)], "n bigint, d bigint")
    assert [r[0] for r in df.select(N.safe_ratio(F.col("n"), F.col("d"))).collect()] == [1.12, 0.38, 2.33, None, None]
