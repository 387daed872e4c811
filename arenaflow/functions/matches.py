"""Match-level rules: status normalisation, the match date and the winner.

These are the rules behind the published snapshot; each returns plain column expressions so a
snapshot is one projection over the matches table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from arenaflow.functions.dates import date_of_epoch_seconds, floor_div
from arenaflow.functions.text import blank_to_null, strip

# Raw status spellings (trimmed, lower-cased) and the normalised status each one means.
STATUS_SPELLINGS = {
    "completed": "completed",
    "complete": "completed",
    "finished": "completed",
    "live": "live",
    "ongoing": "live",
    "upcoming": "scheduled",
    "scheduled": "scheduled",
    "notstarted": "scheduled",
    "canceled": "canceled",
    "cancelled": "canceled",
    "postponed": "postponed",
}

# Earliest plausible year of a match date written as text, and of one derived from an epoch value.
TEXT_DATE_MIN_YEAR = 2000
EPOCH_DATE_MIN_YEAR = 2015


def _status_map() -> Column:
    pairs = []
    for k, v in STATUS_SPELLINGS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.create_map(*pairs)


def status_key(status: Column) -> Column:
    return F.lower(strip(F.coalesce(status, F.lit(""))))


def status_mapped(status: Column) -> Column:
    """1 when the raw status is one of the known spellings, else 0."""
    return status_key(status).isin(*STATUS_SPELLINGS).cast("int")


def normalize_status(status: Column, score1: Column, score2: Column) -> Column:
    """One of completed / live / scheduled / canceled / postponed.

    A known spelling maps directly; anything else is ``completed`` when either score is present
    (0 is a score) and ``scheduled`` otherwise.
    """
    fallback = F.when(score1.isNotNull() | score2.isNotNull(), F.lit("completed")).otherwise(F.lit("scheduled"))
    return F.coalesce(F.try_element_at(_status_map(), status_key(status)), fallback)


_ISO_TIME = r"[0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2}(?:[.,][0-9]+)?)?)?"
_ISO_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2}(?::?[0-9]{2}(?:[.,][0-9]+)?)?)?)?"
_ISO_EXTENDED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:.(" + _ISO_TIME + ")" + _ISO_ZONE + ")?$"
_ISO_BASIC = r"^([0-9]{4})([0-9]{2})([0-9]{2})(?:.(" + _ISO_TIME + ")" + _ISO_ZONE + ")?$"


def _iso_calendar_date(s: Column) -> Column:
    """Date part of an ISO-8601 calendar date or date-time, as written (offsets are not applied)."""
    def from_pattern(p: str) -> Column:
        y, m, d = (F.regexp_extract(s, p, i) for i in (1, 2, 3))
        t = F.regexp_extract(s, p, 4)
        hh = F.substring(t, 1, 2).try_cast("int")
        mm = F.regexp_extract(t, r"^[0-9]{2}:?([0-9]{2})", 1).try_cast("int")
        ss = F.regexp_extract(t, r"^[0-9]{2}:?[0-9]{2}:?([0-9]{2})", 1).try_cast("int")
        time_ok = (t == "") | ((hh < 24) & F.coalesce(mm < 60, F.lit(True)) & F.coalesce(ss < 60, F.lit(True)))
        date = F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")
        return F.when(s.rlike(p) & time_ok, date)

    return F.coalesce(from_pattern(_ISO_EXTENDED), from_pattern(_ISO_BASIC))


def text_match_date(date_text: Column) -> Column:
    """Parse the written match date; NULL when no accepted form matches.

    On the first 19 characters of the stripped text: ``yyyy-M-d``, ``yyyy-M-d H:m:s``, then day-first
    ``d/M/yyyy``; otherwise an ISO-8601 calendar date or date-time of the whole text, keeping the
    written date without shifting an offset to UTC.
    """
    s = strip(date_text)
    s19 = F.substring(s, 1, 19)
    return F.coalesce(
        F.when(s19.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s19, "yyyy-M-d")),
        F.when(
            s19.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"),
            F.try_to_date(s19, "yyyy-M-d H:m:s"),
        ),
        F.when(s19.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(s19, "d/M/yyyy")),
        _iso_calendar_date(s),
    )


def epoch_match_date(ts: Column) -> Column:
    """UTC date of an epoch value: milliseconds when above 1e12, else seconds."""
    seconds = F.when(ts > F.lit(10**12), floor_div(ts, 1000)).otherwise(ts)
    return date_of_epoch_seconds(seconds)


def resolve_match_date(
    date_text: Column,
    ts: Column,
    status: Column,
    score1: Column,
    score2: Column,
    as_of: dt.date,
) -> tuple[Column, Column, Column]:
    """``(match_date, source, anomaly)`` for one match.

    The written date wins when it parses; it must fall between 2000 and ``as_of``'s year + 1, else the
    result is NULL without falling back. Only when no text parses is the epoch value used, with years
    2015 to ``as_of``'s year + 1. ``anomaly`` flags a valid written date on a scheduled match without
    scores.
    """
    max_year = as_of.year + 1
    text_date = text_match_date(date_text)
    epoch_date = epoch_match_date(ts)
    text_ok = F.year(text_date).between(TEXT_DATE_MIN_YEAR, max_year)
    epoch_ok = F.year(epoch_date).between(EPOCH_DATE_MIN_YEAR, max_year)
    match_date = F.when(text_date.isNotNull(), F.when(text_ok, text_date)).otherwise(
        F.when(epoch_ok, epoch_date)
    )
    source = (
        F.when(text_date.isNotNull(), F.when(text_ok, F.lit("text")))
        .otherwise(F.when(epoch_ok, F.lit("epoch")))
    )
    anomaly = (
        F.when(
            text_date.isNotNull()
            & F.coalesce(text_ok, F.lit(False))
            & (normalize_status(status, score1, score2) == "scheduled")
            & score1.isNull()
            & score2.isNull(),
            F.lit(1),
        ).otherwise(F.lit(0))
    )
    return match_date, source, anomaly


def resolve_winner(
    team_a: Column,
    team_b: Column,
    winner_id: Column,
    team1_id: Column,
    team2_id: Column,
    score1: Column,
    score2: Column,
) -> Column:
    """The winning team name: the explicit winner id first, else the strictly higher score.

    ``team_a`` / ``team_b`` are the cleaned names (NULL when blank). A draw or an unknown side gives
    NULL; an explicit signal beats a contradicting score.
    """
    explicit = (
        F.when(winner_id.isNotNull() & team1_id.isNotNull() & (winner_id == team1_id), team_a)
        .when(winner_id.isNotNull() & team2_id.isNotNull() & (winner_id == team2_id), team_b)
    )
    by_score = F.when(
        score1.isNotNull() & score2.isNotNull() & team_a.isNotNull() & team_b.isNotNull(),
        F.when(score1 > score2, team_a).when(score2 > score1, team_b),
    )
    return F.coalesce(explicit, by_score)


def winner_id_by_score(team1_id: Column, team2_id: Column, score1: Column, score2: Column) -> Column:
    """Winner as an id from the score alone (used when extracting listings); NULL on a draw."""
    return F.when(score1 > score2, team1_id).when(score2 > score1, team2_id)
