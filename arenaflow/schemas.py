"""Declared schemas of every table the engine reads or writes.

Tables are never read with schema inference: each one has a fixed DDL here. Identifiers are 64-bit
integers, flags are 0/1 integers, ratios and percents are doubles, and free text stays text.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MATCH_COLUMNS_DDL = (
    "match_id bigint, date string, timestamp bigint, team1_id bigint, team2_id bigint, "
    "team1_name string, team2_name string, team1_score bigint, team2_score bigint, winner_id bigint, "
    "format string, event_id bigint, event_name string, lan bigint, stars bigint, status string, "
    "source_url string, scraped_at string"
)

TABLE_DDL: dict[str, str] = {
    # Captured pages and run-state files.
    "raw_pages": "url string, html string, fetched_at timestamp, http_status int",
    "stats_pages": "url string, html string, fetched_at timestamp, http_status int",
    "checkpoints": "path string, body string, modified_at timestamp",
    # Warehouse tables.
    "matches": MATCH_COLUMNS_DDL,
    "match_updates": MATCH_COLUMNS_DDL + ", fetched_at timestamp, page_url string, ordinal bigint",
    "map_results": (
        "match_id bigint, map_number bigint, map_name string, team1_score bigint, team2_score bigint, "
        "team1_ct_score bigint, team1_t_score bigint, team2_ct_score bigint, team2_t_score bigint, "
        "winner_id bigint"
    ),
    "player_match_stats": (
        "match_id bigint, map_name string, map_number bigint, player_id bigint, player_name string, "
        "team_id bigint, team_name string, kills bigint, deaths bigint, assists bigint, rating_2 double, "
        "adr double, kast double, hs_kills bigint, hs_percent double, flash_assists bigint, "
        "opening_kills bigint, opening_deaths bigint, kd_diff bigint, k1 bigint, k2 bigint, k3 bigint, "
        "k4 bigint, k5 bigint, side string"
    ),
    "players": (
        "player_id bigint, nickname string, real_name string, country string, country_code string, "
        "age bigint, birth_date string, team_id bigint, team_name string, role string, twitter string, "
        "twitch string, source_url string, photo_url string, is_retired bigint, scraped_at string"
    ),
    "teams": (
        "team_id bigint, name string, country string, country_code string, logo_url string, "
        "source_url string, world_ranking bigint, ranking_points bigint, weeks_in_top30 bigint, "
        "avg_player_age double, coach string, coach_id bigint, is_active bigint, scraped_at string"
    ),
    "tournaments": (
        "event_id bigint, name string, date_start string, date_end string, location string, "
        "country string, prize_pool string, num_teams bigint, event_type string, tier string, "
        "source_url string, logo_url string, is_completed bigint, scraped_at string"
    ),
    "roster_history": (
        "team_id bigint, player_id bigint, player_name string, date_joined string, date_left string, "
        "is_active bigint, is_coach bigint"
    ),
    "world_rankings": (
        "snapshot_date string, rank bigint, team_id bigint, team_name string, points bigint, "
        "rank_change bigint"
    ),
    "news": (
        "news_id bigint, title string, date string, author string, category string, source_url string, "
        "related_team_id bigint, related_player_id bigint, related_event_id bigint, scraped_at string"
    ),
    # Tables the extraction jobs fill.
    "player_career_stats": (
        "player_id bigint, period_from string, period_to date, maps_played bigint, rounds_played bigint, "
        "kills bigint, deaths bigint, assists bigint, rating_2 double, kd_ratio double, kd_diff bigint, "
        "hs_percent double, headshots bigint, kast double, adr double, impact double, "
        "opening_kills bigint, opening_deaths bigint, mvp_stars bigint, rifle_kills bigint, "
        "sniper_kills bigint"
    ),
    "player_event_stats": (
        "player_id bigint, event_id bigint, event_name string, maps_played bigint, rounds_played bigint, "
        "rating_2 double, kd_ratio double, kd_diff bigint, hs_percent double, kast double, adr double, "
        "kills bigint, deaths bigint, assists bigint"
    ),
    "player_map_stats": (
        "player_id bigint, map_name string, maps_played bigint, rating_2 double, kd_ratio double, "
        "hs_percent double, kast double, adr double, kills bigint, deaths bigint"
    ),
    "team_stats": (
        "team_id bigint, period_from string, period_to date, maps_played bigint, wins bigint, "
        "losses bigint, draws bigint, win_rate double, rounds_played bigint, rounds_won bigint, "
        "rounds_lost bigint, kd_ratio double, rating double"
    ),
    "team_map_stats": (
        "team_id bigint, map_name string, maps_played bigint, wins bigint, losses bigint, "
        "win_rate double, ct_rounds_won bigint, t_rounds_won bigint"
    ),
    "event_teams": (
        "event_id bigint, team_id bigint, team_name string, placement bigint, prize string, "
        "prize_usd bigint, qualified_via string"
    ),
    "player_rankings": (
        "year bigint, rank bigint, player_id bigint, player_name string, team_name string, rating double"
    ),
    "scoreboard_links": (
        "mapstats_id bigint, match_id bigint, map_number bigint, map_name string, mapstats_url string"
    ),
    # Bookkeeping tables.
    "frontier": "stage string, item_key string, slug string, url string",
    "ledger": (
        "run_id string, stage string, item_key string, fetched_at timestamp, outcome string, "
        "rows_written bigint"
    ),
    "rejects": "run_id string, stage string, url string, reason string, record_json string",
}

# The tables a user exports, counts and queries (the warehouse proper, in a stable order).
WAREHOUSE_TABLES = (
    "matches",
    "map_results",
    "player_match_stats",
    "players",
    "teams",
    "tournaments",
    "roster_history",
    "world_rankings",
    "news",
)

# Every table that page loads fill; each can be exported and queried by name.
LOADED_TABLES = (
    *WAREHOUSE_TABLES,
    "scoreboard_links",
    "team_map_stats",
    "team_stats",
    "player_career_stats",
    "player_event_stats",
    "player_map_stats",
    "event_teams",
    "player_rankings",
)

# Natural keys, used by merges and integrity checks.
NATURAL_KEYS: dict[str, tuple[str, ...]] = {
    "matches": ("match_id",),
    "map_results": ("match_id", "map_number"),
    "player_match_stats": ("match_id", "map_number", "player_id", "side"),
    "players": ("player_id",),
    "teams": ("team_id",),
    "tournaments": ("event_id",),
    "roster_history": ("team_id", "player_id", "date_joined", "date_left", "is_coach"),
    "world_rankings": ("snapshot_date", "rank"),
    "news": ("news_id",),
    "player_career_stats": ("player_id", "period_from", "period_to"),
    "player_event_stats": ("player_id", "event_id"),
    "player_map_stats": ("player_id", "map_name"),
    "team_stats": ("team_id", "period_from", "period_to"),
    "team_map_stats": ("team_id", "map_name"),
    "event_teams": ("event_id", "team_id"),
    "player_rankings": ("year", "rank"),
    "scoreboard_links": ("mapstats_id",),
}


def schema(name: str) -> StructType:
    """The declared schema of a table; unknown names raise ``KeyError``."""
    if name not in TABLE_DDL:
        raise KeyError(f"unknown table: {name!r}")
    return StructType.fromDDL(TABLE_DDL[name])


def columns(name: str) -> list[str]:
    return [f.name for f in schema(name).fields]


MATCH_COLUMNS = [c.strip().split(" ")[0] for c in MATCH_COLUMNS_DDL.split(",")]
