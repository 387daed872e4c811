"""Run parameters shared by the jobs, with their defaults.

Every job takes these as arguments; the defaults below only serve runs that do not pass them.
Rules that depend on the date (year bounds, open periods) never read the wall clock: ``DEFAULT_AS_OF``
is the fixed run date used when no date is given, so repeated runs over the same tables give the same
answer. Only load timestamps (``scraped_at`` of loaded rows, a bundle's ``generated_at``) use the clock.
"""

from __future__ import annotations

import datetime as dt

# Site the pages were captured from: prefixed to site-relative links and used in URL templates.
DEFAULT_SITE = "https://arena-stats.example"
# Short label prefixed to published match ids, and the game named in the snapshot manifest.
DEFAULT_SOURCE = "arena"
DEFAULT_GAME = "Counter-Strike 2"
DEFAULT_AS_OF = dt.date(2026, 7, 13)
SNAPSHOT_SCHEMA_VERSION = "1.0"


def as_date(value: dt.date | str | None) -> dt.date:
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))
