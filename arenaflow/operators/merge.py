"""Keyed merges of an incoming batch into a stored table.

Policies (all keyed on ``match_id`` for matches, but written for any key list):

* ignore  – stored rows win; a new key takes its first batch row in capture order;
* replace – the last batch row per key replaces the whole stored row;
* upsert  – supplied columns take the last batch row's values, even NULL; the rest keep stored values;
* refresh – the match table's own policy: finished results stick, unfinished rows refresh, and an
  older capture never overwrites a newer one.

Every merge first reduces the batch to one row per key with an aggregate (``min_by``/``max_by`` over
the capture order), then touches the stored table only through joins on the key, always with the batch on
the side that can be broadcast. When the batch is small, adaptive execution does so and the stored table is
never shuffled; when it is large the same plan runs as shuffle joins. The stored table is read twice: whole, and its
keys alone to tell which of the batch's keys are new.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arenaflow import schemas
from arenaflow.functions.matches import normalize_status
from arenaflow.operators.choose import first_by_seq, last_by_seq
from arenaflow.operators.integrity import missing_id

KEY = "match_id"
MATCH_COLUMNS = schemas.MATCH_COLUMNS
SEQ_COLUMNS = ("fetched_at", "page_url", "ordinal")
DEFAULT_SUPPLIED = (
    "date", "timestamp", "team1_name", "team2_name", "team1_score", "team2_score", "winner_id", "status", "scraped_at",
)


def valid_batch(batch: DataFrame, key: str = KEY) -> DataFrame:
    """Batch rows with a usable key (NULL and 0 count as missing)."""
    if key not in batch.columns:
        raise ValueError(f"batch has no key column {key!r}")
    return batch.where(~missing_id(F.col(key)))


def dedupe_first(batch: DataFrame, key: str = KEY) -> DataFrame:
    """The first captured row per key (capture order ``fetched_at, page_url, ordinal``)."""
    return first_by_seq(valid_batch(batch, key), [key])


def dedupe_last(batch: DataFrame, key: str = KEY) -> DataFrame:
    """The last captured row per key."""
    return last_by_seq(valid_batch(batch, key), [key])


def _new_keys(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Batch rows whose key isn't stored. Stored keys are first narrowed to the batch's, so few of them move."""
    known = stored.select(key).join(batch.select(key), key, "left_semi")
    return batch.join(known, key, "left_anti")


def merge_ignore(stored: DataFrame, batch: DataFrame, key: str = KEY, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Insert-or-ignore: stored rows unchanged; each new key gets its first batch row."""
    first = dedupe_first(batch, key).select(*columns)
    return stored.select(*columns).unionByName(_new_keys(stored, first, key))


def merge_replace(stored: DataFrame, batch: DataFrame, key: str = KEY, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Insert-or-replace: the last batch row per key replaces the stored row entirely."""
    last = dedupe_last(batch, key).select(*columns)
    kept = stored.select(*columns).join(last.select(key), key, "left_anti")
    return kept.unionByName(last)


def merge_upsert(
    stored: DataFrame,
    batch: DataFrame,
    supplied: Sequence[str] = DEFAULT_SUPPLIED,
    key: str = KEY,
    columns: Sequence[str] = MATCH_COLUMNS,
) -> DataFrame:
    """Column-wise upsert: supplied columns take the last batch row's values (NULL included)."""
    supplied = list(supplied)
    if key in supplied:
        raise ValueError("the supplied columns must not include the key")
    unknown = [c for c in supplied if c not in columns or c not in batch.columns]
    if unknown:
        raise ValueError(f"unknown supplied column(s): {unknown}")
    last = dedupe_last(batch, key).select(key, *[F.col(c).alias(f"_new_{c}") for c in supplied])
    base = stored.select(*columns)
    found = base.join(last.withColumn("_found", F.lit(True)), key, "left")
    updated = found.select(
        *[F.when(F.col("_found"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in supplied else F.col(c) for c in columns]
    )
    new = _new_keys(stored, last, key).select(
        *[
            F.col(key) if c == key else (F.col(f"_new_{c}").alias(c) if c in supplied else F.lit(None).cast(base.schema[c].dataType).alias(c))
            for c in columns
        ]
    )
    return updated.unionByName(new)


# -- refresh policy ---------------------------------------------------------------------------------


def finished(df_status: Column, s1: Column, s2: Column) -> Column:
    return normalize_status(df_status, s1, s2) == "completed"


def _row(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in columns])


def _seq() -> Column:
    return F.struct(*[F.col(c) for c in SEQ_COLUMNS])


def refresh_candidates(batch: DataFrame, key: str = KEY, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Per key, the two batch rows the refresh policy can pick, with their capture order.

    ``first_fin`` is the first finished row in capture order, ``last`` the last row. Both are partial
    aggregates, so they can also be combined across successive batches (see :func:`combine_candidates`).
    """
    non_key = [c for c in columns if c != key]
    rows = valid_batch(batch, key).where(
        F.coalesce(*[F.col(c).cast("string") for c in non_key]).isNotNull()
    )
    fin = finished(F.col("status"), F.col("team1_score"), F.col("team2_score"))
    # Capture order first, then the row itself, so rows tied in capture order resolve the same way
    # on every run.
    packed = F.struct(_seq().alias("seq"), _row(non_key).alias("row"))
    return rows.groupBy(key).agg(
        F.min(F.when(fin, packed)).alias("first_fin"),
        F.max(packed).alias("last"),
    )


def combine_candidates(a: DataFrame, b: DataFrame, key: str = KEY) -> DataFrame:
    """Merge two candidate tables (earlier and later batches) into one, key by key."""
    j = a.alias("a").join(b.alias("b"), key, "full_outer")
    # Candidates compare as whole (seq, row) structs, exactly as within one batch; least and
    # greatest skip NULL, so a key missing on one side keeps the other side's candidate.
    return j.select(
        key,
        F.least(F.col("a.first_fin"), F.col("b.first_fin")).alias("first_fin"),
        F.greatest(F.col("a.last"), F.col("b.last")).alias("last"),
    )


def apply_candidates(
    stored: DataFrame, candidates: DataFrame, key: str = KEY, columns: Sequence[str] = MATCH_COLUMNS
) -> DataFrame:
    """The matches table after the refresh policy, given per-key batch candidates.

    A finished stored row stays. Otherwise the first finished batch row wins; otherwise the later of
    the stored row (capture time = its ``scraped_at``) and the last batch row (its ``fetched_at``),
    the stored row winning ties and when the batch row is older.
    """
    non_key = [c for c in columns if c != key]
    base = stored.select(*columns)
    found = base.join(candidates, key, "left")
    stored_fin = finished(F.col("status"), F.col("team1_score"), F.col("team2_score"))
    stored_time = F.try_to_timestamp(F.col("scraped_at"))
    batch_newer = stored_time.isNull() | (F.col("last.seq.fetched_at") > stored_time)
    take_fin = ~stored_fin & F.col("first_fin").isNotNull()
    take_last = ~stored_fin & F.col("first_fin").isNull() & F.col("last").isNotNull() & batch_newer
    updated = found.select(
        key,
        *[
            F.when(take_fin, F.col(f"first_fin.row.{c}"))
            .when(take_last, F.col(f"last.row.{c}"))
            .otherwise(F.col(c))
            .alias(c)
            for c in non_key
        ],
    )
    chosen = F.coalesce(F.col("first_fin.row"), F.col("last.row"))
    new = _new_keys(stored, candidates, key).select(key, *[chosen[c].alias(c) for c in non_key])
    return updated.unionByName(new).select(*columns)


def refresh_matches(stored: DataFrame, batch: DataFrame, key: str = KEY, columns: Sequence[str] = MATCH_COLUMNS) -> DataFrame:
    """Merge a batch with the match table's refresh policy."""
    return apply_candidates(stored, refresh_candidates(batch, key, columns), key, columns)


# -- keyed merges of already-deduplicated rows (one row per key) ---------------------------------------


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond


def ignore_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows win; batch rows add only keys not stored (keys compare NULL-safely)."""
    stored_keys = stored.select(*keys).distinct()
    new = batch.join(stored_keys, _null_safe_on(batch, stored_keys, keys), "left_anti")
    return stored.unionByName(new.select(*stored.columns))


def refresh_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str], closed: str) -> DataFrame:
    """Batch rows replace stored rows that are still open (``closed`` is not 1): closed ones always, open ones
    unless the stored row was captured later.

    Both sides carry their capture time in ``scraped_at``. A batch row adds its key when it is not stored yet.
    """
    columns = stored.columns
    new = batch.select(*[F.col(k).alias(f"_{k}") for k in keys], F.struct(*columns).alias("_new"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    still_open = F.coalesce(F.col(closed), F.lit(0)) != 1
    before, after = F.try_to_timestamp("scraped_at"), F.try_to_timestamp(F.col("_new.scraped_at"))
    closes = F.coalesce(F.col("_new")[closed], F.lit(0)) == 1
    take = F.col("_new").isNotNull() & still_open & (closes | F.coalesce(after >= before, F.lit(True)))
    kept = stored.join(new, same, "left").select(
        *[F.when(take, F.col("_new")[c]).otherwise(F.col(c)).alias(c) for c in columns]
    )
    stored_keys = stored.select(*keys).distinct()
    added = batch.join(stored_keys, _null_safe_on(batch, stored_keys, keys), "left_anti")
    return kept.unionByName(added.select(*columns))


def replace_rows(stored: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows replace stored rows with the same key (keys compare NULL-safely)."""
    batch_keys = batch.select(*keys).distinct()
    kept = stored.join(batch_keys, _null_safe_on(stored, batch_keys, keys), "left_anti")
    return kept.unionByName(batch.select(*stored.columns))
