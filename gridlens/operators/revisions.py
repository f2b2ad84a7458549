"""Revision-aware table maintenance.

Feeds deliver the same natural key again with a later ``update_time`` when a
value is revised.  These operators keep one current row per key, merge
batches into a target, split batches into inserts and updates, backfill
below a watermark and replace time windows or file scopes.

All key comparisons are null-safe (NULL equals NULL) and text compares as
stored.  Every operator is a DataFrame rewrite: a window ranked per key
(which Spark limits per partition before the shuffle), anti/semi joins and
unions.  Nothing is collected.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_condition(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def dedupe(df: DataFrame, keys: Sequence[str], order: str = "update_time", keep: str = "last") -> DataFrame:
    """One row per natural key: the greatest ``order`` value wins (``keep='last'``).

    Exact repeated rows collapse to one.  Remaining ties are broken by the
    other columns so the result does not depend on input order or batch
    split.  ``keep='first'`` keeps the least ``order`` value instead.
    """
    others = [c for c in df.columns if c not in keys and c != order]
    primary = F.col(order).desc_nulls_last() if keep == "last" else F.col(order).asc_nulls_last()
    w = Window.partitionBy(*keys).orderBy(primary, *[F.col(c).asc_nulls_last() for c in others])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None) -> DataFrame:
    """Merge a de-duplicated batch into a target; the incoming row wins, without a version check.

    With ``update_cols`` only those columns change on a key match; other
    columns keep the target's values (a full outer join on the keys).
    """
    batch = batch.select(*target.columns)
    if update_cols is None:
        kept = target.join(batch, on=_null_safe_condition(target, batch, keys), how="left_anti")
        return kept.unionByName(batch)
    t = target.withColumn("_t_present", F.lit(True)).alias("t")
    b = batch.withColumn("_b_present", F.lit(True)).alias("b")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    from_batch = F.col("b._b_present").isNotNull()
    from_target = F.col("t._t_present").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys or c in update_cols:
            cols.append(F.when(from_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            cols.append(F.when(from_target, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return t.join(b, on=cond, how="full_outer").select(*cols)


def load_batch(target: DataFrame, batch: DataFrame, keys: Sequence[str], order: str = "update_time") -> DataFrame:
    """De-duplicate a whole batch by natural key, then upsert it.

    Loading the same batch again changes nothing: the batch's winner per key
    replaces the target row with an identical row.
    """
    return upsert(target, dedupe(batch, keys, order), keys)


def watermark(df: DataFrame, col: str = "update_time") -> DataFrame:
    """One-row frame with the greatest update time (the load watermark)."""
    return df.agg(F.max(col).alias("watermark"))


def split_increment(batch: DataFrame, target: DataFrame, time_col: str = "ts", order: str = "update_time", all_updates: bool = False) -> DataFrame:
    """Keep batch rows newer than the target's greatest update time and tag them.

    ``change`` is ``insert`` when the row's event time is after the target's
    greatest event time, else ``update``.  An empty target makes every row an
    insert.  Snapshot-like tables (``all_updates``) tag every kept row as an
    update.  The target's two maxima are one aggregated row joined to the
    batch; no data moves to the driver.
    """
    marks = target.agg(F.max(order).alias("_u"), F.max(time_col).alias("_t"))
    joined = batch.crossJoin(F.broadcast(marks))
    kept = joined.where(F.col("_u").isNull() | (F.col(order) > F.col("_u")))
    if all_updates:
        change = F.lit("update")
    else:
        change = F.when(F.col("_t").isNull() | (F.col(time_col) > F.col("_t")), F.lit("insert")).otherwise(F.lit("update"))
    return kept.withColumn("change", change).drop("_u", "_t")


def backfill(target: DataFrame, history: DataFrame, keys: Sequence[str], order: str = "update_time") -> DataFrame:
    """Upsert history rows no newer than the target's watermark, so the watermark stays.

    An empty target takes every history row.
    """
    mark = target.agg(F.max(order).alias("_w"))
    eligible = history.crossJoin(F.broadcast(mark)).where(F.col("_w").isNull() | (F.col(order) <= F.col("_w"))).drop("_w")
    return upsert(target, dedupe(eligible, keys, order), keys)


def replace_window(target: DataFrame, batch: DataFrame, scope: Column, lo: datetime, hi: datetime, time_col: str = "ts", closed: str = "both") -> DataFrame:
    """Delete the scope's rows inside a time range, then insert the batch.

    ``closed='both'`` keeps both bounds inside the range; ``'left'`` makes it
    half-open.  Rows outside the scope or range are untouched.  Running the
    replacement twice gives the same table because the batch lies inside the
    range it replaces.
    """
    t = F.col(time_col)
    in_range = (t >= F.lit(lo)) & ((t <= F.lit(hi)) if closed == "both" else (t < F.lit(hi)))
    doomed = scope & in_range
    kept = target.where(~F.coalesce(doomed, F.lit(False)))
    return kept.unionByName(batch.select(*target.columns))


def replace_scope(target: DataFrame, fresh: DataFrame, scope_col: str, scope_value) -> DataFrame:
    """Replace every row of one scope (e.g. one source file) by a fresh read of it."""
    kept = target.where(~F.col(scope_col).eqNullSafe(F.lit(scope_value)))
    return kept.unionByName(fresh.select(*target.columns))


def append_evolving(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch with new or missing columns; the schema widens instead of failing."""
    return target.unionByName(batch, allowMissingColumns=True)


def resume_points(df: DataFrame, keys: Sequence[str], now: datetime, overlap: timedelta, floor: datetime, chunk: timedelta, time_col: str = "ts") -> DataFrame:
    """Per series, resume from ``max(floor, latest - overlap)`` and split ``[resume, now)`` into chunks."""
    overlap_s = int(overlap.total_seconds())
    chunk_s = int(chunk.total_seconds())
    latest = df.groupBy(*keys).agg(F.max(time_col).alias("_latest"))
    resume = F.greatest(F.lit(floor), F.col("_latest") - F.make_dt_interval(secs=F.lit(overlap_s)))
    with_resume = latest.where(F.col("_latest").isNotNull()).withColumn("_resume", resume)
    n_chunks = F.ceil((F.unix_seconds(F.lit(now)) - F.unix_seconds(F.col("_resume"))) / F.lit(chunk_s))
    starts = with_resume.withColumn("_k", F.explode(F.sequence(F.lit(0), F.greatest(n_chunks.cast("int") - 1, F.lit(-1)))))
    range_start = F.timestamp_seconds(F.unix_seconds(F.col("_resume")) + F.col("_k") * chunk_s)
    out = starts.withColumn("range_start", range_start).withColumn(
        "range_end", F.least(F.col("range_start") + F.make_dt_interval(secs=F.lit(chunk_s)), F.lit(now))
    )
    return out.where(F.col("range_start") < F.lit(now)).select(*keys, "range_start", "range_end")


def changed_window(df: DataFrame, watermark_value: datetime | None, lookback: timedelta, first_run: bool = False, time_col: str = "ts", order: str = "update_time") -> DataFrame:
    """Event-time range touched by rows newer than the stored update watermark.

    The start is widened by ``lookback`` except on a first run, where every
    row counts as changed.
    """
    if first_run or watermark_value is None:
        changed = df
        widen = 0
    else:
        changed = df.where(F.col(order) > F.lit(watermark_value))
        widen = int(lookback.total_seconds())
    agg = changed.agg(
        F.count(F.lit(1)).alias("changed_rows"),
        F.min(time_col).alias("_lo"),
        F.max(time_col).alias("window_end"),
        F.max(order).alias("next_watermark"),
    )
    return agg.select(
        "changed_rows",
        (F.col("_lo") - F.make_dt_interval(secs=F.lit(widen))).alias("window_start"),
        "window_end",
        "next_watermark",
    )


def latest_values(df: DataFrame, keys: Sequence[str], time_col: str = "ts", fetched: str = "update_time") -> DataFrame:
    """Newest row per series: greatest time (NULLs last), then greatest fetch time."""
    others = [c for c in df.columns if c not in keys and c not in (time_col, fetched)]
    w = Window.partitionBy(*keys).orderBy(
        F.col(time_col).desc_nulls_last(), F.col(fetched).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in others]
    )
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def source_summary(df: DataFrame, keys: Sequence[str], now: datetime, time_col: str = "ts", fetched: str = "update_time", recent: timedelta = timedelta(hours=24)) -> DataFrame:
    """Freshness per source: rows, first and last time, last fetch, age in hours, recent rows."""
    cutoff = now - recent
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(time_col).alias("first_ts"),
        F.max(time_col).alias("last_ts"),
        F.max(fetched).alias("last_fetch"),
        F.count_if(F.col(time_col) >= F.lit(cutoff)).alias("recent_rows"),
    )
    age = (F.unix_micros(F.lit(now)) - F.unix_micros(F.col("last_ts"))) / F.lit(3.6e9)
    return agg.select(*keys, "rows", "first_ts", "last_ts", "last_fetch", age.alias("age_hours"), "recent_rows")


def current_runs(runs: DataFrame, results: DataFrame, keys: Sequence[str], now: datetime, retention_days: int = 180, status_col: str = "status", created_col: str = "created_at", run_col: str = "run_id") -> tuple[DataFrame, DataFrame]:
    """Newest completed run per key supersedes older ones; runs past retention drop with their results.

    Returns ``(runs, results)`` after supersession and retention.  A
    retention of 0 or less disables the age cut.
    """
    completed = runs.where(F.col(status_col) == "completed")
    w = Window.partitionBy(*keys).orderBy(F.col(created_col).desc(), F.col(run_col).desc())
    newest = completed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    others = runs.where(F.col(status_col) != "completed")
    kept = newest.unionByName(others)
    if retention_days > 0:
        kept = kept.where(F.col(created_col) >= F.lit(now - timedelta(days=retention_days)))
    shared = [run_col, *(k for k in keys if k in results.columns)]  # a run may be current for one key and superseded for another
    kept_results = results.join(kept.select(*shared), on=shared, how="left_semi")
    return kept, kept_results
