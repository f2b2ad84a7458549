"""Incremental gap filling of stored tables, resumed from a ledger of runs.

A run reads, for each table, which months were loaded since its last
successful run and fills the time range that changed there, with enough
context on both sides.  It replaces that range of the stored fills, writes
per-series metrics beside them and at last adds its row to the ledger.  So a
run that breaks off is simply done again by the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators.donor import DonorOptions, fill_donor
from gridlens.operators.gapfill import SeriesSpec, group_key
from gridlens.sources.stored import StoredTable, read_or_empty

RUNS = (
    "run_id string, table_name string, method string, status string, changed_rows long, window_start timestamp, window_end timestamp, "
    "loaded_until timestamp, watermark timestamp, rows_written long, filled_values long, finished_at timestamp, detail string"
)
METRICS = (
    "run_id string, table_name string, value_column string, group_key string, output_rows long, created_gap_rows long, missing_before long, "
    "missing_after long, filled_values long, start_time timestamp, end_time timestamp"
)
METHOD = "donor_refined"


@dataclass(frozen=True)
class FillTable:
    """A stored table whose ``value`` is filled; ``prepare`` turns its rows into those of the series."""

    name: str
    table: StoredTable
    spec: SeriesSpec
    value: str
    prepare: Callable[[DataFrame], DataFrame]
    options: DonorOptions = field(default_factory=DonorOptions)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger: one row for each run and table."""
    return read_or_empty(spark, f"{folder}/runs", RUNS)


def read_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and series, what was missing before and after."""
    return read_or_empty(spark, f"{folder}/metrics", METRICS)


def fills_of(spark: SparkSession, folder: str, table: FillTable) -> StoredTable:
    """The stored fills of a table: the regular grid of every series, by month."""
    fields = {f.name: f.dataType.simpleString() for f in table.table.schema.fields}
    columns = [*((k, fields[k]) for k in table.spec.keys), (table.spec.time, "timestamp"), (table.value, "double"), ("created_row", "boolean"), ("filled", "boolean"), ("donor_start", "timestamp")]
    schema = spark.createDataFrame([], ", ".join(f"{name} {kind}" for name, kind in columns)).schema
    return StoredTable(spark, f"{folder}/fills/{table.name}", schema, [*table.spec.keys, table.spec.time], table.spec.time, table.spec.time)


def _changed_window(table: FillTable, last, lookback: timedelta) -> dict | None:
    """What was loaded since the last run: the range to fill again, the rows that changed and where the next run resumes."""
    loads = table.table.loads()
    if last.loaded_until is not None:
        loads = loads.where(F.col("loaded_at") > F.lit(last.loaded_until))
    new = loads.agg(F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"), F.max("loaded_at").alias("loaded_until"), F.max("watermark").alias("watermark")).first()
    if not new.months:
        return None
    time = F.col(table.spec.time)
    # Without rows newer than the last watermark, older revisions came in: then the loaded months count as a whole.
    newer = F.lit(True) if last.watermark is None else F.col(table.table.order) > F.lit(last.watermark)
    found = table.table.read_months(new.months).agg(F.count_if(newer).alias("rows"), *(f(F.when(newer, time)).alias(n) for n, f in (("lo", F.min), ("hi", F.max))), F.min(time).alias("first"), F.max(time).alias("last")).first()
    lo, hi = found.lo or found.first, found.hi or found.last
    if lo is None:
        return None
    widened = timedelta(0) if last.loaded_until is None else lookback  # a first run sees every row
    return {"changed_rows": found.rows, "window_start": lo - widened, "window_end": hi + widened, "loaded_until": new.loaded_until, "watermark": max(filter(None, (new.watermark, last.watermark)), default=None)}


def _fill(spark: SparkSession, table: FillTable, folder: str, run_id: str, window: dict, lookback: timedelta) -> dict:
    """Fill the window, replace it in the stored fills and write the metrics."""
    lo, hi = window["window_start"], window["window_end"]
    source = table.prepare(table.table.read(lo - lookback, hi + lookback)).select(table.spec.time, *table.spec.keys, table.value)
    filled = fill_donor(source, table.spec, table.value, table.options).where(F.col(table.spec.time).between(F.lit(lo), F.lit(hi)))
    fills = fills_of(spark, folder, table)
    fills.replace_window(filled, F.lit(True), lo, hi)
    missing = F.count_if(F.col(table.value).isNull())
    metrics = fills.read(lo, hi).groupBy(*table.spec.keys).agg(
        F.count("*").alias("output_rows"), F.count_if("created_row").alias("created_gap_rows"), (missing + F.count_if("filled")).alias("missing_before"),
        missing.alias("missing_after"), F.count_if("filled").alias("filled_values"), F.min(table.spec.time).alias("start_time"), F.max(table.spec.time).alias("end_time"),
    )
    named = metrics.select("*", F.lit(run_id).alias("run_id"), F.lit(table.name).alias("table_name"), F.lit(table.value).alias("value_column"), group_key(table.spec.keys).alias("group_key"))
    path = f"{folder}/metrics/part={run_id}-{table.name}"
    named.select(*(c.split()[0] for c in METRICS.split(", "))).write.mode("overwrite").parquet(path)
    total = spark.read.schema(METRICS).parquet(path).agg(F.sum("output_rows").alias("rows"), F.sum("filled_values").alias("filled")).first()
    return {"rows_written": total.rows or 0, "filled_values": total.filled or 0}


def run_fill_job(spark: SparkSession, tables: list[FillTable], folder: str, run_id: str, lookback: timedelta = timedelta(days=28)) -> DataFrame:
    """Fill what changed in each table since its last successful run; returns this run's rows of the ledger.

    ``status`` is ``ok``, ``unchanged`` (nothing was loaded) or ``failed``; a
    table that fails doesn't stop the others, and its next run starts where
    this one did.
    """
    folder, rows = folder.rstrip("/"), []
    done = read_runs(spark, folder).where("status <> 'failed'")
    for table in tables:
        last = done.where(F.col("table_name") == table.name).agg(F.max("loaded_until").alias("loaded_until"), F.max("watermark").alias("watermark")).first()
        row = {"run_id": run_id, "table_name": table.name, "method": METHOD, "loaded_until": last.loaded_until, "watermark": last.watermark}
        try:
            window = _changed_window(table, last, lookback)
            row |= {"status": "unchanged"} if window is None else {"status": "ok", **window, **_fill(spark, table, folder, run_id, window, lookback)}
        except Exception as error:  # recorded below; the other tables still run
            row |= {"status": "failed", "detail": str(error)[:500]}
        rows.append(row | {"finished_at": datetime.now(timezone.utc)})
    names = [c.split()[0] for c in RUNS.split(", ")]
    spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], RUNS).coalesce(1).write.mode("append").parquet(f"{folder}/runs")
    return read_runs(spark, folder).where(F.col("run_id") == run_id)
