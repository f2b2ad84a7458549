"""Operational gap-fill jobs: artefact flags, the scheduled fill run, the streaming refill, the quality report and the hourly refresh."""

from __future__ import annotations

import zlib
from collections.abc import Callable
from datetime import datetime, timedelta, timezone
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import ledgers
from gridlens.operators.artefacts import flag_artefacts as flag_artefact_runs
from gridlens.operators.fill_jobs import FillTable, read_metrics, read_runs, run_fill_job
from gridlens.operators.gapfill import SeriesSpec
from gridlens.plans import availability
from gridlens.plans import gapfill as gapfill_plans
from gridlens.plans.feeds import Feeds, dealt
from gridlens.session import checkpoint_dir, work_folder
from gridlens.sources.stored import read_or_empty
from gridlens.streaming.packages import start_package_stream
from gridlens.streaming.refresh import FillRefresh

UTC = timezone.utc

#: Feeds that the hourly refresh loads.
HOURLY = ("load_rows", "generation_rows", "unit_generation", "res_forecast_rows", "price_rows", "flow_rows", "capacity_rows", "outage_rows")
STEPS = "run_id string, action string, status string, detail string, started_at timestamp, finished_at timestamp"


def flag_artefacts(spark: SparkSession, root: str) -> DataFrame:
    """Generation stretches that look interpolated or frozen upstream (rolling R² above 0.999)."""
    src = Feeds(spark, root).generation_bzn.select("ts", "map_code", "production_type", "generation_mw")
    return flag_artefact_runs(src, gapfill_plans.GENERATION_MW, "generation_mw")


def _store(spark: SparkSession, root: str) -> str:
    """The folder of the stored tables that belong to one folder of feeds; every run finds it again."""
    return f"{checkpoint_dir(spark).rstrip('/')}/store-{zlib.crc32(root.rstrip('/').encode()):08x}"


class Run:
    """One run of several steps, each recorded with its status in the store; a failed step doesn't stop the others."""

    def __init__(self, spark: SparkSession, store: str):
        self.spark, self.store, self.steps = spark, store, []
        self.id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:6]}"

    def step(self, action: str, work: Callable[[], object]) -> None:
        started = datetime.now(UTC)
        try:
            work()
            outcome = ("success", None)
        except Exception as error:  # recorded below; the other steps still run
            outcome = ("failed", str(error)[:500])
        self.steps.append((self.id, action, *outcome, started, datetime.now(UTC)))

    def record(self) -> None:
        self.spark.createDataFrame(self.steps, STEPS).coalesce(1).write.mode("append").parquet(f"{self.store}/steps")


def read_steps(spark: SparkSession, store: str) -> DataFrame:
    """The recorded steps of all runs."""
    return read_or_empty(spark, f"{store}/steps", STEPS)


def _fill_tables(f: Feeds, store: str) -> list[FillTable]:
    """The tables of the scheduled fill: generation per type, total load, unit output.

    Their rows are dealt by series to as many tasks as they need.
    """

    def table(name: str, feed: str, spec: SeriesSpec, zones: bool = True) -> FillTable:
        def prepare(rows: DataFrame) -> DataFrame:
            rows = rows.where(F.col("area_type_code") == "BZN") if zones else rows
            return dealt(rows, rows.count(), *spec.keys)

        return FillTable(name, f.stored(feed, store), spec, spec.values[0], prepare)

    return [
        table("generation", "generation_rows", gapfill_plans.GENERATION_MW),
        table("load", "load_rows", SeriesSpec("ts", ("map_code", "dataset"), ("load_mw",))),
        table("unit_generation", "unit_generation", SeriesSpec("ts", ("unit_code",), ("generation_mw",)), zones=False),
    ]


def gapfill_job(spark: SparkSession, root: str, store: str | None = None, lookback: timedelta = timedelta(days=28)) -> DataFrame:
    """Load what was published since the last run and fill the gaps that it changes by the donor-refined method.

    Fills, per-series metrics and the ledger of runs lie in ``store``, by
    default a folder that belongs to ``root``; returns this run's rows of the
    ledger, one for each table.
    """
    f, store = Feeds(spark, root), store or _store(spark, root)
    run = Run(spark, store)
    for name in ("generation_rows", "load_rows", "unit_generation"):
        run.step(f"load {name}", partial(f.load_new, name, store))
    run.step("fill gaps", lambda: run_fill_job(spark, _fill_tables(f, store), store, run.id, lookback))
    run.record()
    return read_runs(spark, store).where(F.col("run_id") == run.id)


def run_statistics(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """How the last 100 recorded runs of every action went: successes, failures and the latest duration.  If nothing ever ran, ``gapfill_job`` runs first."""
    store = store or _store(spark, root)
    if read_steps(spark, store).isEmpty():
        gapfill_job(spark, root, store)
    return ledgers.run_statistics(read_steps(spark, store))


def fill_quality_report(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """The latest stored fill run of each table that filled something, with what it filled, and the latest holdout errors of its method.

    Reads what ``gapfill_job`` stored; only if it never ran, it runs first.
    """
    store = store or _store(spark, root)
    if read_runs(spark, store).isEmpty():
        gapfill_job(spark, root, store)
    runs = read_runs(spark, store)
    latest = runs.groupBy("table_name").agg(F.max_by(F.struct("status", "finished_at"), "finished_at").alias("latest"), F.max_by("run_id", F.when(F.col("status") == "ok", F.col("finished_at"))).alias("run_id"))
    sums = [F.sum(c).alias(c) for c in ("created_gap_rows", "missing_before", "missing_after", "filled_values")]
    metrics = read_metrics(spark, store).groupBy("run_id", "table_name", "value_column").agg(F.count("*").alias("series"), *sums)
    errors = gapfill_plans.fill_method_benchmark(spark, root).where("method = 'donor_refined' and fault = 'value_gap' and compared > 0")
    holdout = errors.agg(F.sum("compared").alias("holdout_points"), (F.sum(F.col("mae") * F.col("compared")) / F.sum("compared")).alias("holdout_mae"))
    report = latest.join(metrics, ["run_id", "table_name"], "left").select(
        "table_name", F.col("latest.status").alias("latest_status"), F.col("latest.finished_at").alias("latest_finished_at"), "run_id", "value_column", "series",
        "created_gap_rows", "missing_before", "missing_after", "filled_values",
    )
    return report.join(holdout.withColumn("table_name", F.lit("generation")), "table_name", "left")


def stream_fill_refresh(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Stream generation package rows; after each batch refill and replace the changed range; return the filled table."""
    base = work_dir or work_folder(spark, "fill-stream")
    table = Feeds(spark, root).stored("generation_rows", base)
    refresh = FillRefresh(table, base, gapfill_plans.GENERATION, lambda rows: rows.where(F.col("area_type_code") == "BZN"))
    start_package_stream(root, table, f"{base}/checkpoint", "generation_rows*.parquet", after_merge=refresh.refresh).awaitTermination()
    return refresh.read()


def hourly_refresh(spark: SparkSession, root: str, since: datetime = datetime(2025, 12, 1, tzinfo=UTC), store: str | None = None) -> DataFrame:
    """Load the rows of all feeds published after ``since``, refill gaps and rebuild the availability map, as one recorded run.

    A store that is still empty first takes the rows up to ``since``; later
    runs resume from the stored watermarks instead.  Each step is recorded in
    ``store``/steps with its status, and a failed step doesn't stop the
    others.  Returns what the load brought, one row for each feed.
    """
    f, store, loaded = Feeds(spark, root), store or work_folder(spark, "store"), []
    run = Run(spark, store)

    def load(name: str) -> None:
        table, rows = f.stored(name, store), f.raw(name)
        if table.watermark() is None:
            table.merge(rows.where(F.col(table.order) <= F.lit(since)))
        batch = rows.where(F.col(table.order) > F.lit(table.watermark() or since))
        about = table.compare(batch).first()
        table.merge(batch)
        loaded.append((name, about.batch_rows, about.inserted, about.updated, table.read().count(), about.changed_from, about.changed_to, table.watermark()))

    def rebuild_map() -> None:
        availability.availability_points(spark, root).write.mode("overwrite").parquet(f"{store}/availability_points")

    for name in HOURLY:
        run.step(f"load {name}", partial(load, name))
    run.step("fill gaps", lambda: run_fill_job(spark, _fill_tables(f, store), store, run.id))
    run.step("availability map", rebuild_map)
    run.record()
    return spark.createDataFrame(
        loaded, "table_name string, batch_rows long, inserted long, updated long, stored_rows long, changed_from timestamp, changed_to timestamp, watermark timestamp"
    )


def _donor_filled(spark: SparkSession, root: str) -> DataFrame:
    from gridlens.operators.donor import DonorOptions, fill_donor

    src = Feeds(spark, root).generation_bzn.select("ts", "map_code", "production_type", "generation_mw")
    return fill_donor(src, gapfill_plans.GENERATION_MW, "generation_mw", DonorOptions())


def fill_detectability(spark: SparkSession, root: str) -> DataFrame:
    """Detectability of every segment filled by the default donor-refined method."""
    from gridlens.operators.detectability import detectability

    return detectability(_donor_filled(spark, root), ["map_code", "production_type"], "ts", "generation_mw")


def refine_fills(spark: SparkSession, root: str) -> DataFrame:
    """Donor-refined fills adjusted until their detectability reaches 0.3 or stops improving."""
    from gridlens.operators.detectability import refine_fills as refine

    return refine(_donor_filled(spark, root), ["map_code", "production_type"], "ts", "generation_mw")
