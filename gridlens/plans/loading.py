"""Loading and table-maintenance jobs: package loads, increments, backfills, replacements, freshness, serving."""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import revisions
from gridlens.plans.feeds import Feeds
from gridlens.session import checkpoint_dir, work_folder
from gridlens.sources import extracts
from gridlens.sources.feeds import FEEDS

UTC = timezone.utc


def _load(spark: SparkSession, root: str, name: str, folder: str | None) -> DataFrame:
    """Merge the landed rows into the feed's stored table, which keeps the update-time watermark, and read the table.

    ``folder`` holds the stored tables; without one, a new folder under the
    shared checkpoint folder does.
    """
    table = Feeds(spark, root).stored(name, folder or work_folder(spark, "tables"))
    table.merge(Feeds(spark, root).raw(name))
    return table.read()


def load_price_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "price_rows", folder)


def load_load_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "load_rows", folder)


def load_generation_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "generation_rows", folder)


def load_unit_generation_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "unit_generation", folder)


def load_res_forecast_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "res_forecast_rows", folder)


def load_flow_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "flow_rows", folder)


def load_capacity_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _load(spark, root, "capacity_rows", folder)


def load_outage_packages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All versions of every outage, one row per full natural key (versions as integers)."""
    return _load(spark, root, "outage_rows", folder)


PRICE_KEYS = FEEDS["price_rows"].keys


def _current(df: DataFrame) -> DataFrame:
    return revisions.dedupe(df, PRICE_KEYS)


def split_increment(spark: SparkSession, root: str, cut: datetime = datetime(2025, 11, 20, tzinfo=UTC)) -> DataFrame:
    raw = Feeds(spark, root).raw("price_rows")
    target = _current(raw.where(F.col("update_time") < F.lit(cut)))
    batch = _current(raw.where(~(F.col("update_time") < F.lit(cut))))
    return revisions.split_increment(batch, target)


def backfill_below_watermark(
    spark: SparkSession,
    root: str,
    ts_before: datetime = datetime(2025, 11, 1, tzinfo=UTC),
    updated_before: datetime = datetime(2025, 11, 10, tzinfo=UTC),
) -> DataFrame:
    raw = Feeds(spark, root).raw("price_rows")
    target = _current(raw.where((F.col("ts") < F.lit(ts_before)) & (F.col("update_time") < F.lit(updated_before))))
    return revisions.backfill(target, raw, PRICE_KEYS)


def replace_window(
    spark: SparkSession,
    root: str,
    area: str = "DE_LU",
    lo: datetime = datetime(2025, 11, 1, tzinfo=UTC),
    hi: datetime = datetime(2025, 11, 7, 23, 45, tzinfo=UTC),
    folder: str | None = None,
) -> DataFrame:
    """Replace one area's generation rows inside a closed range by a recomputed batch (doubled values), in the months of the range alone."""
    f = Feeds(spark, root)
    table = f.stored("generation_rows", folder or work_folder(spark, "tables"))
    table.merge(f.raw("generation_rows"))
    scope = F.col("map_code") == area
    rows = f.current("generation_rows").where(scope & F.col("ts").between(F.lit(lo), F.lit(hi)) & F.col("generation_mw").isNotNull())
    table.replace_window(rows.withColumn("generation_mw", F.round(F.col("generation_mw") * 2, 2)), scope, lo, hi)
    return table.read()


def replace_scope(
    spark: SparkSession,
    root: str,
    source_file: str = "EnergyPrices_2025_11.csv",
    updated_before: datetime = datetime(2025, 11, 10, tzinfo=UTC),
) -> DataFrame:
    raw = Feeds(spark, root).raw("price_rows")
    target = _current(raw)
    fresh = _current(raw.where((F.col("source_file") == source_file) & (F.col("update_time") < F.lit(updated_before))))
    return revisions.replace_scope(target, fresh, "source_file", source_file)


def append_evolving(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return revisions.append_evolving(f.raw("generation_rows"), f.raw("res_forecast_rows"))


def resume_points(
    spark: SparkSession,
    root: str,
    now: datetime = datetime(2025, 12, 10, tzinfo=UTC),
    overlap: timedelta = timedelta(days=2),
    floor: datetime = datetime(2025, 10, 1, tzinfo=UTC),
    chunk: timedelta = timedelta(days=7),
) -> DataFrame:
    df = Feeds(spark, root).raw("load_rows")
    return revisions.resume_points(df, ["area_display_name", "area_type_code", "dataset"], now, overlap, floor, chunk)


def changed_window(
    spark: SparkSession,
    root: str,
    watermark: datetime = datetime(2025, 11, 20, tzinfo=UTC),
    lookback: timedelta = timedelta(days=28),
) -> DataFrame:
    return revisions.changed_window(Feeds(spark, root).raw("generation_rows"), watermark, lookback)


def latest_values(spark: SparkSession, root: str) -> DataFrame:
    df = Feeds(spark, root).raw("load_rows")
    keys = ["resolution_code", "area_display_name", "area_type_code", "dataset"]
    return revisions.latest_values(df, keys).select(*keys, "ts", "load_mw", "update_time")


def source_summary(spark: SparkSession, root: str, now: datetime = datetime(2025, 12, 8, tzinfo=UTC)) -> DataFrame:
    return revisions.source_summary(Feeds(spark, root).raw("load_rows"), ["map_code", "dataset"], now)


def fetch_rows(
    spark: SparkSession,
    root: str,
    area: str = "DE_LU",
    lo: datetime = datetime(2025, 11, 1, tzinfo=UTC),
    hi: datetime = datetime(2025, 11, 3, tzinfo=UTC),
) -> DataFrame:
    """Main-auction prices of one area in a time range, served through a parameterised query."""
    df = Feeds(spark, root).raw("price_rows")
    where = "map_code = :area AND sequence = :seq AND ts >= :lo AND ts < :hi"
    return extracts.fetch(spark, df, ["ts", "sequence", "price", "update_time"], where, {"area": area, "seq": "1", "lo": lo, "hi": hi})


def export_extract(spark: SparkSession, root: str, area: str = "DE_LU BZN", out_dir: str | None = None, run_id: str = "r1") -> DataFrame:
    """Write the area's day-ahead series as a CSV extract, append it to the history, and read the extract back.

    ``out_dir`` defaults to a fresh folder under the session's shared
    checkpoint folder.
    """
    base = out_dir or f"{checkpoint_dir(spark).rstrip('/')}/extracts-{uuid.uuid4().hex}"
    da = Feeds(spark, root).day_ahead.where(F.col("area_display_name") == area).select("ts", "area_display_name", "price")
    extract_path = f"{base}/extract"
    extracts.write_csv_extract(da, extract_path)
    extracts.append_history(da, f"{base}/history", run_id)
    return extracts.read_csv_extract(spark, extract_path, "ts timestamp, area_display_name string, price double")


def archive_raw(spark: SparkSession, root: str) -> DataFrame:
    """Every raw outage record as sorted JSON with its SHA-256 record key."""
    raw = spark.read.parquet(f"{root.rstrip('/')}/outage_rows.parquet")
    keys = ["instance_code", "version", "asset_code", "status", "type"]
    return extracts.archive_raw(raw, keys, carry=["instance_code"], key_casts={"version": "bigint"})


PROFILED = [
    "unit_generation",
    "price_rows",
    "load_rows",
    "generation_rows",
    "res_forecast_rows",
    "flow_rows",
    "capacity_rows",
    "outage_rows",
    "weather_rows",
]


def profile_datasets(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return extracts.profile_tables({name: f.raw(name) for name in PROFILED})


def prune_package_files(spark: SparkSession, root: str, now: datetime = datetime(2025, 12, 7, 12, tzinfo=UTC), months: int = 2) -> DataFrame:
    f = Feeds(spark, root)
    files = f.raw("price_rows").select("source_file").unionByName(f.raw("load_rows").select("source_file"))
    return extracts.prune_files(files, now, months)
