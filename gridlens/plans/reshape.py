"""Reshaping jobs over the current feed tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import reshape
from gridlens.plans.feeds import Feeds

UTC = timezone.utc


def melt_series(spark: SparkSession, root: str) -> DataFrame:
    """Wind and solar forecasts, one row per horizon with a value."""
    res = Feeds(spark, root).current("res_forecast_rows", list(reshape.HORIZONS))
    return reshape.melt_series(res, ["area_display_name", "area_type_code", "production_type", "ts"], reshape.HORIZONS)


def net_generation(spark: SparkSession, root: str) -> DataFrame:
    return reshape.net_generation(Feeds(spark, root).current("generation_rows", ["generation_mw", "consumption_mw"]))


def delivery_intervals(spark: SparkSession, root: str) -> DataFrame:
    prices = Feeds(spark, root).prices
    return reshape.delivery_intervals(prices, ["resolution_code", "area_display_name", "contract_type", "sequence"])


def pack_horizon(spark: SparkSession, root: str, now: datetime = datetime(2025, 12, 6, tzinfo=UTC)) -> DataFrame:
    """The next 192 day-ahead load forecast points per area as one array-valued vintage."""
    return reshape.pack_horizon(Feeds(spark, root).load_day_ahead_bzn, "map_code", now)


def melt_measures(spark: SparkSession, root: str) -> DataFrame:
    """Wind and solar forecast records as (period, dimension, measure, value): numeric fields become measures."""
    res = Feeds(spark, root).current("res_forecast_rows")
    return reshape.melt_measures(res, ["ts", "update_time"])


def resample_series(spark: SparkSession, root: str, start: datetime = datetime(2025, 11, 1, tzinfo=UTC), end: datetime = datetime(2025, 11, 15, tzinfo=UTC), hours: int = 4) -> DataFrame:
    """Generation per zone and production type over a time range, in buckets of ``hours``."""
    return reshape.resample(Feeds(spark, root).generation_bzn, ["map_code"], "production_type", "generation_mw", start, end, hours * 3600)
