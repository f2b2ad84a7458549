"""Weather jobs: indices, latest vintages, country aggregates, outlooks, snapshots and energy panels."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import weather
from gridlens.operators.market import is_main_auction
from gridlens.plans.feeds import Feeds

UTC = timezone.utc


def _latest(f: Feeds) -> DataFrame:
    return weather.latest_vintage(f.raw("weather_rows"), f.raw("weather_sites"))


def _country(f: Feeds) -> DataFrame:
    return weather.country_weather(_latest(f), f.raw("weather_sites"))


def weather_indices(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_indices(Feeds(spark, root).raw("weather_rows"))


def latest_weather_vintage(spark: SparkSession, root: str) -> DataFrame:
    return _latest(Feeds(spark, root))


def country_weather(spark: SparkSession, root: str) -> DataFrame:
    return _country(Feeds(spark, root))


def weather_outlook(spark: SparkSession, root: str, now: datetime = datetime(2025, 11, 20, 12, tzinfo=UTC)) -> DataFrame:
    return weather.weather_outlook(_country(Feeds(spark, root)), now)


def weather_snapshot(spark: SparkSession, root: str, now: datetime = datetime(2025, 11, 20, 12, 30, tzinfo=UTC)) -> DataFrame:
    return weather.weather_snapshot(_latest(Feeds(spark, root)), now)


def weather_energy_panel(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    prices = f.prices.where((F.col("area_type_code") == "BZN") & is_main_auction(F.col("sequence")))
    return weather.weather_energy_panel(_country(f), f.load_day_ahead_bzn, f.res_forecast_bzn, prices)


def vintage_envelope(spark: SparkSession, root: str) -> DataFrame:
    return weather.vintage_envelope(Feeds(spark, root).raw("weather_rows"))


def weather_variable_statistics(spark: SparkSession, root: str) -> DataFrame:
    return weather.variable_statistics(Feeds(spark, root).raw("weather_rows"), weather.READINGS + ["weather_code"])
