"""Jobs for day-ahead price, negative-price and system questions, over a folder of feeds.

Every job takes ``(spark, root)`` and returns a lazy DataFrame.  Fixed
parameters (analysis day, reference moment) are keyword arguments.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import market
from gridlens.plans.feeds import Feeds

UTC = timezone.utc


def day_ahead_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean main-auction price per bidding zone and 15-minute slot."""
    return Feeds(spark, root).day_ahead


def price_products(spark: SparkSession, root: str) -> DataFrame:
    return market.price_products(Feeds(spark, root).prices)


def negative_price_summary(spark: SparkSession, root: str, day: date = date(2025, 11, 16)) -> DataFrame:
    return market.negative_price_summary(Feeds(spark, root).day_ahead, day)


def negative_blocks(spark: SparkSession, root: str) -> DataFrame:
    return market.negative_blocks(Feeds(spark, root).day_ahead)


def negative_profiles(spark: SparkSession, root: str) -> DataFrame:
    return market.negative_profiles(Feeds(spark, root).day_ahead)


def negative_heatmap(spark: SparkSession, root: str) -> DataFrame:
    return market.negative_heatmap(Feeds(spark, root).day_ahead)


def price_bands(spark: SparkSession, root: str) -> DataFrame:
    return market.price_bands(Feeds(spark, root).day_ahead)


def market_context(spark: SparkSession, root: str) -> DataFrame:
    return Feeds(spark, root).context


def daily_market_summary(spark: SparkSession, root: str) -> DataFrame:
    return market.daily_market_summary(Feeds(spark, root).context)


def negative_drivers(spark: SparkSession, root: str) -> DataFrame:
    return market.negative_drivers(Feeds(spark, root).context)


def load_at_negative_prices(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return market.load_at_negative_prices(f.day_ahead, f.load_actual_bzn, f.generation_bzn)


def residual_load(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return market.residual_load(f.load_actual_bzn, f.generation_bzn, f.flows)


def generation_mix(spark: SparkSession, root: str) -> DataFrame:
    return market.generation_mix(Feeds(spark, root).generation_bzn)


def storage_response(spark: SparkSession, root: str) -> DataFrame:
    return market.storage_response(Feeds(spark, root).generation_bzn)


def dispatch_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return market.dispatch_by_price_band(f.day_ahead, f.generation_bzn)


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return market.forecast_vs_actual(f.generation_bzn, f.res_forecast_bzn)


def revenue_proxy(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    f = Feeds(spark, root)
    return market.revenue_proxy(f.day_ahead, f.generation_bzn, k)


def preferred_area_type(spark: SparkSession, root: str) -> DataFrame:
    return market.preferred_area_type(Feeds(spark, root).raw("generation_rows"))


def common_areas(spark: SparkSession, root: str, since: datetime = datetime(2025, 11, 1, tzinfo=UTC)) -> DataFrame:
    f = Feeds(spark, root)
    return market.common_areas(f.raw("generation_rows"), f.raw("price_rows"), since)


def map_areas(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    labels = (
        f.raw("price_rows").select("area_display_name")
        .unionByName(f.raw("load_rows").select("area_display_name"))
        .unionByName(f.raw("generation_rows").select("area_display_name"))
    )
    return market.map_areas(labels)


def outages_at_negative_prices(spark: SparkSession, root: str, k: int = 25) -> DataFrame:
    f = Feeds(spark, root)
    return market.outages_at_negative_prices(f.day_ahead, f.outages, k)
