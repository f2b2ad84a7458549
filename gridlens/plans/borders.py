"""Jobs for cross-border questions: neighbours, trade, spreads and capacity use."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import borders
from gridlens.plans.feeds import Feeds

UTC = timezone.utc
NOW = datetime(2025, 12, 8, tzinfo=UTC)


def _pairs(f: Feeds, now: datetime = NOW):
    return borders.neighbours(f.raw("capacity_rows"), now)


def neighbours(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    return _pairs(Feeds(spark, root), now)


def trade_balance(spark: SparkSession, root: str) -> DataFrame:
    return borders.trade_balance(Feeds(spark, root).flows)


def net_by_neighbour(spark: SparkSession, root: str) -> DataFrame:
    return borders.net_by_neighbour(Feeds(spark, root).flows)


def price_spreads(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return borders.price_spreads(f.day_ahead, _pairs(f))


def negative_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return borders.negative_cooccurrence(f.day_ahead, _pairs(f))


def border_summary(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return borders.border_summary(f.flows, f.capacities, f.day_ahead)


def flow_day_delta(spark: SparkSession, root: str, day_a: date = date(2025, 11, 15), day_b: date = date(2025, 11, 16)) -> DataFrame:
    return borders.flow_day_delta(Feeds(spark, root).flows, day_a, day_b)


def capacity_utilisation(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return borders.capacity_utilisation(f.capacities, f.flows)


def borders_at_negative_prices(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return borders.borders_at_negative_prices(f.day_ahead, f.flows, f.capacities)


def export_window(spark: SparkSession, root: str, now: datetime = datetime(2025, 12, 6, tzinfo=UTC)) -> DataFrame:
    f = Feeds(spark, root)
    return borders.export_window(f.day_ahead, f.capacities, _pairs(f), now)


def border_matrix(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return borders.border_matrix(f.flows, f.raw("flow_rows"))
