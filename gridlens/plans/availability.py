"""Outage availability map jobs for the next 24 hours."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import availability as av
from gridlens.plans.feeds import Feeds

UTC = timezone.utc
NOW = datetime(2025, 11, 20, 10, 30, tzinfo=UTC)


def _active(f: Feeds, now: datetime) -> DataFrame:
    return av.active_outages(f.outages, now)


def _assets(f: Feeds, now: datetime) -> DataFrame:
    return av.asset_reference(_active(f, now), f.current("unit_generation", ["installed_mw"]), av.asset_locations(f.raw("plants")))


def _hourly(f: Feeds, now: datetime) -> DataFrame:
    return av.hourly_availability(_assets(f, now), _active(f, now), now)


def active_outages(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    return _active(Feeds(spark, root), now)


def asset_locations(spark: SparkSession, root: str) -> DataFrame:
    return av.asset_locations(Feeds(spark, root).raw("plants"))


def asset_reference(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    return _assets(Feeds(spark, root), now)


def hourly_availability(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    return _hourly(Feeds(spark, root), now)


def unlocated_by_country(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    f = Feeds(spark, root)
    return av.unlocated_by_country(_hourly(f, now), f.raw("plants"))


def availability_points(spark: SparkSession, root: str, now: datetime = NOW) -> DataFrame:
    """The whole availability map: located plants plus country roll-ups of unlocated assets."""
    f = Feeds(spark, root)
    hourly = _hourly(f, now)
    return av.availability_points(hourly, av.unlocated_by_country(hourly, f.raw("plants")))
