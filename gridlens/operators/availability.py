"""Outage availability map: active outage periods, asset reference data, hourly layers and roll-ups.

The hour-by-hour overlap test is an interval join.  Each outage period is
expanded only to the hours of the 24-hour horizon it touches (at most 24
rows) and equi-joined to the asset-hour spine on (asset, hour); the exact
overlap predicate runs after the equi-join.  Work is bounded by assets x 24,
never by a cartesian product.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAYERS = ["planned", "forced", "combined"]


def active_outages(outages: DataFrame, now: datetime) -> DataFrame:
    """Latest version per (instance, asset, start, end) period, then only Active periods still open after ``now``."""
    key = ["instance_code", "asset_code", "start_series", "end_series"]
    w = Window.partitionBy(*key).orderBy(F.col("version").desc_nulls_last(), F.col("update_time").desc_nulls_last(), F.col("status"), F.col("type"))
    latest = outages.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    still_open = F.coalesce(F.col("end_series"), F.col("end_outage")) > F.lit(now)
    active = latest.where((F.col("status") == "Active") & F.coalesce(still_open, F.lit(False)))
    return active.select(
        *key, "version", F.lower("type").alias("layer"), "area_display_name", "map_code", "asset_name", "asset_type",
        "production_type", "available_mw", "reason", "update_time",
    )


def asset_codes(plants: DataFrame) -> DataFrame:
    """Every single-quoted code in the plant and unit code set-literal columns, one row per (plant row, code)."""

    def codes(col: str) -> Column:
        c = F.col(col)
        found = F.regexp_extract_all(c, F.lit(r"'([^']*)'"), 1)
        return F.when(c.isNull() | (F.trim(c) == "nan"), F.array().cast("array<string>")).otherwise(found)

    both = F.array_union(codes("eic_plant_codes"), codes("eic_unit_codes"))
    trimmed = F.transform(both, lambda x: F.trim(x))
    valid = F.array_distinct(F.filter(trimmed, lambda x: (x != "") & (x != "nan")))
    return plants.select("*", F.explode(valid).alias("asset_code"))


def asset_locations(plants: DataFrame) -> DataFrame:
    """One plant per asset code, preferring rows with coordinates, then the lowest plant id."""
    exploded = asset_codes(plants)
    located = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    w = Window.partitionBy("asset_code").orderBy(located.desc(), F.col("plant_id").asc_nulls_last(), F.col("name"), F.col("capacity_mw"))
    best = exploded.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return best.select("asset_code", "plant_id", "name", "country_code", "capacity_mw", "lat", "lon")


def asset_reference(active: DataFrame, units: DataFrame, locations: DataFrame) -> DataFrame:
    """Capacity, country and position of every asset with an active outage.

    Capacity comes from the asset's latest unit record with a capacity, else
    from its plant.  Unit rows are semi-joined to the (small) asset set
    before aggregating, so the unit table is scanned once and reduced early.
    """
    assets = active.groupBy("asset_code").agg(
        F.min("asset_name").alias("asset_name"),
        F.min("asset_type").alias("asset_type"),
        F.min("production_type").alias("production_type"),
        F.min("area_display_name").alias("area_display_name"),
        F.min("map_code").alias("map_code"),
    )
    unit_rows = units.where(F.col("installed_mw").isNotNull()).join(
        assets.select(F.col("asset_code").alias("unit_code")), "unit_code", "left_semi"
    )
    unit_cap = unit_rows.groupBy(F.col("unit_code").alias("asset_code")).agg(F.max_by("installed_mw", "ts").alias("_unit_mw"))
    loc = locations.select("asset_code", F.col("capacity_mw").alias("_plant_mw"), F.col("country_code").alias("_country"), "lon", "lat")
    j = assets.join(unit_cap, "asset_code", "left").join(loc, "asset_code", "left")
    return j.select(
        "asset_code", "asset_name", "asset_type", "production_type",
        F.coalesce("_unit_mw", "_plant_mw").alias("installed_mw"),
        F.coalesce("_country", "map_code").alias("country_key"),
        "lon", "lat",
        F.when(F.col("lon").isNotNull() & F.col("lat").isNotNull(), F.lit("exact")).otherwise(F.lit("unknown")).alias("location_tag"),
        "area_display_name", "map_code",
    )


def status(installed: Column, available: Column) -> Column:
    """Traffic light: unknown without capacity, red at or below 0, yellow below installed - max(1, 1%), else green."""
    return (
        F.when(installed.isNull() | (installed <= 0), F.lit("unknown"))
        .when(available <= 0, F.lit("red"))
        .when(available < installed - F.greatest(F.lit(1.0), F.lit(0.01) * installed), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def _derived(installed: Column, available: Column) -> list[Column]:
    return [
        F.greatest(F.coalesce(installed, F.lit(0.0)) - F.coalesce(available, F.lit(0.0)), F.lit(0.0)).alias("unavailable_mw"),
        F.when(installed > 0, available / installed).alias("availability_ratio"),
        status(installed, available).alias("status"),
    ]


def hourly_availability(assets: DataFrame, active: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """Per asset, hour of the horizon and layer: available MW, outage count, status and reasons."""
    first_hour = F.date_trunc("hour", F.lit(now))
    spine = assets.select("*", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))).alias("_k"))
    spine = spine.withColumn("snapshot", first_hour + F.make_dt_interval(hours=F.col("_k")))
    spine = spine.select("*", F.explode(F.array(*[F.lit(x) for x in LAYERS])).alias("layer"))

    # Expand each period to the horizon hours it may touch, then apply the exact overlap test.
    h0 = F.unix_seconds(first_hour)
    lo_k = F.greatest(F.floor((F.unix_seconds("start_series") - h0) / 3600), F.lit(0))
    hi_k = F.when(F.col("end_series").isNull(), F.lit(hours - 1)).otherwise(F.least(F.ceil((F.unix_seconds("end_series") - h0) / 3600) - 1, F.lit(hours - 1)))
    periods = active.where(F.col("end_series").isNull() | (F.col("end_series") > F.col("start_series")))
    periods = periods.where(lo_k <= hi_k).select("*", F.explode(F.sequence(lo_k.cast("int"), hi_k.cast("int"))).alias("_k"))
    periods = periods.withColumn("_h", first_hour + F.make_dt_interval(hours=F.col("_k")))
    overlap = (F.col("start_series") < F.col("_h") + F.expr("INTERVAL 1 HOUR")) & (F.col("end_series").isNull() | (F.col("end_series") > F.col("_h")))
    periods = periods.where(overlap)
    per_layer = periods.select(
        "asset_code", "_k", "available_mw", "reason",
        F.explode(F.array(F.col("layer"), F.lit("combined"))).alias("layer"),
    )
    agg = per_layer.groupBy("asset_code", "_k", "layer").agg(
        F.count(F.lit(1)).alias("active_outage_count"),
        F.min("available_mw").alias("_min_avail"),
    )
    # Reasons list every overlapping period of the asset and hour, whatever its layer.
    reasons = periods.groupBy("asset_code", "_k").agg(F.array_join(F.array_sort(F.collect_set("reason")), "; ").alias("_reasons"))
    j = spine.join(agg, ["asset_code", "_k", "layer"], "left").join(reasons, ["asset_code", "_k"], "left")
    installed = F.col("installed_mw")
    available = F.coalesce(F.col("_min_avail"), installed)
    out = j.select(
        "snapshot", "asset_code", "layer", "asset_name", "production_type", "country_key", "lon", "lat", "location_tag",
        F.coalesce("active_outage_count", F.lit(0)).cast("long").alias("active_outage_count"),
        installed.alias("installed_mw"),
        available.alias("available_mw"),
        *_derived(installed, available),
        F.when(F.col("_reasons") != "", F.col("_reasons")).alias("reasons"),
    )
    return out


def country_centroids(plants: DataFrame) -> DataFrame:
    located = plants.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    return located.groupBy(F.col("country_code").alias("country_key")).agg(F.avg("lon").alias("lon"), F.avg("lat").alias("lat"))


def unlocated_by_country(hourly: DataFrame, plants: DataFrame) -> DataFrame:
    """Unlocated assets summed per hour, layer and country, placed at the country's mean plant position."""
    unknown = hourly.where(F.col("location_tag") == "unknown")
    agg = unknown.groupBy("snapshot", "layer", "country_key").agg(
        F.countDistinct("asset_code").alias("asset_count"),
        F.sum("installed_mw").alias("installed_mw"),
        F.sum("available_mw").alias("available_mw"),
        F.sum("unavailable_mw").alias("unavailable_mw"),
    )
    installed = F.col("installed_mw")
    available = F.col("available_mw")
    j = agg.join(country_centroids(plants), "country_key", "left")
    return j.select(
        "snapshot", "layer", "country_key", "lon", "lat", "asset_count", "installed_mw", "available_mw", "unavailable_mw",
        F.when(installed > 0, available / installed).alias("availability_ratio"),
        status(installed, available).alias("status"),
    )


def availability_points(hourly: DataFrame, rollup: DataFrame) -> DataFrame:
    """Located plants plus country roll-ups that have a position."""
    cols = [
        "snapshot", "layer", "location_id", "name", "display_mode", "lon", "lat", "status", "asset_count",
        "installed_mw", "available_mw", "unavailable_mw", "availability_ratio",
    ]
    plants = hourly.where(F.col("location_tag") == "exact").select(
        "*",
        F.col("asset_code").alias("location_id"),
        F.col("asset_name").alias("name"),
        F.lit("plant").alias("display_mode"),
        F.lit(1).cast("long").alias("asset_count"),
    ).select(*cols)
    countries = rollup.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "*",
        F.col("country_key").alias("location_id"),
        F.concat(F.col("country_key"), F.lit(" unknown assets")).alias("name"),
        F.lit("country_centroid_aggregate").alias("display_mode"),
    ).select(*cols)
    return plants.unionByName(countries)
