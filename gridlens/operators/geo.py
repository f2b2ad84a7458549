"""Gridded weather and regions: de-accumulation, point-in-polygon assignment and regional means.

Polygons are rows ``(region_id, part, ring, points)`` where ``points`` is an
array of ``struct<lon, lat>`` and ring 0 is a part's outer ring, higher rings
its holes; several parts make a multipolygon.  Assignment is a spatial join
without a cartesian product: every ring is expanded to the grid cells its
bounding box covers, points carry their cell, the two are equi-joined on the
cell, and the exact ray-casting test runs over the ring's edges with
``aggregate``.  Boundaries are exclusive: a point on an edge is outside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def deaccumulate(grid: DataFrame, time: str = "time", value: str = "ssrd", u: str = "u10", v: str = "v10", reset_hour: int = 0) -> DataFrame:
    """Hourly values from accumulated radiation per grid cell, floored at 0 and 0 at the reset hour.

    Also derives the wind speed from its components and rounds coordinates
    to 2 decimals.  Differences are taken per cell (never across cells).
    """
    g = grid.withColumn("lat", F.round("lat", 2)).withColumn("lon", F.round("lon", 2))
    w = Window.partitionBy("lat", "lon").orderBy(time)
    diff = F.col(value) - F.lag(value).over(w)
    hourly = F.when(F.hour(time) == reset_hour, F.lit(0.0)).otherwise(F.greatest(diff, F.lit(0.0)))
    return g.select("lat", "lon", time, hourly.alias(f"{value}_hourly"), F.hypot(F.col(u), F.col(v)).alias("wind_speed"))


def _cell(x: Column, size: float) -> Column:
    return F.floor(x / size).cast("long")


def _inside_ring(lon: Column, lat: Column, ring: Column) -> Column:
    """Ray-casting parity over the ring's edges; NULL-free boolean. Points on an edge count as outside."""
    n = F.size(ring)
    edges = F.transform(
        F.sequence(F.lit(0), n - 1),
        lambda i: F.struct(
            F.element_at(ring, i + 1)["lon"].alias("x1"),
            F.element_at(ring, i + 1)["lat"].alias("y1"),
            F.element_at(ring, ((i + 1) % n) + 1)["lon"].alias("x2"),
            F.element_at(ring, ((i + 1) % n) + 1)["lat"].alias("y2"),
        ),
    )

    def crosses(e):
        straddles = (e["y1"] > lat) != (e["y2"] > lat)
        x_at = (e["x2"] - e["x1"]) * (lat - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]
        return straddles & (lon < x_at)

    def on_edge(e):
        cross = (e["x2"] - e["x1"]) * (lat - e["y1"]) - (e["y2"] - e["y1"]) * (lon - e["x1"])
        within = (lon >= F.least(e["x1"], e["x2"])) & (lon <= F.greatest(e["x1"], e["x2"])) & (lat >= F.least(e["y1"], e["y2"])) & (lat <= F.greatest(e["y1"], e["y2"]))
        return (F.abs(cross) <= 1e-12) & within

    count = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e), 1).otherwise(0))
    touching = F.exists(edges, on_edge)
    return (count % 2 == 1) & ~touching


def assign_regions(points: DataFrame, polygons: DataFrame, point_id: str = "point_id", cell_size: float = 1.0) -> DataFrame:
    """Left join of points to every region containing them (outer ring of a part, outside its holes).

    Returns the points' columns plus ``region_id`` (NULL for points in no region).
    """
    rings = polygons.select(
        "region_id", "part", "ring", "points",
        F.array_min(F.transform("points", lambda p: p["lon"])).alias("_x0"),
        F.array_max(F.transform("points", lambda p: p["lon"])).alias("_x1"),
        F.array_min(F.transform("points", lambda p: p["lat"])).alias("_y0"),
        F.array_max(F.transform("points", lambda p: p["lat"])).alias("_y1"),
    )
    cells = rings.select(
        "*",
        F.explode(F.sequence(_cell(F.col("_x0"), cell_size), _cell(F.col("_x1"), cell_size))).alias("_cx"),
    ).select("*", F.explode(F.sequence(_cell(F.col("_y0"), cell_size), _cell(F.col("_y1"), cell_size))).alias("_cy"))
    pts = points.withColumn("_cx", _cell(F.col("lon"), cell_size)).withColumn("_cy", _cell(F.col("lat"), cell_size))
    j = pts.join(cells, ["_cx", "_cy"]).where(
        (F.col("lon") >= F.col("_x0")) & (F.col("lon") <= F.col("_x1")) & (F.col("lat") >= F.col("_y0")) & (F.col("lat") <= F.col("_y1"))
    )
    j = j.withColumn("_in", _inside_ring(F.col("lon"), F.col("lat"), F.col("points")))
    per_part = j.groupBy(point_id, "region_id", "part").agg(
        F.bool_or((F.col("ring") == 0) & F.col("_in")).alias("_outer"),
        F.bool_or((F.col("ring") > 0) & (F.col("_in") | F.exists("points", lambda p: (p["lon"] == F.col("lon")) & (p["lat"] == F.col("lat"))))).alias("_hole"),
    )
    hits = per_part.where(F.col("_outer") & ~F.col("_hole")).select(point_id, "region_id").distinct()
    return points.join(hits, point_id, "left")


def regional_means(grid: DataFrame, polygons: DataFrame, values: list[str], time: str = "time", cell_size: float = 1.0) -> DataFrame:
    """Unweighted mean per time and region; grid cells outside every region are dropped.

    Regions are assigned once per distinct cell, not per grid row.
    """
    cells = grid.select("lat", "lon").distinct().withColumn("point_id", F.concat_ws(",", F.col("lat").cast("string"), F.col("lon").cast("string")))
    assigned = assign_regions(cells, polygons, "point_id", cell_size).where(F.col("region_id").isNotNull()).select("lat", "lon", "region_id")
    j = grid.join(assigned, ["lat", "lon"])
    return j.groupBy(time, "region_id").agg(*[F.avg(v).alias(v) for v in values])


def variable_statistics(grid: DataFrame, values: list[str]) -> DataFrame:
    """Count, minimum, mean and maximum per gridded variable."""
    from gridlens.operators.weather import variable_statistics as stats

    return stats(grid, values)
