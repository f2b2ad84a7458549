"""Reshapers for operator sheets: grid-operator postcode bands, grid value sheets, turbine power curves, gas storage."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import parse_number
from gridlens.functions.timecols import wall_to_utc

OPEN_END = datetime(2100, 1, 1)


def grid_by_postcode(df: DataFrame, now: datetime) -> DataFrame:
    """Each current grid operator's lowest postcode band (postcode div 1000, 1..99) per voltage level.

    Rows are ``(grid_id, postcode, voltage, valid_from, valid_to)``; an open
    validity ends on 2100-01-01.
    """
    valid_to = F.coalesce(F.col("valid_to"), F.lit(OPEN_END))
    current = df.where((F.col("valid_from") <= F.lit(now)) & (valid_to > F.lit(now)))
    band = F.least(F.greatest((F.col("postcode") / 1000).cast("int"), F.lit(1)), F.lit(99))
    return current.groupBy("grid_id", "voltage").agg(F.min(band).alias("postcode_band"))


def melt_grid_values(df: DataFrame, meta_cols: Sequence[str], start: str = "start", end: str = "end") -> DataFrame:
    """Each numeric non-metadata cell to a row with area (header minus unit), direction, interval and a hash key."""
    value_cols = [c for c in df.columns if c not in meta_cols and c not in (start, end)]
    pairs = []
    for c in value_cols:
        area = re.sub(r"\s*\[.*?\]\s*", "", c)
        direction = "negative" if re.search(r"neg", c, re.IGNORECASE) else "positive" if re.search(r"pos", c, re.IGNORECASE) else None
        area = re.sub(r"\s*\(?(positiv|negativ)e?\)?\s*", "", area, flags=re.IGNORECASE).strip()
        pairs.append(F.struct(F.lit(area).alias("area"), F.lit(direction).alias("direction"), parse_number(F.col(f"`{c}`").cast("string")).alias("value")))
    rows = df.select(*meta_cols, start, end, F.inline(F.array(*pairs))).where(F.col("value").isNotNull())
    key = F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in [*meta_cols, start, end, "area", "direction"]]), 256)
    return rows.withColumn("record_key", key)


def _natural_cubic(x: np.ndarray, y: np.ndarray, xs: np.ndarray) -> np.ndarray:
    """Natural cubic spline through (x, y) evaluated at xs (x strictly increasing, at least 3 points)."""
    n = len(x)
    h = np.diff(x)
    a = np.zeros((n, n))
    b = np.zeros(n)
    a[0, 0] = a[-1, -1] = 1.0
    for i in range(1, n - 1):
        a[i, i - 1], a[i, i], a[i, i + 1] = h[i - 1], 2 * (h[i - 1] + h[i]), h[i]
        b[i] = 3 * ((y[i + 1] - y[i]) / h[i] - (y[i] - y[i - 1]) / h[i - 1])
    c = np.linalg.solve(a, b)
    out = np.empty(len(xs))
    for k, v in enumerate(xs):
        i = int(np.clip(np.searchsorted(x, v) - 1, 0, n - 2))
        d = (c[i + 1] - c[i]) / (3 * h[i])
        bi = (y[i + 1] - y[i]) / h[i] - h[i] * (2 * c[i] + c[i + 1]) / 3
        t = v - x[i]
        out[k] = y[i] + bi * t + c[i] * t ** 2 + d * t ** 3
    return out


def _curve(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("wind_speed").reset_index(drop=True)
    known = pdf["power"].notna()
    if known.sum() >= 3:
        x, y = pdf.loc[known, "wind_speed"].to_numpy(float), pdf.loc[known, "power"].to_numpy(float)
        inside = ~known & (pdf["wind_speed"] >= x.min()) & (pdf["wind_speed"] <= x.max())
        if inside.any():
            pdf.loc[inside, "power"] = _natural_cubic(x, y, pdf.loc[inside, "wind_speed"].to_numpy(float))
    pdf["power"] = pdf["power"].fillna(0.0).clip(lower=0.0)
    return pdf[["turbine", "wind_speed", "power"]]


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def melt_sheet_cells(lines: DataFrame) -> DataFrame:
    """Each numeric cell of sheet lines to a row, whatever the sheets' layouts.

    A line carries its own ``headers`` and ``cells``, paired by position.  A
    header names an area and often a unit and a direction, such as
    ``Area (MW, positiv)``.  The interval comes from the line's day and clock
    times, in UTC or German local time; a line that ends at ``00:00`` ends
    with the day, and one without a day has no interval.  Of clock times that
    occur twice the first one counts.  Repeated cells are dropped by their key.
    """

    def instant(clock: Column) -> Column:
        wall = F.try_to_timestamp(F.concat_ws(" ", "day_text", clock), F.lit("dd.MM.yyyy HH:mm"))
        wall = F.when((clock == F.col("to_text")) & (clock <= F.col("from_text")), wall + F.expr("INTERVAL 1 DAY")).otherwise(wall)
        return F.when(F.col("zone") == "UTC", wall).otherwise(wall_to_utc(wall))

    about = ["sheet_id", "category", "data_type", "unit", "status"]
    cells = lines.select(*about, instant(F.col("from_text")).alias("start"), instant(F.col("to_text")).alias("end"), F.inline(F.arrays_zip("headers", "cells")))
    header = F.lower("headers")
    direction = F.when(header.contains("positiv"), "positive").when(header.contains("negativ"), "negative")
    area = F.trim(F.regexp_replace("headers", r"(?i)\s*\((mwh?|eur/mwh|positiv|negativ)[^)]*\)", ""))
    rows = cells.select(*about, "start", "end", area.alias("area"), direction.alias("direction"), parse_number("cells").alias("value")).where("value is not null")
    key = F.sha2(F.to_json(F.struct("sheet_id", "start", "area", "direction", "category", "data_type", "value")), 256)
    return rows.withColumn("record_key", key).dropDuplicates(["record_key"])


def power_curves(df: DataFrame) -> DataFrame:
    """Per turbine, cubic interpolation of power over wind speed; remaining NULLs and negatives to 0; speeds where every turbine is 0 dropped.

    One ``applyInPandas`` group per turbine (a curve has tens of points).
    """
    curves = df.select("turbine", "wind_speed", "power").groupBy("turbine").applyInPandas(_curve, "turbine string, wind_speed double, power double")
    live = curves.groupBy("wind_speed").agg(F.max("power").alias("_max")).where(F.col("_max") > 0).select("wind_speed")
    return curves.join(live, "wind_speed", "left_semi")


def storage_inventory(df: DataFrame, day_cols: Sequence[str], code_cols: Sequence[str], measures: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Gas storage rows: day and code from the first field present, parsed measures, undated rows dropped; ``carry`` names columns kept as they are."""
    day = F.coalesce(*[F.try_to_date(F.trim(F.col(c).cast("string"))) for c in day_cols])
    code = F.coalesce(*[F.when(F.trim(F.col(c).cast("string")) != "", F.trim(F.col(c).cast("string"))) for c in code_cols])
    out = df.select(*carry, day.alias("day"), code.alias("code"), *[parse_number(F.col(m).cast("string")).alias(m) for m in measures])
    return out.where(F.col("day").isNotNull())


def power_features(elements: DataFrame, bbox: tuple[float, float, float, float], tags: Sequence[str], promote: Sequence[str] = ("power", "name", "voltage", "operator")) -> DataFrame:
    """Map elements inside ``(min_lon, min_lat, max_lon, max_lat)`` whose ``power`` tag is one of ``tags``.

    Elements are rows ``(id, type, lat, lon, center struct<lat, lon>, tags map<string, string>)``; the position is
    the node's own coordinates, else the element's centre; chosen tags become columns.
    """
    lat = F.coalesce(F.col("lat"), F.col("center.lat"))
    lon = F.coalesce(F.col("lon"), F.col("center.lon"))
    x0, y0, x1, y1 = bbox
    inside = (lon >= x0) & (lon <= x1) & (lat >= y0) & (lat <= y1)
    chosen = F.element_at(F.col("tags"), F.lit("power")).isin(*tags)
    return elements.where(inside & chosen).select("id", "type", lat.alias("lat"), lon.alias("lon"), *[F.element_at(F.col("tags"), F.lit(t)).alias(t) for t in promote])


def building_typology(
    df: DataFrame, order_col: str, merged_cols: Sequence[str], variant_col: str = "variant_code",
    period_col: str = "construction_period", sheet_cols: Sequence[str] = (),
) -> DataFrame:
    """Fill merged sheet cells down, then up; decode renovation and heating codes from the variant code; derive the year range and an id.

    Cells fill within each sheet named by ``sheet_cols`` (for example the source file), so every sheet is one
    window partition.
    The variant code's last two dot-separated parts are the renovation and heating codes; a period written
    ``1949-1957`` (or ``...-1859`` / ``2016-...``) gives ``year_from`` and ``year_to``.
    """
    from pyspark.sql import Window

    down = Window.partitionBy(*sheet_cols).orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    up = Window.partitionBy(*sheet_cols).orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in merged_cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(down)))
        out = out.withColumn(c, F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(up)))
    parts = F.split(F.col(variant_col), r"\.")
    years = F.regexp_extract_all(F.col(period_col).cast("string"), F.lit(r"(\d{4})"), 1)
    return out.select(
        "*",
        F.element_at(parts, -2).alias("renovation_code"),
        F.element_at(parts, -1).alias("heating_code"),
        F.when(F.col(period_col).rlike(r"^\s*\.\.\."), F.lit(None)).otherwise(F.element_at(years, 1).cast("int")).alias("year_from"),
        F.when(F.col(period_col).rlike(r"\.\.\.\s*$"), F.lit(None)).otherwise(F.element_at(years, -1).cast("int")).alias("year_to"),
        F.concat_ws("_", *[F.col(c).cast("string") for c in merged_cols], F.col(variant_col)).alias("typology_id"),
    )


def parking_sessions(df: DataFrame, tickets: DataFrame, file_col: str = "source_file") -> DataFrame:
    """Complete parking rows with ticket class, whole-minute duration and the site taken from the file name.

    ``tickets`` maps ``ticket_type`` to ``ticket_class`` (a small dimension, broadcast by size); unknown tickets are
    classed ``other``.
    """
    complete = df.where(F.col("entry_time").isNotNull() & F.col("exit_time").isNotNull() & (F.col("exit_time") >= F.col("entry_time")))
    j = complete.join(tickets, "ticket_type", "left")
    minutes = F.floor((F.unix_seconds("exit_time") - F.unix_seconds("entry_time")) / 60).cast("long")
    site = F.regexp_extract(F.element_at(F.split(F.col(file_col), "/"), -1), r"^([A-Za-z0-9]+)", 1)
    return j.select("*", F.coalesce(F.col("ticket_class"), F.lit("other")).alias("class"), minutes.alias("duration_min"), site.alias("site")).drop("ticket_class")
