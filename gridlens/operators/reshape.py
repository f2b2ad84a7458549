"""Reshaping of feed tables: wide to long, net output, delivery intervals and packed forecast horizons."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HORIZONS = {"day_ahead_mw": "day_ahead", "intraday_mw": "intraday", "current_mw": "current"}


def melt_series(df: DataFrame, ids: Sequence[str], columns: dict[str, str], label: str = "horizon", value: str = "value") -> DataFrame:
    """Wide value columns to long rows ``(ids..., label, value)``, dropping NULL values, in one pass."""
    pairs = F.array(*[F.struct(F.lit(name).alias(label), F.col(c).cast("double").alias(value)) for c, name in columns.items()])
    return df.select(*ids, F.inline(pairs)).where(F.col(value).isNotNull())


def net_generation(df: DataFrame) -> DataFrame:
    """Generation minus own consumption per row, missing as 0; rows with neither value are dropped."""
    g, c = F.col("generation_mw"), F.col("consumption_mw")
    return df.where(g.isNotNull() | c.isNotNull()).select(
        "area_display_name", "area_type_code", "production_type", "ts",
        (F.coalesce(g, F.lit(0.0)) - F.coalesce(c, F.lit(0.0))).alias("net_mw"),
    )


def delivery_intervals(df: DataFrame, keys: Sequence[str], time: str = "ts", fallback_seconds: int = 3600) -> DataFrame:
    """Delivery end = next start of the series; the last row adds the median positive step, else the fallback."""
    w = Window.partitionBy(*keys).orderBy(time)
    wall = Window.partitionBy(*keys)
    t = F.unix_micros(time)
    d = df.withColumn("_next", F.lead(time).over(w)).withColumn("_step", t - F.lag(t).over(w))
    d = d.withColumn("_median", F.percentile(F.when(F.col("_step") > 0, F.col("_step")), F.lit(0.5)).over(wall))
    last_end = F.timestamp_micros(t + F.coalesce(F.col("_median"), F.lit(float(fallback_seconds * 1_000_000))).cast("long"))
    return d.select(*keys, F.col(time).alias("start"), F.coalesce(F.col("_next"), last_end).alias("end"), "price")


def pack_horizon(df: DataFrame, key: str, now: datetime, slots: int = 192, value: str = "load_mw", time: str = "ts") -> DataFrame:
    """The first ``slots`` points at or after ``now`` per key as one NULL-padded array (top-k is the feature)."""
    ahead = df.where(F.col(time) >= F.lit(now))
    w = Window.partitionBy(key).orderBy(time)
    first = ahead.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= slots)
    grouped = first.groupBy(key).agg(
        F.min(time).alias("vintage_start"),
        F.count(F.lit(1)).cast("int").alias("points"),
        F.sort_array(F.collect_list(F.struct(F.col("_rn"), F.col(value).alias("v")))).alias("_pts"),
    )
    values = F.transform(F.col("_pts"), lambda p: p["v"])
    pad = F.array_repeat(F.lit(None).cast("double"), F.lit(slots) - F.size("_pts"))
    return grouped.select(key, "vintage_start", "points", F.concat(values, pad).alias("values"))


# Umlauts and sharp s spelled out in column names.
UMLAUTS = {"ä": "ae", "ö": "oe", "ü": "ue", "Ä": "ae", "Ö": "oe", "Ü": "ue", "ß": "ss"}


def normalise_name(name: str) -> str:
    """Lower case, umlauts spelled out, every other non-alphanumeric character as ``_``."""
    out = "".join(UMLAUTS.get(ch, ch) for ch in name).lower()
    return re.sub(r"[^a-z0-9]", "_", out)


def conform(df: DataFrame, schema: dict[str, str], mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename a raw feed's columns to normalised names and type them; absent columns become NULL.

    ``mapping`` renames source columns explicitly (before normalising);
    ``schema`` maps target names to Spark types, applied with ``try_cast``
    so unparseable values become NULL instead of failing the job.
    """
    mapping = mapping or {}
    renamed = {normalise_name(mapping.get(c, c)): c for c in df.columns}
    cols = []
    for name, dtype in schema.items():
        if name in renamed:
            cols.append(F.col(f"`{renamed[name]}`").try_cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def explode_series_payload(df: DataFrame, ids: Sequence[str], time: str, variables: dict[str, str]) -> DataFrame:
    """Parallel ``time[]`` and ``variable[]`` arrays to long rows ``(ids, time, variable, value, unit)``.

    ``variables`` maps each array column to its unit.  A ``time`` array of
    epoch milliseconds (long) is converted to timestamps.
    """
    zipped = F.arrays_zip(F.col(time).alias("t"), *[F.col(v).alias(v) for v in variables])
    rows = df.select(*ids, F.inline(zipped))
    epoch_ms = dict(rows.dtypes)["t"] in ("bigint", "int")
    ts = F.timestamp_millis(F.col("t").cast("long")) if epoch_ms else F.col("t").cast("timestamp")
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"), F.lit(u).alias("unit")) for v, u in variables.items()])
    return rows.select(*ids, ts.alias("time"), F.inline(pairs))


def explode_pairs(df: DataFrame, ids: Sequence[str], pairs_col: str, variable: str, unit: str) -> DataFrame:
    """``[[epoch_ms, value], ...]`` payloads to long rows ``(ids, time, variable, value, unit)``."""
    rows = df.select(*ids, F.explode(pairs_col).alias("_p"))
    return rows.select(
        *ids,
        F.timestamp_millis(F.element_at("_p", 1).cast("long")).alias("time"),
        F.lit(variable).alias("variable"),
        F.element_at("_p", 2).cast("double").alias("value"),
        F.lit(unit).alias("unit"),
    )


def melt_periods(df: DataFrame, ids: Sequence[str], label: str = "year", value: str = "value") -> DataFrame:
    """Year columns (names of four digits) to rows ``(ids, year, value)``, dropping NULLs."""
    years = [c for c in df.columns if c.strip().isdigit() and len(c.strip()) == 4]
    pairs = F.array(*[F.struct(F.lit(int(c.strip())).alias(label), F.col(f"`{c}`").cast("double").alias(value)) for c in years])
    return df.select(*ids, F.inline(pairs)).where(F.col(value).isNotNull())


def melt_regions(df: DataFrame, year: str, month: str, value: str = "value") -> DataFrame:
    """Region columns of monthly sheets to rows ``(month_start, region, value)``, dropping NULLs and rows without a valid month.

    Every column but ``year`` and ``month`` is a region; blanks around the
    names and unnamed columns go, and text that is no number becomes NULL.
    """
    regions = [c for c in df.columns if c not in (year, month) and c.strip()]
    start = F.try_make_timestamp_ntz(F.col(year).try_cast("int"), F.col(month).try_cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0)).cast("date")
    pairs = F.array(*[F.struct(F.lit(c.strip()).alias("region"), F.col(f"`{c}`").try_cast("double").alias(value)) for c in regions])
    return df.select(start.alias("month_start"), F.inline(pairs)).where(F.col(value).isNotNull() & F.col("month_start").isNotNull())


def melt_measures(df: DataFrame, period_cols: Sequence[str], reserved: Sequence[str] = ()) -> DataFrame:
    """Per record: numeric fields become measures, other non-empty fields a ``k=v; ...`` dimension.

    The period is the first of ``period_cols`` that parses as a date.
    ``reserved`` columns are kept as they are.
    """
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float", "integer", "long", "decimal") and f.name not in reserved]
    others = [c for c in df.columns if c not in numeric and c not in reserved and c not in period_cols]
    dims = F.array_join(
        F.filter(
            F.array(*[F.when(F.trim(F.col(c).cast("string")) != "", F.concat(F.lit(f"{c}="), F.col(c).cast("string"))) for c in others]),
            lambda x: x.isNotNull(),
        ),
        "; ",
    ) if others else F.lit("")
    period = F.coalesce(*[F.try_to_timestamp(F.col(c).cast("string")) for c in period_cols]) if period_cols else F.lit(None).cast("timestamp")
    pairs = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric])
    return df.select(*reserved, period.alias("period"), dims.alias("dimension"), F.inline(pairs)).where(F.col("value").isNotNull())


def splice(archive: DataFrame, fresh: DataFrame, keys: Sequence[str], time: str, value: str, cutoff, ready: bool) -> DataFrame:
    """Combine an archived and a fresh feed: the fresh value wins everywhere when ``ready`` or the archive is empty,
    otherwise only from ``cutoff`` on; before it, times that only the fresh feed has are left out."""
    a = archive.select(*keys, time, F.col(value).alias("_a"))
    f = fresh.select(*keys, time, F.col(value).alias("_f"))
    j = a.join(f, [*keys, time], "full_outer")
    use_fresh = F.lit(ready or archive.isEmpty()) | (F.col(time) >= F.lit(cutoff))
    return j.where(use_fresh | F.col("_a").isNotNull()).select(*keys, time, F.when(use_fresh & F.col("_f").isNotNull(), F.col("_f")).otherwise(F.col("_a")).alias(value))


def melt_profiles(lines: DataFrame, origin_local=None, step_minutes: int = 15, sep: str = ";", zone: str = "Europe/Berlin", origin_col: str | None = None) -> DataFrame:
    """Text lines ``site;v0;v1;...`` to ``(site, ts, value)`` with ``ts = origin + N * step``; steps are elapsed time, so clock changes shift nothing.

    The origin is one local wall time for all lines, or a per-line column
    ``origin_col``.  Reading the profiles as text and splitting each line
    avoids a plan with tens of thousands of columns; ``posexplode`` yields
    the slot index.
    """
    from gridlens.functions.timecols import wall_to_utc

    origin = F.col(origin_col).cast("timestamp") if origin_col else F.lit(origin_local).cast("timestamp")
    parts = lines.select(origin.alias("_o"), F.split("value", sep).alias("_f"))
    rows = parts.select("_o", F.element_at("_f", 1).alias("site"), F.posexplode(F.slice("_f", F.lit(2), F.size("_f"))).alias("_n", "_v"))
    ts = wall_to_utc(F.col("_o"), zone) + F.make_dt_interval(mins=F.col("_n") * step_minutes)
    return rows.select("site", ts.alias("ts"), F.col("_v").try_cast("double").alias("value"))


def split_capacity_factors(df: DataFrame, time: str = "time", solar: bool = False) -> DataFrame:
    """``XX_ON``/``XX_OFF`` columns to (time, country, technology, value); with ``solar`` each country column is solar."""
    pairs = []
    for c in df.columns:
        if c == time:
            continue
        m = re.match(r"^([A-Z]{2})_(ON|OFF)$", c)
        if m:
            tech = "wind_onshore" if m.group(2) == "ON" else "wind_offshore"
            pairs.append(F.struct(F.lit(m.group(1)).alias("country"), F.lit(tech).alias("technology"), F.col(c).cast("double").alias("value")))
        elif solar and re.match(r"^[A-Z]{2}$", c):
            pairs.append(F.struct(F.lit(c).alias("country"), F.lit("solar").alias("technology"), F.col(c).cast("double").alias("value")))
    return df.select(time, F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def resample(df: DataFrame, keys: Sequence[str], metric: str, value: str, start, end, seconds: int, time: str = "ts") -> DataFrame:
    """``(keys, time, metric, value)``: means of the non-NULL values from ``start`` to before ``end`` in epoch-aligned buckets."""
    from gridlens.functions.timecols import floor_time

    rows = df.where((F.col(time) >= F.lit(start)) & (F.col(time) < F.lit(end)) & F.col(value).isNotNull())
    return rows.groupBy(*keys, floor_time(time, seconds).alias("time"), F.col(metric).alias("metric")).agg(F.avg(value).alias("value"))
