"""Reports on the feeds themselves: do they add up, do they cover each other, and when are their values final."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(time: str) -> Column:
    return F.date_trunc("hour", F.col(time))


def energy_balance(generation: DataFrame, load: DataFrame, flows: DataFrame) -> DataFrame:
    """Hourly generation, trade and load of each area, with the rest that they leave unexplained.

    Values are summed per source time and averaged over the hour's source
    times.  ``missing_types`` counts the production types that report at some
    time, but not in this hour.  All measures meet in one union, so that each
    area and hour is put together by aggregation alone, without a join.
    """
    measures = ["generation_mw", "consumption_mw", "import_mw", "export_mw", "load_mw"]

    def layout(rows: DataFrame, area: str, kind: Column | None = None, **values: str) -> DataFrame:
        known = [F.col(values[m]).alias(m) if m in values else F.lit(None).cast("double").alias(m) for m in measures]
        return rows.select(F.col(area).alias("area_display_name"), "ts", *known, (F.lit(None).cast("string") if kind is None else kind).alias("type"))

    reporting = F.when(F.col("generation_mw").isNotNull(), F.col("production_type"))
    rows = (
        layout(generation, "area_display_name", reporting, generation_mw="generation_mw", consumption_mw="consumption_mw")
        .unionByName(layout(flows, "in_area_name", import_mw="flow_mw"))
        .unionByName(layout(flows, "out_area_name", export_mw="flow_mw"))
        .unionByName(layout(load, "area_display_name", load_mw="load_mw"))
    )
    sums = [F.sum(m).alias(m) for m in measures]
    per_time = rows.groupBy("area_display_name", "ts").agg(*sums, F.count("load_mw").alias("loads"), F.collect_set("type").alias("types"))
    means = [F.avg(m).alias(m) for m in measures[:-1]]
    hourly = per_time.groupBy("area_display_name", _hour("ts").alias("ts")).agg(
        *means, (F.sum("load_mw") / F.nullif(F.sum("loads"), F.lit(0))).alias("load_mw"), F.size(F.array_distinct(F.flatten(F.collect_list("types")))).alias("_types")
    )
    types = generation.where("generation_mw is not null").groupBy(F.col("area_display_name").alias("_area")).agg(F.size(F.collect_set("production_type")).alias("_all"))
    whole = hourly.where("load_mw is not null or generation_mw is not null").join(types, F.col("area_display_name").eqNullSafe(F.col("_area")), "left")
    used = F.coalesce("consumption_mw", F.lit(0.0)) + F.coalesce("export_mw", F.lit(0.0))
    rest = F.col("generation_mw") + F.coalesce("import_mw", F.lit(0.0)) - used - F.col("load_mw")
    return whole.withColumn("rest_mw", rest).select(
        "area_display_name", "ts", *measures, "rest_mw",
        (100 * F.abs("rest_mw") / F.nullif(F.col("load_mw"), F.lit(0.0))).alias("rest_pct"),
        (F.coalesce("_all", F.lit(0)) - F.col("_types")).cast("long").alias("missing_types"),
    )


def unit_coverage(units: DataFrame, areas: DataFrame) -> DataFrame:
    """Per area, production type and month, the share of the area's generation that single units explain.

    Only hours with a value on both sides are compared.  After the join by
    hour, one row of each hour carries the area's value; the monthly figures
    then need no second pass over the units.
    """
    keys = ["map_code", "production_type"]
    by_unit = units.where("generation_mw is not null").groupBy("unit_code", *keys, _hour("ts").alias("hour")).agg(F.avg("generation_mw").alias("unit_mw"))
    by_area = areas.where("generation_mw is not null").groupBy(*keys, _hour("ts").alias("hour")).agg(F.avg("generation_mw").alias("area_mw"))
    slot = [*keys, "hour"]
    u, a = by_unit.alias("u"), by_area.alias("a")
    same = F.col("u.map_code").eqNullSafe(F.col("a.map_code")) & F.col("u.production_type").eqNullSafe(F.col("a.production_type")) & (F.col("u.hour") == F.col("a.hour"))
    sides = F.col("u.unit_mw").isNotNull()
    met = u.join(a, same, "full").select(*(F.when(sides, F.col(f"u.{c}")).otherwise(F.col(f"a.{c}")).alias(c) for c in slot), "unit_code", "unit_mw", "area_mw")
    both = F.col("unit_mw").isNotNull() & F.col("area_mw").isNotNull()
    first = F.row_number().over(Window.partitionBy(*slot).orderBy("unit_code")) == 1
    marked = met.withColumn("both", both).withColumn("first", first & both)
    monthly = marked.groupBy(*keys, F.trunc("hour", "month").alias("month")).agg(
        F.count_if("first").alias("hours"),
        F.count_distinct(F.when(F.col("both"), F.col("unit_code"))).alias("units"),
        F.sum(F.when(F.col("both"), F.col("unit_mw"))).alias("unit_mwh"),
        F.sum(F.when(F.col("first"), F.col("area_mw"))).alias("area_mwh"),
    )
    return monthly.withColumn("covered_pct", 100 * F.col("unit_mwh") / F.nullif(F.col("area_mwh"), F.lit(0.0)))


def revision_report(rows: DataFrame, keys: Sequence[str], value: str, area: Column, order: str = "update_time") -> DataFrame:
    """How often, how late and how far the values of a feed are revised, per area.

    All rows of a key with one ``order`` value are one version, whose value
    is the greatest.  First and last version come out of the same aggregation
    by key, which combines rows before the shuffle.
    """
    v, t = F.col(value), F.col(order)
    versions = rows.groupBy(*keys).agg(
        F.min(t).alias("first_time"),
        F.max(t).alias("last_time"),
        F.min_by(v, F.struct(t, v.isNull(), -v)).alias("first_value"),
        F.max_by(v, F.struct(t, v)).alias("last_value"),
    )
    revised = F.col("first_time") < F.col("last_time")
    change = F.when(revised, F.abs(F.col("last_value") - F.col("first_value")))
    lag = F.when(revised, (F.unix_micros("last_time") - F.unix_micros("first_time")) / 3.6e9)
    return versions.groupBy(area.alias("area")).agg(
        F.count("*").alias("keys"),
        F.count_if(revised).alias("revised"),
        F.count_if(revised & F.col("first_value").isNotNull() & F.col("last_value").isNull()).alias("withdrawn"),
        F.avg(change).alias("mean_abs_change"),
        F.max(change).alias("max_abs_change"),
        F.avg(lag).alias("mean_lag_hours"),
        F.max(lag).alias("max_lag_hours"),
    )
