"""Day-ahead price and system analytics: negative prices, bands, residual load, storage.

The shared spine is the day-ahead price series ``P``: per area and 15-minute
UTC slot, the mean main-auction price of bidding-zone rows.  Other sources
are aggregated *before* they meet the spine (sum per source time, then mean
per slot), so every join is between pre-aggregated frames keyed by
``(area_display_name, ts)`` and Catalyst can reuse one partitioning.
Per-area windows only ever span one area's price series, whose length is
bounded by the covered time span, not by the number of areas.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timecols import SLOT_SECONDS, floor_time, local_date, resolution_hours, slot

SLOT_HOURS = 0.25
SOLAR = ["Solar"]
WIND = ["Wind Onshore", "Wind Offshore"]
STORAGE = ["Hydro Pumped Storage", "Energy storage"]
PUMPED = "Hydro Pumped Storage"
BATTERY = "Energy storage"

OUTAGE_KEY = ("instance_code", "version", "start_outage", "end_outage", "start_series", "end_series", "asset_code", "status", "type")

# Left-closed price band edges in EUR/MWh.
PRICE_BAND_EDGES = [-100.0, -50.0, 0.0, 25.0, 50.0]
DISPATCH_BAND_EDGES = [0.0, 25.0, 50.0, 100.0, 200.0]


def is_main_auction(sequence: Column) -> Column:
    """Main auction rows: sequence NULL, blank after trimming, or '1'."""
    return sequence.isNull() | (F.trim(sequence) == "") | (sequence == "1")


def price_product(sequence: Column) -> Column:
    return (
        F.when(is_main_auction(sequence), F.lit("main"))
        .when(sequence == "2", F.lit("early"))
        .when(sequence == "3", F.lit("intraday"))
        .otherwise(F.concat(F.lit("sequence "), sequence))
    )


def day_ahead_prices(prices: DataFrame) -> DataFrame:
    """Per area and 15-minute slot, the mean non-NULL main-auction price of bidding-zone rows."""
    main = prices.where((F.col("area_type_code") == "BZN") & is_main_auction(F.col("sequence")))
    agg = main.groupBy("area_display_name", slot("ts").alias("ts")).agg(F.avg("price").alias("price"))
    return agg.where(F.col("price").isNotNull())


def price_products(prices: DataFrame) -> DataFrame:
    """Per area and price product: slot count, time span and min/mean/max of slot means."""
    bzn = prices.where(F.col("area_type_code") == "BZN").withColumn("product", price_product(F.col("sequence")))
    slots = (
        bzn.groupBy("area_display_name", "product", slot("ts").alias("ts"))
        .agg(F.avg("price").alias("price"))
        .where(F.col("price").isNotNull())
    )
    return slots.groupBy("area_display_name", "product").agg(
        F.count(F.lit(1)).alias("slots"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.max("price").alias("max_price"),
    )


def _neg(price: Column | str = "price") -> Column:
    p = F.col(price) if isinstance(price, str) else price
    return p < 0


def negative_price_summary(da: DataFrame, day: date, zone: str = "Europe/Berlin") -> DataFrame:
    """Per area: minimum price, negative hours overall and on one local day, negative share, mean negative price."""
    neg = _neg()
    on_day = neg & (local_date("ts", zone) == F.lit(day))
    return da.groupBy("area_display_name").agg(
        F.min("price").alias("min_price"),
        (F.count_if(neg) * SLOT_HOURS).alias("negative_hours"),
        (F.count_if(on_day) * SLOT_HOURS).alias("negative_hours_on_day"),
        (F.count_if(neg) / F.count(F.lit(1))).alias("negative_share"),
        F.avg(F.when(neg, F.col("price"))).alias("mean_negative_price"),
    )


def negative_blocks(da: DataFrame, step_seconds: int = SLOT_SECONDS) -> DataFrame:
    """Maximal runs of negative slots exactly one step apart; count and longest per area.

    One shuffle by area: a running window marks block starts and numbers the
    blocks, and both aggregations reuse the window's partitioning.
    """
    w = Window.partitionBy("area_display_name").orderBy("ts")
    prev_ts = F.lag("ts").over(w)
    prev_neg = F.lag(_neg()).over(w)
    gap = F.unix_seconds(F.col("ts")) - F.unix_seconds(prev_ts)
    starts = _neg() & (prev_neg.isNull() | ~prev_neg | (gap != step_seconds))
    marked = da.withColumn("_start", starts.cast("int")).withColumn("_neg", _neg())
    marked = marked.withColumn("_block", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    marked = marked.withColumn("_block", F.when(F.col("_neg"), F.col("_block")))
    blocks = marked.groupBy("area_display_name", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_start_ts"))
    longest = F.max(F.when(F.col("_block").isNotNull(), F.struct(F.col("_n"), (-F.unix_micros("_start_ts")).alias("_k"), F.col("_start_ts"))))
    out = blocks.groupBy("area_display_name").agg(F.count("_block").alias("blocks"), longest.alias("_best"))
    return out.select(
        "area_display_name",
        "blocks",
        (F.coalesce(F.col("_best._n"), F.lit(0)) * SLOT_HOURS).cast("double").alias("longest_block_hours"),
        F.col("_best._start_ts").alias("longest_block_start"),
    )


def negative_profiles(da: DataFrame) -> DataFrame:
    """Negative hours, mean negative and minimum price by UTC month, UTC hour and ISO weekday (long form).

    The three groupings share one shuffle: each negative slot is expanded to
    its three (dimension, bucket) pairs before a single aggregation.
    """
    neg = da.where(_neg())
    iso_weekday = ((F.dayofweek("ts") + 5) % 7 + 1).cast("string")
    keys = F.array(
        F.struct(F.lit("month").alias("dimension"), F.date_format(F.date_trunc("month", "ts"), "yyyy-MM-01").alias("bucket")),
        F.struct(F.lit("hour").alias("dimension"), F.hour("ts").cast("string").alias("bucket")),
        F.struct(F.lit("weekday").alias("dimension"), iso_weekday.alias("bucket")),
    )
    exploded = neg.select("area_display_name", "price", F.inline(keys))
    return exploded.groupBy("area_display_name", "dimension", "bucket").agg(
        (F.count(F.lit(1)) * SLOT_HOURS).alias("negative_hours"),
        F.avg("price").alias("mean_negative_price"),
        F.min("price").alias("min_price"),
    )


def negative_heatmap(da: DataFrame) -> DataFrame:
    """Month x hour-of-day matrix of negative hours per area, as 24 conditional counts (no pivot job)."""
    neg = da.where(_neg()).withColumn("_h", F.hour("ts"))
    aggs = [F.round(F.count_if(F.col("_h") == h) * SLOT_HOURS, 2).cast("double").alias(f"h{h:02d}") for h in range(24)]
    return neg.groupBy("area_display_name", F.date_format("ts", "yyyy-MM").alias("month")).agg(*aggs)


def band_bounds(price: Column, edges: Sequence[float]) -> tuple[Column, Column]:
    """Lower and upper bound of the left-closed band holding ``price`` (NULL at the open ends)."""
    lower = F.lit(None).cast("double")
    for e in edges:
        lower = F.when(price >= F.lit(e), F.lit(e)).otherwise(lower)
    upper = F.lit(None).cast("double")
    for e in reversed(edges):
        upper = F.when(price < F.lit(e), F.lit(e)).otherwise(upper)
    return lower, upper


def price_bands(da: DataFrame, edges: Sequence[float] = PRICE_BAND_EDGES) -> DataFrame:
    """Hours and mean price per left-closed price band."""
    lower, upper = band_bounds(F.col("price"), edges)
    return da.groupBy("area_display_name", lower.alias("band_lower"), upper.alias("band_upper")).agg(
        (F.count(F.lit(1)) * SLOT_HOURS).alias("hours"), F.avg("price").alias("mean_price")
    )


def generation_per_source_time(gen: DataFrame, area_col: str = "area_display_name") -> DataFrame:
    """Per area and source time, the summed solar, wind, storage and hydro figures.

    Sums skip NULLs and stay NULL where a group has no value, so a missing
    source remains NULL downstream.
    """
    pt = F.col("production_type")
    g = F.col("generation_mw")
    c = F.col("consumption_mw")
    storage = pt.isin(STORAGE)
    return gen.groupBy(area_col, "ts").agg(
        F.sum(F.when(pt.isin(SOLAR), g)).alias("solar_mw"),
        F.sum(F.when(pt.isin(WIND), g)).alias("wind_mw"),
        F.sum(F.when(storage, F.coalesce(g, F.lit(0.0)) - F.coalesce(c, F.lit(0.0)))).alias("storage_net_mw"),
        F.sum(F.when(pt.startswith("Hydro"), g)).alias("hydro_mw"),
        F.sum(F.when(pt == PUMPED, g)).alias("pumped_generation_mw"),
        F.sum(F.when(pt == PUMPED, -c)).alias("pumping_mw"),
        F.sum(g).alias("total_mw"),
    )


def load_per_source_time(load: DataFrame, area_col: str = "area_display_name") -> DataFrame:
    return load.groupBy(area_col, "ts").agg(F.sum("load_mw").alias("load_mw"))


def flows_per_source_time(flows: DataFrame, area: str = "name", absent_is_zero: bool = True) -> DataFrame:
    """Per area and source time: summed exports (area sends) and imports (area receives).

    Each flow row is expanded to its two ends in one pass (no self-union).
    A side with no rows is 0 when the other side has rows, unless ``absent_is_zero`` is off; NULL flows are
    skipped.
    """
    out_col = "out_area_name" if area == "name" else "out_map_code"
    in_col = "in_area_name" if area == "name" else "in_map_code"
    ends = F.array(
        F.struct(F.col(out_col).alias("area"), F.lit("export").alias("side"), F.col("flow_mw").alias("flow_mw")),
        F.struct(F.col(in_col).alias("area"), F.lit("import").alias("side"), F.col("flow_mw").alias("flow_mw")),
    )
    exploded = flows.select("ts", F.inline(ends))
    agg = exploded.groupBy("area", "ts").agg(
        F.sum(F.when(F.col("side") == "export", F.col("flow_mw"))).alias("export_mw"),
        F.sum(F.when(F.col("side") == "import", F.col("flow_mw"))).alias("import_mw"),
        F.count_if((F.col("side") == "export") & F.col("flow_mw").isNotNull()).alias("_ne"),
        F.count_if((F.col("side") == "import") & F.col("flow_mw").isNotNull()).alias("_ni"),
    )
    if not absent_is_zero:
        return agg.select("area", "ts", "export_mw", "import_mw")
    any_rows = (F.col("_ne") + F.col("_ni")) > 0
    return agg.select(
        "area",
        "ts",
        F.when(any_rows, F.coalesce("export_mw", F.lit(0.0))).alias("export_mw"),
        F.when(any_rows, F.coalesce("import_mw", F.lit(0.0))).alias("import_mw"),
    )


def bucket_means(per_ts: DataFrame, area_col: str, cols: Sequence[str], seconds: int) -> DataFrame:
    """Mean over the source times of each bucket (NULLs skipped)."""
    return per_ts.groupBy(F.col(area_col), floor_time("ts", seconds).alias("ts")).agg(*[F.avg(c).alias(c) for c in cols])


def market_context(da: DataFrame, load: DataFrame, gen: DataFrame, flows: DataFrame) -> DataFrame:
    """Per area and slot of the price spine: price, load, solar, wind, residual load, storage and trade.

    ``load`` is the current actual bidding-zone load, ``gen`` the current
    bidding-zone generation and ``flows`` the current flows.  Each source is
    summed per source time and averaged per slot before the left joins.
    """
    load_slots = bucket_means(load_per_source_time(load), "area_display_name", ["load_mw"], SLOT_SECONDS)
    used = gen.where(F.col("production_type").isin(SOLAR + WIND + STORAGE))
    gen_slots = bucket_means(
        generation_per_source_time(used), "area_display_name", ["solar_mw", "wind_mw", "storage_net_mw"], SLOT_SECONDS
    )
    flow_ts = flows_per_source_time(flows).select(
        F.col("area").alias("area_display_name"), "ts", (F.col("export_mw") - F.col("import_mw")).alias("net_export_mw")
    )
    flow_slots = bucket_means(flow_ts, "area_display_name", ["net_export_mw"], SLOT_SECONDS)
    keys = ["area_display_name", "ts"]
    ctx = da.join(load_slots, keys, "left").join(gen_slots, keys, "left").join(flow_slots, keys, "left")
    residual = F.col("load_mw") - F.coalesce("solar_mw", F.lit(0.0)) - F.coalesce("wind_mw", F.lit(0.0))
    return ctx.select(
        "area_display_name",
        "ts",
        "price",
        "load_mw",
        "solar_mw",
        "wind_mw",
        residual.alias("residual_load_mw"),
        "storage_net_mw",
        "net_export_mw",
    )


def daily_market_summary(context: DataFrame, zone: str = "Europe/Berlin") -> DataFrame:
    renew = F.coalesce("solar_mw", F.lit(0.0)) + F.coalesce("wind_mw", F.lit(0.0))
    return context.groupBy("area_display_name", local_date("ts", zone).alias("local_date")).agg(
        (F.count(F.lit(1)) * SLOT_HOURS).alias("hours"),
        (F.count_if(_neg()) * SLOT_HOURS).alias("negative_hours"),
        F.min("price").alias("min_price"),
        F.avg("price").alias("mean_price"),
        F.avg("load_mw").alias("mean_load_mw"),
        F.avg(renew).alias("mean_renewables_mw"),
        F.avg("residual_load_mw").alias("mean_residual_load_mw"),
        F.avg("net_export_mw").alias("mean_net_export_mw"),
    )


def negative_drivers(context: DataFrame) -> DataFrame:
    renew = F.coalesce("solar_mw", F.lit(0.0)) + F.coalesce("wind_mw", F.lit(0.0))
    neg = context.where(_neg())
    return neg.groupBy("area_display_name", F.date_trunc("month", "ts").alias("month")).agg(
        (F.count(F.lit(1)) * SLOT_HOURS).alias("negative_hours"),
        F.avg("load_mw").alias("mean_load_mw"),
        F.avg(renew).alias("mean_renewables_mw"),
        F.avg("residual_load_mw").alias("mean_residual_load_mw"),
        F.avg(F.least(F.col("storage_net_mw"), F.lit(0.0))).alias("mean_storage_charge_mw"),
        F.avg("net_export_mw").alias("mean_net_export_mw"),
    )


def load_at_negative_prices(da: DataFrame, load: DataFrame, gen: DataFrame) -> DataFrame:
    """Per area: MWh consumed in negative slots and mean residual load there."""
    load_slots = load.groupBy("area_display_name", slot("ts").alias("ts")).agg(F.avg("load_mw").alias("load_mw"))
    renewables = gen.where(F.col("production_type").isin(SOLAR + WIND))
    gen_slots = bucket_means(generation_per_source_time(renewables), "area_display_name", ["solar_mw", "wind_mw"], SLOT_SECONDS)
    keys = ["area_display_name", "ts"]
    j = da.join(load_slots, keys, "left").join(gen_slots, keys, "left")
    neg = _neg()
    residual = F.col("load_mw") - F.coalesce("solar_mw", F.lit(0.0)) - F.coalesce("wind_mw", F.lit(0.0))
    return j.groupBy("area_display_name").agg(
        F.coalesce(F.sum(F.when(neg, F.col("load_mw") * SLOT_HOURS)), F.lit(0.0)).alias("consumed_mwh"),
        F.avg(F.when(neg, residual)).alias("mean_residual_load_mw"),
    )


def residual_load(load: DataFrame, gen: DataFrame, flows: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per area and bucket: load, solar, wind, trade and the three residual-load forms."""
    keys = ["area_display_name", "ts"]
    load_b = bucket_means(load_per_source_time(load), "area_display_name", ["load_mw"], seconds)
    renewables = gen.where(F.col("production_type").isin(SOLAR + WIND))
    gen_b = bucket_means(generation_per_source_time(renewables), "area_display_name", ["solar_mw", "wind_mw"], seconds)
    flow_b = bucket_means(
        flows_per_source_time(flows, absent_is_zero=False).withColumnRenamed("area", "area_display_name"), "area_display_name", ["export_mw", "import_mw"], seconds
    )
    j = load_b.where(F.col("load_mw").isNotNull()).join(gen_b, keys, "left").join(flow_b, keys, "left")
    residual = F.col("load_mw") - F.coalesce("solar_mw", F.lit(0.0)) - F.coalesce("wind_mw", F.lit(0.0))
    with_res = j.withColumn("residual_load_mw", residual)
    return with_res.select(
        *keys,
        "load_mw",
        "solar_mw",
        "wind_mw",
        "export_mw",
        "import_mw",
        "residual_load_mw",
        (F.col("residual_load_mw") + F.coalesce("export_mw", F.lit(0.0)) - F.coalesce("import_mw", F.lit(0.0))).alias("residual_with_trade_mw"),
        F.greatest(F.col("residual_load_mw"), F.lit(0.0)).alias("residual_floor_mw"),
    )


def generation_mix(gen: DataFrame, seconds: int = 3600) -> DataFrame:
    """Mean generation per technology and bucket, long form."""
    return (
        gen.groupBy("area_display_name", floor_time("ts", seconds).alias("ts"), "production_type")
        .agg(F.avg("generation_mw").alias("mean_mw"))
        .where(F.col("mean_mw").isNotNull())
    )


def storage_response(gen: DataFrame) -> DataFrame:
    """Pumped-storage and battery discharge (+) and charge (-) per area and time; NULL and NaN count as 0."""
    pt = F.col("production_type")
    g = F.coalesce(F.nanvl("generation_mw", F.lit(0.0)), F.lit(0.0))
    c = F.coalesce(F.nanvl("consumption_mw", F.lit(0.0)), F.lit(0.0))
    st = gen.where(pt.isin(STORAGE))
    return st.groupBy("area_display_name", "ts").agg(
        F.coalesce(F.sum(F.when(pt == PUMPED, g)), F.lit(0.0)).alias("pumped_discharge_mw"),
        F.coalesce(F.sum(F.when(pt == PUMPED, -c)), F.lit(0.0)).alias("pumped_charge_mw"),
        F.coalesce(F.sum(F.when(pt == BATTERY, g)), F.lit(0.0)).alias("battery_discharge_mw"),
        F.coalesce(F.sum(F.when(pt == BATTERY, -c)), F.lit(0.0)).alias("battery_charge_mw"),
    )


def dispatch_by_price_band(da: DataFrame, gen: DataFrame, edges: Sequence[float] = DISPATCH_BAND_EDGES) -> DataFrame:
    """Mean storage discharge, charge and hydro output per price band, over slots with generation rows."""
    pt = F.col("production_type")
    g = F.coalesce("generation_mw", F.lit(0.0))
    c = F.coalesce("consumption_mw", F.lit(0.0))
    per_ts = gen.groupBy("area_display_name", "ts").agg(
        F.sum(F.when(pt.isin(STORAGE), g).otherwise(F.lit(0.0))).alias("discharge"),
        F.sum(F.when(pt.isin(STORAGE), c).otherwise(F.lit(0.0))).alias("charge"),
        F.sum(F.when(pt.startswith("Hydro"), g).otherwise(F.lit(0.0))).alias("hydro"),
    )
    j = da.join(per_ts, ["area_display_name", "ts"], "inner")
    lower, upper = band_bounds(F.col("price"), edges)
    return j.groupBy("area_display_name", lower.alias("band_lower"), upper.alias("band_upper")).agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg("discharge").alias("mean_discharge_mw"),
        F.avg("charge").alias("mean_charge_mw"),
        F.avg("hydro").alias("mean_hydro_mw"),
    )


def forecast_vs_actual(gen: DataFrame, res_forecast: DataFrame) -> DataFrame:
    """Actual wind and solar beside day-ahead, intraday and current forecasts of the same area, type and time."""
    types = SOLAR + WIND
    actual = gen.where(F.col("production_type").isin(types)).select(
        "area_display_name", "production_type", "ts", F.col("generation_mw").alias("actual_mw")
    )
    fc = (
        res_forecast.where(F.col("production_type").isin(types))
        .groupBy("area_display_name", "production_type", "ts")
        .agg(F.avg("day_ahead_mw").alias("day_ahead_mw"), F.avg("intraday_mw").alias("intraday_mw"), F.avg("current_mw").alias("current_mw"))
    )
    return actual.join(fc, ["area_display_name", "production_type", "ts"], "left")


def revenue_proxy(da: DataFrame, gen: DataFrame, k: int = 20) -> DataFrame:
    """Energy and its value per technology during negative slots; per area the ``k`` lowest values (top-k is the feature)."""
    neg = da.where(_neg()).select("area_display_name", "ts", "price")
    rows = gen.where(F.col("generation_mw") > 0).withColumn("_slot", slot("ts")).withColumn("_h", resolution_hours(F.col("resolution_code")))
    j = rows.join(neg.withColumnRenamed("ts", "_slot"), ["area_display_name", "_slot"], "inner")
    agg = j.groupBy("area_display_name", "production_type").agg(
        F.sum(F.col("generation_mw") * F.col("_h")).alias("energy_mwh"),
        F.sum(F.col("generation_mw") * F.col("_h") * F.col("price")).alias("value_eur"),
    )
    agg = agg.where(F.col("energy_mwh") > 0)
    w = Window.partitionBy("area_display_name").orderBy(F.col("value_eur").asc(), F.col("production_type"))
    return agg.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")


def preferred_area_type(df: DataFrame, key: str = "map_code") -> DataFrame:
    """One reporting level per area: BZN, then CTA, then CTY by substring, else the type of the latest row."""
    t = F.col("area_type_code")
    agg = df.groupBy(key).agg(
        F.bool_or(t.contains("BZN")).alias("_bzn"),
        F.bool_or(t.contains("CTA")).alias("_cta"),
        F.bool_or(t.contains("CTY")).alias("_cty"),
        F.max_by(t, F.col("ts")).alias("_latest"),
    )
    choice = (
        F.when(F.col("_bzn"), F.lit("BZN")).when(F.col("_cta"), F.lit("CTA")).when(F.col("_cty"), F.lit("CTY")).otherwise(F.col("_latest"))
    )
    return agg.select(key, choice.alias("area_type_code"))


def common_areas(a: DataFrame, b: DataFrame, since, col: str = "area_display_name") -> DataFrame:
    """Areas present in both tables since a moment (exact names)."""
    left = a.where(F.col("ts") >= F.lit(since)).select(col).distinct()
    right = b.where(F.col("ts") >= F.lit(since)).select(col)
    return left.join(right, on=left[col].eqNullSafe(right[col]), how="left_semi")


def map_areas(labels: DataFrame, col: str = "area_display_name") -> DataFrame:
    """Area label to two-letter country code by pattern: strip a trailing BZN/CTA/CTY, take two letters."""
    zone = F.regexp_replace(F.col(col), r" (BZN|CTA|CTY)$", "")
    return labels.select(col).distinct().select(col, F.upper(F.substring(zone, 1, 2)).alias("country_code"))


def outages_at_negative_prices(da: DataFrame, outages: DataFrame, k: int = 25, bin_days: int = 1) -> DataFrame:
    """Outage rows containing negative slots of their area, grouped by technology and reason; top ``k`` per area.

    The interval join is an equi-join on (area, day bin): each outage row is
    expanded to the day bins it spans, each negative slot carries its bin,
    and the exact ``start <= s < end`` test runs after the equi-join.  This
    avoids a cartesian product, and a semi join builds no pairs.
    """
    neg = da.where(_neg()).select("area_display_name", F.col("ts").alias("_s"))
    bin_s = bin_days * 86400
    neg = neg.withColumn("_bin", F.floor(F.unix_seconds("_s") / bin_s))
    o = outages.where(F.col("end_series").isNotNull() & (F.col("end_series") > F.col("start_series")))
    o = o.withColumn(
        "_bin",
        F.explode(F.sequence(F.floor(F.unix_seconds("start_series") / bin_s), F.floor((F.unix_seconds("end_series") - 1) / bin_s))),
    )
    neg = neg.withColumnsRenamed({"area_display_name": "_area", "_bin": "_neg_bin"})
    inside = (F.col("start_series") <= F.col("_s")) & (F.col("_s") < F.col("end_series"))
    hit = o.join(neg, (F.col("area_display_name") == F.col("_area")) & (F.col("_bin") == F.col("_neg_bin")) & inside, "left_semi")
    matched = hit.dropDuplicates(list(OUTAGE_KEY))
    reason = F.coalesce(F.col("reason_text"), F.col("reason"), F.lit("Unknown"))
    agg = matched.groupBy("area_display_name", "production_type", reason.alias("reason")).agg(
        F.countDistinct("instance_code").alias("affected_assets"),
        F.round(F.avg("available_mw"), 1).alias("avg_available_mw"),
        F.min("start_outage").alias("first_outage_start"),
        F.max("end_outage").alias("last_outage_end"),
    )
    w = Window.partitionBy("area_display_name").orderBy(
        F.col("affected_assets").desc(), F.col("avg_available_mw").desc_nulls_last(), F.col("production_type"), F.col("reason")
    )
    return agg.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
