"""Cross-border analytics over directed flows, transfer capacities and prices.

A directed border row (out -> in) is seen from both ends by expanding it
into two perspective rows in a single pass (``inline`` of a two-element
array) instead of unioning two scans.  Neighbour pairs are a one-hop edge
list; pair-wise price comparisons join the price spine through that list,
so the work is bounded by (slots x neighbours per area), never a cartesian
product of areas.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.timecols import floor_time
from gridlens.operators.market import flows_per_source_time

SLOT_HOURS = 0.25
DAY_AHEAD = "Day ahead"


def neighbours(capacities: DataFrame, now: datetime, days: int = 730) -> DataFrame:
    """Areas sharing a border in either direction over the last ``days`` days, excluding self."""
    recent = capacities.where(F.col("ts") >= F.lit(now - timedelta(days=days)))
    pairs = F.array(
        F.struct(F.col("out_area_name").alias("area"), F.col("in_area_name").alias("neighbour")),
        F.struct(F.col("in_area_name").alias("area"), F.col("out_area_name").alias("neighbour")),
    )
    both = recent.select(F.inline(pairs)).distinct()
    return both.where(~F.col("area").eqNullSafe(F.col("neighbour")))


def _perspectives(df: DataFrame, out_col: str, in_col: str, value_cols: list[str]) -> DataFrame:
    """Each directed row as (area, neighbour, direction): export from ``out``, import into ``in``."""
    vals = [F.col(c).alias(c) for c in value_cols]
    sides = F.array(
        F.struct(F.col(out_col).alias("area"), F.col(in_col).alias("neighbour"), F.lit("export").alias("direction"), *vals),
        F.struct(F.col(in_col).alias("area"), F.col(out_col).alias("neighbour"), F.lit("import").alias("direction"), *vals),
    )
    return df.select(F.inline(sides))


def trade_balance(flows: DataFrame, seconds: int = 3600) -> DataFrame:
    """Hourly imports, exports and net position (import - export) per area.

    Sums per source time first, then the mean over the hour's source times.
    """
    per_ts = flows_per_source_time(flows)
    hourly = per_ts.groupBy("area", floor_time("ts", seconds).alias("ts")).agg(
        F.avg("import_mw").alias("import_mw"), F.avg("export_mw").alias("export_mw")
    )
    return hourly.withColumn("net_position_mw", F.col("import_mw") - F.col("export_mw"))


def _country(c) -> F.Column:
    return F.substring(c, 1, 2)


def net_by_neighbour(flows: DataFrame) -> DataFrame:
    """Per home map code and foreign neighbour: mean import, mean export and net import."""
    p = _perspectives(flows, "out_map_code", "in_map_code", ["flow_mw"])
    p = p.where(_country(F.col("area")) != _country(F.col("neighbour")))
    agg = p.groupBy(F.col("area").alias("home_map_code"), F.col("neighbour").alias("neighbour_map_code")).agg(
        F.avg(F.when(F.col("direction") == "import", F.col("flow_mw"))).alias("mean_import_mw"),
        F.avg(F.when(F.col("direction") == "export", F.col("flow_mw"))).alias("mean_export_mw"),
    )
    return agg.withColumn("net_import_mw", F.coalesce("mean_import_mw", F.lit(0.0)) - F.coalesce("mean_export_mw", F.lit(0.0)))


def pair_prices(da: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per neighbour pair and common slot: home and neighbour price."""
    home = da.select(F.col("area_display_name").alias("area"), "ts", F.col("price").alias("home_price"))
    nb = da.select(F.col("area_display_name").alias("neighbour"), "ts", F.col("price").alias("neighbour_price"))
    return pairs.join(home, "area").join(nb, ["neighbour", "ts"])


def price_spreads(da: DataFrame, pairs: DataFrame) -> DataFrame:
    pp = pair_prices(da, pairs).withColumn("_spread", F.col("home_price") - F.col("neighbour_price"))
    return pp.groupBy("area", "neighbour").agg(
        F.count(F.lit(1)).alias("slots"),
        F.avg("home_price").alias("mean_home_price"),
        F.avg("neighbour_price").alias("mean_neighbour_price"),
        F.avg("_spread").alias("mean_spread"),
        F.min("_spread").alias("min_spread"),
        F.max("_spread").alias("max_spread"),
    )


def negative_cooccurrence(da: DataFrame, pairs: DataFrame) -> DataFrame:
    pp = pair_prices(da, pairs)
    home_neg = F.col("home_price") < 0
    nb_neg = F.col("neighbour_price") < 0
    agg = pp.groupBy("area", "neighbour").agg(
        F.count_if(home_neg).alias("_h"),
        F.count_if(nb_neg).alias("_n"),
        F.count_if(home_neg & nb_neg).alias("_b"),
        F.avg(F.when(home_neg, F.col("home_price") - F.col("neighbour_price"))).alias("mean_spread_when_home_negative"),
    )
    return agg.select(
        "area",
        "neighbour",
        (F.col("_h") * SLOT_HOURS).alias("home_negative_hours"),
        (F.col("_n") * SLOT_HOURS).alias("neighbour_negative_hours"),
        (F.col("_b") * SLOT_HOURS).alias("both_negative_hours"),
        F.when(F.col("_h") > 0, F.col("_b") / F.col("_h")).alias("share_of_home"),
        "mean_spread_when_home_negative",
    )


def border_summary(flows: DataFrame, capacities: DataFrame, da: DataFrame) -> DataFrame:
    """Per directed border: mean and minimum day-ahead capacity, mean flow and mean price spread (in - out)."""
    pair = ["out_area_name", "in_area_name"]
    cap = capacities.where(F.col("contract_type") == DAY_AHEAD).groupBy(*pair).agg(
        F.avg("capacity_mw").alias("mean_capacity_mw"), F.min("capacity_mw").alias("min_capacity_mw")
    )
    flow = flows.groupBy(*pair).agg(F.avg("flow_mw").alias("mean_flow_mw"))
    borders = cap.join(flow, pair, "full_outer")
    spread_pairs = borders.select(F.col("out_area_name").alias("area"), F.col("in_area_name").alias("neighbour"))
    spreads = (
        pair_prices(da, spread_pairs)
        .groupBy("area", "neighbour")
        .agg(F.avg(F.col("neighbour_price") - F.col("home_price")).alias("mean_spread"))
        .withColumnRenamed("area", "out_area_name")
        .withColumnRenamed("neighbour", "in_area_name")
    )
    return borders.join(spreads, pair, "left").select(*pair, "mean_capacity_mw", "min_capacity_mw", "mean_flow_mw", "mean_spread")


def flow_day_delta(flows: DataFrame, day_a: date, day_b: date) -> DataFrame:
    """Change in mean import, export and net export per area and neighbour between two UTC days."""
    p = _perspectives(flows.withColumn("_day", F.to_date("ts")), "out_area_name", "in_area_name", ["flow_mw", "_day"])
    p = p.where(F.col("_day").isin(day_a, day_b))

    def mean(day, direction):
        return F.coalesce(F.avg(F.when((F.col("_day") == F.lit(day)) & (F.col("direction") == direction), F.col("flow_mw"))), F.lit(0.0))

    agg = p.groupBy("area", "neighbour").agg(
        mean(day_a, "import").alias("_ia"),
        mean(day_a, "export").alias("_ea"),
        mean(day_b, "import").alias("_ib"),
        mean(day_b, "export").alias("_eb"),
    )
    return agg.select(
        "area",
        "neighbour",
        (F.col("_ib") - F.col("_ia")).alias("delta_import_mw"),
        (F.col("_eb") - F.col("_ea")).alias("delta_export_mw"),
        ((F.col("_eb") - F.col("_ib")) - (F.col("_ea") - F.col("_ia"))).alias("delta_net_export_mw"),
    )


def capacity_utilisation(capacities: DataFrame, flows: DataFrame) -> DataFrame:
    """100 x flow / day-ahead capacity per directed border and time; missing flow is 0, zero capacity dropped."""
    key = ["out_area_name", "in_area_name", "ts"]
    cap = capacities.where((F.col("contract_type") == DAY_AHEAD) & (F.col("capacity_mw") > 0)).select(*key, "capacity_mw")
    flow = flows.groupBy(*key).agg(F.avg("flow_mw").alias("flow_mw"))
    j = cap.join(flow, key, "left").withColumn("flow_mw", F.coalesce("flow_mw", F.lit(0.0)))
    return j.select(*key, "capacity_mw", "flow_mw", (F.lit(100.0) * F.col("flow_mw") / F.col("capacity_mw")).alias("utilisation_pct"))


def borders_at_negative_prices(da: DataFrame, flows: DataFrame, capacities: DataFrame) -> DataFrame:
    """Per area, neighbour and direction: mean flow, mean capacity and hours during the area's negative slots."""
    neg = da.where(F.col("price") < 0).select(F.col("area_display_name").alias("area"), "ts")
    f = _perspectives(flows.withColumn("capacity_mw", F.lit(None).cast("double")), "out_area_name", "in_area_name", ["ts", "flow_mw", "capacity_mw"])
    k = _perspectives(
        capacities.where(F.col("contract_type") == DAY_AHEAD).withColumn("flow_mw", F.lit(None).cast("double")),
        "out_area_name",
        "in_area_name",
        ["ts", "flow_mw", "capacity_mw"],
    )
    f = f.withColumn("_src", F.lit("F"))
    k = k.withColumn("_src", F.lit("K"))
    rows = f.unionByName(k).join(neg, ["area", "ts"], "left_semi")
    return rows.groupBy("area", "neighbour", "direction").agg(
        F.avg(F.when(F.col("_src") == "F", F.col("flow_mw"))).alias("mean_flow_mw"),
        F.avg(F.when(F.col("_src") == "K", F.col("capacity_mw"))).alias("mean_capacity_mw"),
        (F.countDistinct("ts") * SLOT_HOURS).alias("hours"),
    )


def export_window(da: DataFrame, capacities: DataFrame, pairs: DataFrame, now: datetime, hours: int = 24) -> DataFrame:
    """Per pair: latest spread (neighbour - area) at or before ``now`` and mean capacities over the next hours."""
    pp = pair_prices(da, pairs).where(F.col("ts") <= F.lit(now))
    latest = pp.groupBy("area", "neighbour").agg(
        F.max("ts").alias("latest_slot"),
        F.max_by(F.col("neighbour_price") - F.col("home_price"), F.col("ts")).alias("latest_spread"),
    )
    window = capacities.where(
        (F.col("contract_type") == DAY_AHEAD) & (F.col("ts") >= F.lit(now)) & (F.col("ts") < F.lit(now + timedelta(hours=hours)))
    )
    p = _perspectives(window, "out_area_name", "in_area_name", ["capacity_mw"])
    caps = p.groupBy("area", "neighbour").agg(
        F.avg(F.when(F.col("direction") == "export", F.col("capacity_mw"))).alias("mean_export_capacity_mw"),
        F.avg(F.when(F.col("direction") == "import", F.col("capacity_mw"))).alias("mean_import_capacity_mw"),
    )
    return (
        pairs.join(latest, ["area", "neighbour"], "left")
        .join(caps, ["area", "neighbour"], "left")
        .select("area", "neighbour", "latest_slot", "latest_spread", "mean_export_capacity_mw", "mean_import_capacity_mw")
    )


def border_matrix(flows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Long-to-wide: one flow column per directed pair ``OUT-IN`` of ``pairs``, per time.

    Only the names of the pairs are collected, which borders bound and not
    rows; with them the flows are read once and pivoted by one aggregation.
    """
    pair = F.concat_ws("-", "out_map_code", "in_map_code")
    names = sorted(row[0] for row in pairs.select(pair).distinct().collect())
    return flows.withColumn("_pair", pair).groupBy("ts").pivot("_pair", names).agg(F.avg("flow_mw"))
