"""Operation of single generation units: monthly figures, and declared outages against measured output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOT_SECONDS = 900

#: Days of a block by which outages and readings meet; a block of one unit is small whatever the length of an outage.
BLOCK_DAYS = 7


def reading_hours(resolution: Column) -> Column:
    """How long a reading lasts."""
    return F.when(resolution == "PT15M", 0.25).when(resolution == "PT30M", 0.5).otherwise(1.0)


def _first_slot(time: Column) -> Column:
    """The first quarter-hour slot, in epoch seconds, that starts at or after a time."""
    return (F.ceil(F.unix_micros(time) / (SLOT_SECONDS * 1e6)) * SLOT_SECONDS).cast("long")


def mean_prices(prices: DataFrame) -> DataFrame:
    """Mean price over the next 1, 2 and 4 quarter-hour slots from every slot that has one of them, per area.

    Each price is dealt to the starts it counts for, so the many readings need
    a single equality join.
    """
    spans = F.explode(F.array(*(F.struct(F.lit(n * SLOT_SECONDS / 3600).alias("hours"), F.lit(back * SLOT_SECONDS).alias("back")) for n in (1, 2, 4) for back in range(n)))).alias("span")
    dealt = prices.where("price is not null").select("area_display_name", "price", F.unix_seconds("ts").alias("slot"), spans)
    start = (F.col("slot") - F.col("span.back")).alias("slot")
    return dealt.groupBy("area_display_name", start, F.col("span.hours").alias("hours")).agg(F.avg("price").alias("mean_price"))


def unit_operations(readings: DataFrame, prices: DataFrame) -> DataFrame:
    """Energy, running hours, starts, capacity factor and day-ahead revenue of each unit and UTC month.

    ``readings`` holds the current unit output, ``prices`` the day-ahead price
    per area and quarter-hour slot.  A start is a reading above 0 after one of
    0 or less, however long ago and in whichever month that was.
    """
    before = F.lag("generation_mw").over(Window.partitionBy("unit_code").orderBy("ts"))
    known = readings.where("generation_mw is not null").select(
        "unit_code", "area_display_name", "ts", "generation_mw", "installed_mw", reading_hours(F.col("resolution_code")).alias("hours"), ((F.col("generation_mw") > 0) & (before <= 0)).alias("start")
    )
    priced = known.withColumn("slot", _first_slot(F.col("ts"))).join(mean_prices(prices), ["area_display_name", "slot", "hours"], "left")
    energy = F.col("generation_mw") * F.col("hours")
    possible = F.sum(F.col("installed_mw") * F.col("hours"))
    return priced.groupBy("unit_code", F.trunc("ts", "month").alias("month")).agg(
        F.sum(energy).alias("energy_mwh"),
        F.coalesce(F.sum(F.when(F.col("generation_mw") > 0, F.col("hours"))), F.lit(0.0)).alias("running_hours"),
        F.count_if("start").alias("starts"),
        F.when(possible != 0, F.sum(F.when(F.col("installed_mw").isNotNull(), energy)) / F.nullif(possible, F.lit(0.0))).alias("capacity_factor"),
        F.sum(energy * F.col("mean_price")).alias("revenue_eur"),
    )


def outage_output(outages: DataFrame, readings: DataFrame) -> DataFrame:
    """Measured output during every active outage, and what lay above the declared availability.

    The latest version of each outage period counts.  An open end lasts on.
    Outages and readings meet by unit and block of days, so that no unit's
    whole history is compared with all of its outages; what lies outside the
    time that has readings makes no blocks.
    """
    period = ["instance_code", "asset_code", "start_series", "end_series"]
    latest = F.max_by(F.struct("status", "type", "available_mw"), F.struct("version", "update_time")).alias("latest")
    active = outages.groupBy(*period).agg(latest).where("latest.status = 'Active'").select(*period, "latest.type", "latest.available_mw")

    day = BLOCK_DAYS * 86400
    known = readings.where("generation_mw is not null").select(
        "unit_code", "ts", "generation_mw", reading_hours(F.col("resolution_code")).alias("hours"), F.floor(F.unix_seconds("ts") / day).alias("block")
    )
    span = readings.agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    first = F.floor(F.unix_seconds(F.greatest("start_series", "_first")) / day)
    last = F.floor(F.unix_seconds(F.least("end_series", "_last")) / day)
    blocks = F.when(last >= first, F.sequence(first, last))
    wanted = active.crossJoin(F.broadcast(span)).select(*period, "type", "available_mw", F.explode_outer(blocks).alias("_block"))
    inside = (F.col("ts") >= F.col("start_series")) & (F.col("end_series").isNull() | (F.col("ts") < F.col("end_series")))
    matched = wanted.join(known, (F.col("asset_code") == F.col("unit_code")) & (F.col("_block") == F.col("block")) & inside, "left")

    excess = F.col("generation_mw") - F.col("available_mw")
    declared = F.col("available_mw").isNotNull()
    return matched.groupBy(*period, "type", "available_mw").agg(
        F.coalesce(F.sum("hours"), F.lit(0.0)).alias("measured_hours"),
        (F.sum(F.col("generation_mw") * F.col("hours")) / F.sum("hours")).alias("mean_output_mw"),
        F.max("generation_mw").alias("max_output_mw"),
        F.when(F.first(declared), F.coalesce(F.sum(F.when(excess > 0, F.col("hours"))), F.lit(0.0))).alias("hours_above"),
        F.when(F.first(declared), F.coalesce(F.sum(F.when(excess > 0, excess * F.col("hours"))), F.lit(0.0))).alias("energy_above_mwh"),
    )
