"""Gas network operation beside its firm capacity and the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.timecols import HOUR_SECONDS, hour_bucket


def hold_hourly(readings: DataFrame, key: str, time: str, value: str, hours: int) -> DataFrame:
    """An irregular series at every full hour: the last value known by then, if no older than ``hours``."""
    hourly = readings.where(F.col(value).isNotNull()).groupBy(key, hour_bucket(F.col(time)).alias("hour")).agg(F.avg(value).alias(value))
    follows = F.lead(F.unix_seconds("hour")).over(Window.partitionBy(key).orderBy("hour"))
    start = F.unix_seconds("hour")
    end = F.least(F.coalesce(follows, start + hours * HOUR_SECONDS + HOUR_SECONDS), start + (hours + 1) * HOUR_SECONDS) - HOUR_SECONDS
    held = hourly.select(key, value, start.alias("_from"), end.alias("_to")).select(key, value, F.explode(F.sequence("_from", "_to", F.lit(HOUR_SECONDS))).alias("_second"))
    return held.select(key, value, F.timestamp_seconds("_second").alias("hour"))


def gas_flows(rows: DataFrame, weather: DataFrame, firm_days: int = 2, weather_hours: int = 6) -> DataFrame:
    """Hourly flow and allocation rates per point, direction and operator, with firm capacity and temperature.

    ``rows`` holds the current values per ``indicator`` and period in kWh/h.
    A rate is the mean of an hour's values.  Firm capacity is published
    irregularly, about daily: the last one known counts for ``firm_days``.  So
    does a country's last temperature (``weather``: ``country_code``, ``ts``,
    ``temperature_c``) for ``weather_hours``.  ``use_pct`` is the flow's share
    of the firm capacity.
    """
    point = ["point_label", "direction", "operator_key"]

    def rate(indicator: str) -> Column:
        return F.avg(F.when(F.col("indicator") == indicator, F.col("value_kwh_h")))

    hourly = rows.groupBy(*point, hour_bucket(F.col("period_from")).alias("hour")).agg(
        F.max("operator_label").alias("operator_label"), F.max("country_code").alias("country_code"),
        rate("Physical Flow").alias("flow_kwh_h"), rate("Allocation").alias("allocation_kwh_h"), rate("Firm Technical").alias("_firm"),
        F.count_if(F.col("indicator") != "Firm Technical").alias("_rows"),
    )
    known = Window.partitionBy(*point).orderBy(F.unix_seconds("hour")).rangeBetween(-firm_days * 24 * HOUR_SECONDS + 1, 0)
    with_firm = hourly.withColumn("firm_kwh_h", F.last("_firm", ignorenulls=True).over(known)).where("_rows > 0").drop("_firm", "_rows")
    temperature = hold_hourly(weather, "country_code", "ts", "temperature_c", weather_hours)
    return with_firm.join(temperature, ["country_code", "hour"], "left").select(
        *point, "operator_label", "country_code", "hour", "flow_kwh_h", "allocation_kwh_h", "firm_kwh_h", F.try_divide(100 * F.col("flow_kwh_h"), F.col("firm_kwh_h")).alias("use_pct"), "temperature_c"
    )
