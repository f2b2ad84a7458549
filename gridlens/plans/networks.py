"""Gas networks and storage, grid operators' sheets and the use of transfer capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import gas, ledgers, sheets
from gridlens.operators.revisions import dedupe
from gridlens.plans import weather
from gridlens.plans.feeds import Feeds

STORAGE_MEASURES = ["gasInStorage", "consumption", "consumptionFull", "injection", "withdrawal", "workingGasVolume", "injectionCapacity", "withdrawalCapacity", "full"]


def allocation_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Share of the requested transfer capacity that was allocated, per border, contract and time; ``latest`` marks the newest time of each."""
    rows = Feeds(spark, root).current("allocation_rows", ["allocated_mw", "requested_mw", "price"])
    series, latest = ledgers.allocation_ratio(rows.withColumnsRenamed({"out_area_name": "out_area", "in_area_name": "in_area", "contract_type": "contract"}))
    key = ["out_area", "in_area", "contract", "ts"]
    return series.join(latest.select(*key, F.lit(True).alias("latest")), key, "left").withColumn("latest", F.coalesce("latest", F.lit(False)))


def gas_flows(spark: SparkSession, root: str) -> DataFrame:
    """Gas flows and allocations beside firm capacity and the country's temperature."""
    rows = Feeds(spark, root).current("gas_rows", ["operator_label", "country_code", "value_kwh_h"])
    sites = Feeds(spark, root).raw("weather_sites").select("location_id", "country_code")
    readings = weather.latest_weather_vintage(spark, root).select("location_id", F.col("forecast_time").alias("ts"), F.col("temperature_2m_c").alias("temperature_c"))
    return gas.gas_flows(rows, readings.join(F.broadcast(sites), "location_id"))


def melt_grid_values(spark: SparkSession, root: str) -> DataFrame:
    """Every number of the grid operators' sheets as a row."""
    return sheets.melt_sheet_cells(Feeds(spark, root).raw("grid_sheets"))


def storage_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Daily gas storage levels and rates, as last fetched."""
    rows = sheets.storage_inventory(Feeds(spark, root).raw("storage_reports"), ["gasDayStart", "gas_day", "gasDay"], ["code", "url", "name"], STORAGE_MEASURES, ["platform", "scope", "name", "status", "fetched_at"])
    return dedupe(rows, ["platform", "scope", "code", "name", "day"], "fetched_at")
