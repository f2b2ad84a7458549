"""Jobs that check the feeds against each other and against their own revisions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import quality
from gridlens.plans.feeds import Feeds
from gridlens.sources.feeds import FEEDS

#: The measure of each feed whose revisions are reported.
REVISED_VALUES = {
    "load_rows": "load_mw",
    "generation_rows": "generation_mw",
    "unit_generation": "generation_mw",
    "res_forecast_rows": "day_ahead_mw",
    "price_rows": "price",
    "flow_rows": "flow_mw",
    "capacity_rows": "capacity_mw",
}


def energy_balance(spark: SparkSession, root: str) -> DataFrame:
    """Hourly balance per area; a large rest points to wrong or incomplete feeds."""
    f = Feeds(spark, root)
    return quality.energy_balance(f.generation_bzn, f.load_actual_bzn, f.flows)


def unit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of each area's generation the unit-level feed explains, by month."""
    f = Feeds(spark, root)
    return quality.unit_coverage(f.current("unit_generation", ["map_code", "production_type", "generation_mw"], by="unit_code"), f.generation_bzn)


def revision_report(spark: SparkSession, root: str) -> DataFrame:
    """Revisions of every feed per area or border, to tell when its data is final."""
    f = Feeds(spark, root)
    reports = []
    for name, value in REVISED_VALUES.items():
        keys = FEEDS[name].keys
        border = "out_area_name" in keys
        area = F.concat("out_area_name", F.lit(" -> "), "in_area_name") if border else F.col("area_display_name")
        # A unit's key does not name its area.
        grouped = keys if border or "area_display_name" in keys else (*keys, "area_display_name")
        reports.append(quality.revision_report(f.raw(name), grouped, value, area).select(F.lit(name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, reports)
