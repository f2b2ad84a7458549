"""Reports on single generation units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.operators import units
from gridlens.plans.feeds import Feeds


def unit_operations(spark: SparkSession, root: str) -> DataFrame:
    """Monthly operating report per generation unit."""
    f = Feeds(spark, root)
    return units.unit_operations(f.current("unit_generation", ["area_display_name", "resolution_code", "generation_mw", "installed_mw"], by="unit_code"), f.day_ahead)


def outage_output_check(spark: SparkSession, root: str) -> DataFrame:
    """Every declared outage beside the unit's measured output."""
    f = Feeds(spark, root)
    return units.outage_output(f.outages, f.current("unit_generation", ["resolution_code", "generation_mw"]))
