"""Donor fills on hand-made hourly series."""

import math
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from gridlens.operators.gapfill import SeriesSpec, regularize
from tests.test_plans import physical_plan

SPEC = SeriesSpec("ts", ("area",), ("value",))
T0 = datetime(2026, 1, 1)


def frame(spark, values):
    rows = [("DE", T0 + timedelta(hours=i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "area string, ts timestamp, value double")


def test_donor_fill_on_generation_only_touches_short_gaps(spark, small_root):
    from pyspark.sql import functions as F

    from gridlens.plans import gapfill as plans

    linear = plans.fill_table_linear(spark, small_root).select("map_code", "production_type", "ts", F.col("generation_mw").alias("lin"), "filled_columns")
    gaps = plans.find_gaps(spark, small_root)
    donor = plans.fill_donor_refined(spark, small_root)
    j = donor.join(linear, ["map_code", "production_type", "ts"])
    # Observed values are never changed.
    assert j.where(~F.col("filled") & ~F.col("generation_mw").eqNullSafe(F.col("lin")) & (F.col("filled_columns") == "")).count() == 0
    # Every filled point lies in an eligible gap (at most 24 points).
    filled = donor.where("filled").alias("d")
    eligible = gaps.where("eligible").alias("g")
    inside = filled.join(
        eligible,
        (F.col("d.map_code") == F.col("g.map_code")) & (F.col("d.production_type") == F.col("g.production_type"))
        & (F.col("d.ts") >= F.col("g.gap_start")) & (F.col("d.ts") <= F.col("g.gap_end")),
        "left_semi",
    )
    assert inside.count() == filled.count()


def test_the_grid_is_sorted_once_and_keeps_one_row_of_a_time(spark):
    rows = frame(spark, [1, 2, None, 4]).union(frame(spark, [None, 7, 3]))
    grid = regularize(rows, SPEC)
    assert physical_plan(grid).count("Sort [") == 1
    assert [r.value for r in grid.orderBy("ts").collect()] == [1, 7, 3, 4]
