"""Gap-filling jobs over the current bidding-zone generation table and the flows table."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import gapfill
from gridlens.operators.gapfill import FillOptions, SeriesSpec
from gridlens.plans.feeds import Feeds
from gridlens.session import stored_rows

UTC = timezone.utc
GENERATION = SeriesSpec("ts", ("map_code", "production_type"), ("generation_mw", "consumption_mw"))
GENERATION_MW = SeriesSpec("ts", ("map_code", "production_type"), ("generation_mw",))
RUN_ID = "r1"
FILLED_AT = datetime(2025, 12, 8, tzinfo=UTC)
HOLDOUT_START = datetime(2025, 11, 12, tzinfo=UTC)
HOLDOUT_POINTS = 6


def _source(f: Feeds, spec: SeriesSpec = GENERATION) -> DataFrame:
    return f.generation_bzn.select(spec.time, *spec.keys, *spec.values)


def infer_resolution(spark: SparkSession, root: str) -> DataFrame:
    return gapfill.infer_steps(_source(Feeds(spark, root), GENERATION_MW), GENERATION_MW)


def find_gaps(spark: SparkSession, root: str, max_gap: int = 24) -> DataFrame:
    return gapfill.find_gaps(_source(Feeds(spark, root), GENERATION_MW), GENERATION_MW, "generation_mw", max_gap)


def _linear_fill(f: Feeds, max_gap: int = 24) -> DataFrame:
    return gapfill.fill_linear_with_originals(_source(f), GENERATION, max_gap)


def fill_table_linear(spark: SparkSession, root: str, max_gap: int = 24) -> DataFrame:
    """Regularised generation series with short gaps of both value columns linearly filled and tagged."""
    filled = _linear_fill(Feeds(spark, root), max_gap)
    out = filled.select(*GENERATION.keys, "ts", *GENERATION.values, "created_row", "filled_columns")
    return gapfill.run_metadata(out, "linear", RUN_ID, FILLED_AT)


def fill_metrics(spark: SparkSession, root: str, max_gap: int = 24) -> DataFrame:
    return gapfill.fill_metrics(_linear_fill(Feeds(spark, root), max_gap), GENERATION)


def _single(df: DataFrame) -> DataFrame:
    return df.select(*GENERATION_MW.keys, "ts", "generation_mw", "created_row", "filled")


def fill_previous_period(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return _single(gapfill.fill_previous_period(_source(f, GENERATION_MW), GENERATION_MW, "generation_mw", FillOptions()))


def fill_seasonal_linear(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return _single(gapfill.fill_seasonal_linear(_source(f, GENERATION_MW), GENERATION_MW, "generation_mw", FillOptions()))


def fill_slot_mean(spark: SparkSession, root: str) -> DataFrame:
    f = Feeds(spark, root)
    return _single(gapfill.fill_slot_mean(_source(f, GENERATION_MW), GENERATION_MW, "generation_mw", FillOptions()))


def fill_fixed_range(
    spark: SparkSession,
    root: str,
    lo: datetime = datetime(2025, 10, 6, tzinfo=UTC),
    hi: datetime = datetime(2025, 12, 7, 23, tzinfo=UTC),
) -> DataFrame:
    """Hourly grid for every border series, absent hours interpolated and tagged."""
    return gapfill.fill_fixed_range(Feeds(spark, root).flows, ["out_area_name", "in_area_name"], "flow_mw", lo, hi)


def _holdout(f: Feeds) -> DataFrame:
    truth = _linear_fill(f).select(*GENERATION.keys, "ts", "generation_mw")
    return gapfill.holdout_fill(truth, GENERATION_MW, "generation_mw", HOLDOUT_START, HOLDOUT_POINTS)


def holdout_score(spark: SparkSession, root: str) -> DataFrame:
    return gapfill.score_holdout(_holdout(Feeds(spark, root)), GENERATION_MW, HOLDOUT_POINTS)


def holdout_trace(spark: SparkSession, root: str) -> DataFrame:
    return gapfill.holdout_trace(_holdout(Feeds(spark, root)), GENERATION_MW, "generation_mw")


def fill_method_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """All fill methods on the same known values, blanked or removed: their errors per production type.

    The faulted series are put on their grids once and stored; every method
    then fills these grids.
    """
    from gridlens.operators.donor import DonorOptions, fill_donor

    value, spec = "generation_mw", GENERATION_MW
    held = stored_rows(gapfill.inject_holdout(_linear_fill(Feeds(spark, root)).select(*spec.keys, "ts", value), spec, value, HOLDOUT_START, HOLDOUT_POINTS), "holdout")
    grids, faulted = stored_rows(gapfill.fault_grids(held, spec, value), "fault-grids"), SeriesSpec("ts", (*spec.keys, "fault"), (value,))
    filled = {
        "linear": gapfill.linear_fill_column(grids, faulted, value, FillOptions().max_gap),
        "previous_period": gapfill.fill_previous_period(grids, faulted, value),
        "seasonal_linear": gapfill.fill_seasonal_linear(grids, faulted, value),
        "slot_mean": gapfill.fill_slot_mean(grids, faulted, value),
        "donor_match": fill_donor(grids, faulted, value, DonorOptions(refine=False)),
        "donor_refined": fill_donor(grids, faulted, value, DonorOptions()),
    }
    return gapfill.compare_fills(held, filled, spec, value, HOLDOUT_POINTS, ["production_type"])


def align_asof(
    spark: SparkSession,
    root: str,
    lo: datetime = datetime(2025, 10, 6, tzinfo=UTC),
    hi: datetime = datetime(2025, 12, 7, 23, 45, tzinfo=UTC),
) -> DataFrame:
    """Actual bidding-zone load of the areas that have some in this time, on a 15-minute grid, carried forward at most three rows."""
    src = Feeds(spark, root, lo - timedelta(minutes=45), hi + timedelta(minutes=15)).load_actual_bzn.where(F.col("load_mw").isNotNull())
    return gapfill.align_asof(src, ["map_code"], ["load_mw"], lo, hi)


def _donor(spark: SparkSession, root: str, refine: bool) -> DataFrame:
    from gridlens.operators.donor import DonorOptions, fill_donor

    src = _source(Feeds(spark, root), GENERATION_MW)
    return fill_donor(src, GENERATION_MW, "generation_mw", DonorOptions(refine=refine))


def fill_donor_match(spark: SparkSession, root: str) -> DataFrame:
    """Short generation gaps filled with the best-scoring observed segment of the same series within 28 days."""
    return _donor(spark, root, refine=False)


def fill_donor_refined(spark: SparkSession, root: str) -> DataFrame:
    """Donor fill with trend correction, scale matching and edge blending (the default fill method)."""
    return _donor(spark, root, refine=True)
