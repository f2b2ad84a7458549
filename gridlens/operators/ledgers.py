"""Transfer allocations, adequacy margins, transmission projects, run ledgers and published forecasts.

All of these are small dimension-like tables read by dashboards: each
operator is a ranking window per key, a grouped aggregate or a semi join,
partitioned by its business key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.operators.revisions import dedupe


def allocation_ratio(allocations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Share of requested capacity allocated per border, contract and time, and the latest value per border.

    Returns ``(series, latest)``: ``series`` has ``ratio_pct = 100 * allocated / requested``
    (NULL when nothing was requested) and the mean capacity price; ``latest``
    keeps each border and contract's newest time.
    """
    key = ["out_area", "in_area", "contract"]
    series = allocations.groupBy(*key, "ts").agg(
        F.sum("allocated_mw").alias("allocated_mw"),
        F.sum("requested_mw").alias("requested_mw"),
        F.avg("price").alias("mean_price"),
    ).withColumn("ratio_pct", F.try_divide(F.lit(100.0) * F.col("allocated_mw"), F.col("requested_mw")))
    w = Window.partitionBy(*key).orderBy(F.col("ts").desc())
    latest = series.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return series, latest


def adequacy_margins(margins: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Latest revision of the year-ahead margin per (year, area, area type), as a ranking and a trend."""
    current = dedupe(margins, ["year", "area", "area_type"])
    latest_year = current.groupBy("area", "area_type").agg(F.max("year").alias("year"))
    ranking = current.join(latest_year, ["area", "area_type", "year"], "left_semi")
    ranking = ranking.withColumn("rank", F.rank().over(Window.partitionBy("year").orderBy(F.col("margin_mw").desc())))
    trend = current.select("area", "area_type", "year", "margin_mw")
    return ranking, trend


def project_pipeline(projects: DataFrame, k: int = 15) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Latest revision per project; active new capacity by border and project (top ``k`` per border); counts by status."""
    current = dedupe(projects, ["project", "out_area", "in_area"], "update_time")
    active = current.where(~F.lower(F.col("status")).isin("cancelled", "commissioned"))
    by_project = active.groupBy("out_area", "in_area", "project").agg(F.sum("new_ntc_mw").alias("new_ntc_mw"))
    w = Window.partitionBy("out_area", "in_area").orderBy(F.col("new_ntc_mw").desc_nulls_last(), F.col("project"))
    top = by_project.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).drop("_rn")
    by_status = current.groupBy("status").agg(F.count(F.lit(1)).alias("projects"))
    return current, top, by_status


def run_statistics(runs: DataFrame, last: int = 100) -> DataFrame:
    """Per action over its last ``last`` finished runs: samples, successes, failures, success rate, latest duration."""
    finished = runs.where(F.col("finished_at").isNotNull())
    w = Window.partitionBy("action").orderBy(F.col("finished_at").desc(), F.col("run_id").desc())
    recent = finished.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= last)
    ok = F.col("status") == "success"
    duration = F.unix_seconds("finished_at") - F.unix_seconds("started_at")
    return recent.groupBy("action").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_if(ok).alias("successes"),
        F.count_if(~ok).alias("failures"),
        (F.count_if(ok) / F.count(F.lit(1))).alias("success_rate"),
        F.max_by(duration, F.col("finished_at")).alias("latest_duration_s"),
    )


def latest_forecast(runs: DataFrame, points: DataFrame, quantiles: DataFrame, metrics: DataFrame, keys: Sequence[str] = ("area",)) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Point and quantile rows of each area's latest completed run, its latest backtest MAE and the metric history."""
    completed = runs.where(F.col("status") == "completed")
    w = Window.partitionBy(*keys).orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    latest = completed.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").select("run_id", *keys)
    pts, qs = (rows.join(latest, ["run_id", *(k for k in keys if k in rows.columns)], "left_semi") for rows in (points, quantiles))
    overall = metrics.where(F.col("target_date").isNull())
    wm = Window.partitionBy(*keys).orderBy(F.col("created_at").desc())
    latest_mae = overall.withColumn("_rn", F.row_number().over(wm)).where("_rn = 1").select(*keys, "created_at", "mae")
    history = overall.select(*keys, "created_at", "mae", "rmse", "bias")
    return pts, qs, latest_mae, history
