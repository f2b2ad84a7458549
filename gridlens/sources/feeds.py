"""Typed reads of the landed electricity-market feeds.

Each feed is a Parquet table named after the feed inside a root folder.  The
registry records each feed's natural key so that every consumer derives the
"current" table the same way.  Reads select explicit columns so Parquet
scans prune, and turn NaN into NULL once, on read.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


@dataclass(frozen=True)
class Feed:
    name: str
    keys: tuple[str, ...]
    order: str = "update_time"
    time: str = "ts"


# Natural keys of the landed feeds.
FEEDS: dict[str, Feed] = {
    f.name: f
    for f in [
        Feed("price_rows", ("ts", "resolution_code", "area_display_name", "contract_type", "sequence")),
        Feed("load_rows", ("ts", "resolution_code", "area_display_name", "area_type_code", "dataset")),
        Feed("generation_rows", ("ts", "resolution_code", "area_display_name", "area_type_code", "production_type")),
        Feed("res_forecast_rows", ("ts", "resolution_code", "area_display_name", "area_type_code", "production_type")),
        Feed("flow_rows", ("ts", "resolution_code", "out_area_name", "in_area_name")),
        Feed("capacity_rows", ("ts", "resolution_code", "out_area_name", "in_area_name", "contract_type")),
        Feed("unit_generation", ("ts", "unit_code")),
        Feed(
            "outage_rows",
            ("instance_code", "version", "start_outage", "end_outage", "start_series", "end_series", "asset_code", "status", "type"),
            time="start_outage",
        ),
        Feed("allocation_rows", ("instance_code", "ts", "resolution_code", "contract_type", "category", "sequence", "out_area_name", "in_area_name")),
        Feed("gas_rows", ("indicator", "period_from", "period_to", "point_label", "direction", "operator_key"), time="period_from"),
        Feed("weather_rows", ("location_id", "weather_model", "retrieved_at", "forecast_time"), order="retrieved_at", time="forecast_time"),
    ]
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed read of one landed table, NaN as NULL; outage versions as integers."""
    df = nan_to_null(spark.read.parquet(table_path(root, name)))
    if name == "outage_rows":
        df = df.withColumn("version", F.col("version").cast("int"))
    return df


# Package headers whose canonical name does not follow from the snake-case rule.
PACKAGE_NAMES = {
    "DateTime(UTC)": "ts",
    "DateTime": "ts",
    "UpdateTime(UTC)": "update_time",
    "UpdateTime": "update_time",
    "Price[Currency/MWh]": "price",
    "TotalLoad[MW]": "load_mw",
    "ActualGenerationOutput[MW]": "generation_mw",
    "ActualConsumption[MW]": "consumption_mw",
    "Flow[MW]": "flow_mw",
    "FlowValue[MW]": "flow_mw",
    "Capacity[MW]": "capacity_mw",
    "ForecastTransferCapacity[MW]": "capacity_mw",
    "OutAreaDisplayName": "out_area_name",
    "InAreaDisplayName": "in_area_name",
    "GenerationUnitCode": "unit_code",
    "GenerationUnitName": "unit_name",
    "GenerationUnitInstalledCapacity[MW]": "installed_mw",
}


def package_column(source: str) -> str:
    """Canonical column name of a package header: explicit names first, else CamelCase to snake_case without units."""
    if source in PACKAGE_NAMES:
        return PACKAGE_NAMES[source]
    base = re.sub(r"\[.*?\]|\(.*?\)", "", source).strip()
    return re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", base).lower()


def read_packages(spark: SparkSession, path: str, schema, provenance: bool = False) -> DataFrame:
    """Typed read of tab-separated package files: headers renamed to canonical names, values cast to ``schema``.

    All fields are read as text first (no inference), then cast with
    ``try_cast`` so a malformed value becomes NULL instead of failing the load;
    NaN becomes NULL.  Columns of ``schema`` absent from a file are NULL.
    Files may differ in their columns and the order of these: those with the
    same header line are read together, each group by its own names.

    With ``provenance``, ``source_file`` names the file of each row and
    ``loaded_at`` the start of the load; columns of these names are replaced.
    """
    lines = spark.read.text(path).select("_metadata.file_path", "_metadata.file_block_start", "value", F.monotonically_increasing_id().alias("_n"))
    first = lines.where("file_block_start = 0").groupBy("file_path").agg(F.min_by("value", "_n").alias("header"))
    groups = [row.files for row in first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()]
    frames = [_typed_package(spark, files, schema, provenance) for files in groups or [path]]
    return reduce(DataFrame.unionByName, frames)


def _typed_package(spark: SparkSession, path: str | list[str], schema, provenance: bool) -> DataFrame:
    """Package files that share one header line."""
    raw = spark.read.option("sep", "\t").option("header", True).option("inferSchema", False).csv(path)
    renamed = {package_column(c): c for c in raw.columns}
    cols = []
    origin = {"source_file": F.col("_metadata.file_name"), "loaded_at": F.current_timestamp()} if provenance else {}
    for field in schema.fields:
        if field.name in origin:
            continue
        if field.name in renamed:
            cols.append(F.col(f"`{renamed[field.name]}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return nan_to_null(raw.select(*cols, *(value.alias(name) for name, value in origin.items())))
