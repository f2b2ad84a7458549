"""Serving and archiving: parameterised fetches, CSV extracts, raw-record archives, package file pruning.

These are the library's equivalents of an HTTP data API, client-side
exports and the raw landing archive.  All run as Spark jobs; paths are
arguments.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.timecols import local_time

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _quote(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain column name: {name!r}")
    return f"`{name}`"


def fetch(spark: SparkSession, df: DataFrame, columns: Sequence[str], where: str | None = None, params: dict | None = None, limit: int | None = None) -> DataFrame:
    """Projection, filter and limit on a dataset with values bound as named parameters.

    ``where`` is SQL text over the dataset's columns that refers to values
    only through ``:name`` markers; ``params`` supplies them, so no value is
    ever spliced into the query text.  Column names are validated
    identifiers.
    """
    select = ", ".join(_quote(c) for c in columns)
    sql = f"SELECT {select} FROM {{src}}"
    if where:
        sql += f" WHERE {where}"
    if limit is not None:
        sql += f" LIMIT {int(limit)}"
    return spark.sql(sql, args=params or {}, src=df)


def write_csv_extract(df: DataFrame, path: str, time_cols: Sequence[str] = ("ts",)) -> None:
    """Write a CSV extract with a header line and ISO 8601 UTC times (overwrite)."""
    out = df
    for c in time_cols:
        out = out.withColumn(c, F.date_format(F.col(c), "yyyy-MM-dd'T'HH:mm:ss'Z'"))
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv_extract(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss'Z'").csv(path)


def append_history(df: DataFrame, history: str, run_id: str, time_cols: Sequence[str] = ("ts",)) -> None:
    """Append a run's rows to a history folder, once per run.

    Each run writes its own ``run_id=...`` partition in overwrite mode, so a
    re-run of the same run replaces its rows instead of duplicating them.
    """
    write_csv_extract(df, f"{history.rstrip('/')}/run_id={run_id}", time_cols)


def archive_raw(df: DataFrame, key_cols: Sequence[str], carry: Sequence[str] = (), key_casts: dict[str, str] | None = None) -> DataFrame:
    """Every record as key-sorted compact JSON (NULL kept as null) with a SHA-256 record key.

    The key hashes ``key_cols`` as text joined by ``|`` with NULL as the
    empty string; ``carry`` columns are kept beside it; ``key_casts`` renders chosen columns first (e.g. a
    version stored as double as a whole number).
    """
    key_casts = key_casts or {}
    ordered = sorted(df.columns)
    raw_json = F.to_json(F.struct(*[F.col(c) for c in ordered]), {"ignoreNullFields": "false"})
    parts = []
    for c in key_cols:
        col = F.col(c).cast(key_casts[c]).cast("string") if c in key_casts else F.col(c).cast("string")
        parts.append(F.coalesce(col, F.lit("")))
    record_key = F.sha2(F.concat_ws("|", *parts), 256)
    return df.select(record_key.alias("record_key"), *carry, raw_json.alias("raw_json"))


def file_period_start(name: Column, zone: str = "Europe/Berlin") -> tuple[Column, Column]:
    """Local start and end of the period named in a package file name (``_YYYY_MM``, ``_YYYYMMDD``, ``_YYYY``).

    Returns naive local wall times; undated names give NULL.
    """
    ym = F.regexp_extract(name, r"_(\d{4})_(\d{2})(?!\d)", 0)
    ymd = F.regexp_extract(name, r"_(\d{8})(?!\d)", 1)
    y = F.regexp_extract(name, r"_(\d{4})(?!\d)", 1)
    y_m_year = F.regexp_extract(name, r"_(\d{4})_(\d{2})(?!\d)", 1)
    y_m_month = F.regexp_extract(name, r"_(\d{4})_(\d{2})(?!\d)", 2)
    month_start = F.try_make_timestamp_ntz(y_m_year.cast("int"), y_m_month.cast("int"), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    day_start = F.to_timestamp_ntz(ymd, F.lit("yyyyMMdd"))
    year_start = F.try_make_timestamp_ntz(y.cast("int"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    start = F.when(ym != "", month_start).when(ymd != "", day_start).when(y != "", year_start)
    end = (
        F.when(ym != "", F.add_months(month_start, 1).cast("timestamp_ntz"))
        .when(ymd != "", day_start + F.expr("INTERVAL 1 DAY"))
        .when(y != "", F.add_months(year_start, 12).cast("timestamp_ntz"))
    )
    return start, end


def prune_files(files: DataFrame, now: datetime, months: int, zone: str = "Europe/Berlin", col: str = "source_file") -> DataFrame:
    """Keep files whose named period ends after the start of an n-month local window, plus undated files.

    The window starts at local midnight on the first day of the month
    ``months - 1`` before ``now``'s local month.
    """
    start_ntz, end_ntz = file_period_start(F.col(col), zone)
    now_local = local_time(F.lit(now), zone)
    window_local = F.add_months(F.trunc(F.to_date(now_local), "month"), -(months - 1)).cast("timestamp")
    window_start = F.to_utc_timestamp(window_local, zone)
    period_start = F.to_utc_timestamp(start_ntz.cast("timestamp"), zone)
    period_end = F.to_utc_timestamp(end_ntz.cast("timestamp"), zone)
    keep = start_ntz.isNull() | (period_end > window_start)
    return files.select(col).distinct().select(col, period_start.alias("period_start"), keep.alias("keep"))


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and range of every timestamp column per table, plus an overall ``__all__`` row.

    One aggregation per table, each expanded to one row per timestamp
    column; the overall row counts each table's rows once.
    """
    parts = []
    for name, df in tables.items():
        ts_cols = [f.name for f in df.schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")]
        if not ts_cols:
            continue
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in ts_cols:
            aggs += [F.count(c).alias(f"_nn_{c}"), F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
        one = df.agg(*aggs)
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_nn_{c}").alias("non_null"),
                    F.col(f"_min_{c}").cast("timestamp").alias("min_time"),
                    F.col(f"_max_{c}").cast("timestamp").alias("max_time"),
                    F.lit(i == 0).alias("_first"),
                )
                for i, c in enumerate(ts_cols)
            ]
        )
        parts.append(one.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"), F.inline(rows)))
    per_col = parts[0]
    for p in parts[1:]:
        per_col = per_col.unionByName(p)
    overall = per_col.agg(
        F.sum(F.when(F.col("_first"), F.col("rows"))).alias("rows"),
        F.sum("non_null").alias("non_null"),
        F.min("min_time").alias("min_time"),
        F.max("max_time").alias("max_time"),
    ).select(F.lit("__all__").alias("table_name"), F.lit("__all__").alias("column_name"), "rows", "non_null", "min_time", "max_time")
    cols = ["table_name", "column_name", "rows", "non_null", "min_time", "max_time"]
    return per_col.select(*cols).unionByName(overall.select(*cols))
