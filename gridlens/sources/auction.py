"""Exchange auction sheets delivered as text cells.

Labels name local delivery quarter-hours as ``Hour h[A|B] Qq``; values use
German number notation; each sheet carries a publication note in ISO UTC or
local 12-hour form.  Local wall times are converted with explicit rules for
the repeated and the skipped clock hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.functions.numbers import parse_number
from gridlens.functions.timecols import is_ambiguous_wall, is_nonexistent_wall, wall_to_utc

LABEL = r"^Hour (\d{1,2})([AB]?) Q([1-4])$"
ISO_NOTE = r"^Published: (\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2})Z$"
LOCAL_NOTE = r"^Published: (\d{4}-\d{2}-\d{2} \d{1,2}:\d{2} [AP]M)$"


def label_wall_time(date_col: Column, label: Column) -> tuple[Column, Column]:
    """Local wall time of a label's quarter-hour and its A/B suffix ('' when absent); NULL if not a label."""
    ok = label.rlike(LABEL)
    h = F.regexp_extract(label, LABEL, 1).cast("int")
    suffix = F.regexp_extract(label, LABEL, 2)
    q = F.regexp_extract(label, LABEL, 3).cast("int")
    wall = F.to_timestamp(date_col) + F.make_dt_interval(hours=h - 1, mins=(q - 1) * 15)
    return F.when(ok, wall), F.when(ok, suffix)


def parse_numbers(cells: DataFrame, col: str = "value_text") -> DataFrame:
    return cells.select(col).distinct().select(col, parse_number(F.col(col)).alias("value"))


def publication_times(cells: DataFrame, zone: str = "Europe/Berlin") -> DataFrame:
    """Publication instant of each sheet from its header line (ISO UTC or local 12-hour form)."""
    note = F.col("header_line")
    iso = F.try_to_timestamp(F.regexp_extract(note, ISO_NOTE, 1), F.lit("yyyy-MM-dd'T'HH:mm:ss"))
    local_text = F.regexp_extract(note, LOCAL_NOTE, 1)
    local = F.try_to_timestamp(local_text, F.lit("yyyy-MM-dd h:mm a"))
    published = F.when(note.rlike(ISO_NOTE), iso).when(note.rlike(LOCAL_NOTE), wall_to_utc(local, zone))
    return cells.select("source_file", "header_line").distinct().select("source_file", "header_line", published.alias("published_at"))


def normalize_local_times(cells: DataFrame, zone: str = "Europe/Berlin") -> DataFrame:
    """Plain 'Hour h Qq' labels to UTC: ambiguous wall times NULL, skipped ones moved past the gap."""
    labels = cells.select("delivery_date", "label").distinct()
    wall, suffix = label_wall_time(F.col("delivery_date"), F.col("label"))
    plain = labels.where(wall.isNotNull() & (suffix == ""))
    return plain.select("delivery_date", "label", wall_to_utc(wall, zone, ambiguous="null", nonexistent="shift_forward").alias("start_utc"))


def auction_intervals(cells: DataFrame, zone: str = "Europe/Berlin") -> DataFrame:
    """Auction cells to 15-minute UTC delivery intervals with parsed values per area and metric.

    No suffix or ``A`` is the first occurrence of a repeated local time,
    ``B`` the second; labels naming a time that does not exist (including
    ``B`` outside the repeated hour) are dropped.
    """
    uniq = cells.dropDuplicates(["delivery_date", "label", "market_area", "metric", "source_file", "value_text"])
    wall, suffix = label_wall_time(F.col("delivery_date"), F.col("label"))
    d = uniq.withColumn("_wall", wall).withColumn("_sfx", suffix).where(F.col("_wall").isNotNull())
    first = F.to_utc_timestamp(F.col("_wall"), zone)
    amb = is_ambiguous_wall(F.col("_wall"), zone)
    missing = is_nonexistent_wall(F.col("_wall"), zone)
    start = (
        F.when(missing, F.lit(None).cast("timestamp"))
        .when(F.col("_sfx") == "B", F.when(amb, first + F.expr("INTERVAL 1 HOUR")))
        .otherwise(first)
    )
    d = d.withColumn("start", start).where(F.col("start").isNotNull()).withColumn("value", parse_number(F.col("value_text")))
    agg = d.groupBy("market_area", "metric", "start").agg(F.max(F.struct("source_file", "value")).alias("_pick"))
    return agg.select(
        "market_area", "metric", "start", (F.col("start") + F.expr("INTERVAL 15 MINUTES")).alias("end"),
        F.col("_pick.value").alias("value"), F.col("_pick.source_file").alias("source_file"),
    )
