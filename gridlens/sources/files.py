"""Readers of raw landed files: locale CSV, ZIP archives of CSV members, multi-record text, XML and JSON envelopes.

Every reader returns a DataFrame whose rows are produced on executors; files
are split across tasks by Spark's file sources (``binaryFile`` for archives,
``text`` for record files).  Only the unzipping runs in Python, member by
member inside ``mapInArrow``.
"""

from __future__ import annotations

import fnmatch
import io
import re
import sys
import zipfile
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from gridlens.functions.numbers import parse_number
from gridlens.operators.reshape import normalise_name


def read_locale_csv(
    spark: SparkSession,
    path: str,
    schema: str | StructType | None = None,
    sep: str = ";",
    encoding: str = "UTF-8",
    numeric: Sequence[str] = (),
    skip_lines: int = 0,
    date_col: str | None = None,
    time_col: str | None = None,
    timestamp_format: str = "dd.MM.yyyy HH:mm",
) -> DataFrame:
    """Semicolon CSV with decimal commas, legacy encodings, preamble lines or split date and time columns.

    Preamble lines are skipped by reading the files as text, dropping the
    first ``skip_lines`` lines of each file and the header after them, and
    parsing the rest with ``from_csv``.  ``numeric`` columns are parsed with the German number
    rule; blank rows are dropped; with ``date_col`` and ``time_col`` a
    ``ts`` column joins the two.
    """
    if skip_lines > 0:
        # The first part of a file lies in one task, where its lines are numbered in a row; so no file needs sorting.
        lines = spark.read.option("encoding", encoding).text(path).select(
            "value", F.col("_metadata.file_path").alias("_file"), (F.col("_metadata.file_block_start") == 0).alias("_top"), F.monotonically_increasing_id().alias("_n")
        )
        tops = lines.where("_top").groupBy("_file").agg(F.min("_n").alias("_first"))
        rows = lines.join(tops, "_file").where(~F.col("_top") | (F.col("_n") - F.col("_first") > skip_lines))
        if schema is None:
            raise ValueError("a schema is needed when preamble lines are skipped")
        ddl = schema if isinstance(schema, str) else schema.simpleString()
        parsed = rows.select(F.from_csv("value", ddl, {"sep": sep}).alias("r")).select("r.*")
    else:
        reader = spark.read.option("sep", sep).option("header", True).option("encoding", encoding)
        reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", False)
        parsed = reader.csv(path)
    non_blank = None
    for c in parsed.columns:
        cond = F.col(c).isNotNull() & (F.trim(F.col(c).cast("string")) != "")
        non_blank = cond if non_blank is None else non_blank | cond
    out = parsed.where(non_blank) if non_blank is not None else parsed
    for c in numeric:
        out = out.withColumn(c, parse_number(F.col(c).cast("string")))
    if date_col and time_col:
        text = F.concat_ws(" ", F.col(date_col).cast("string"), F.col(time_col).cast("string"))
        out = out.withColumn("ts", F.try_to_timestamp(text, F.lit(timestamp_format)))
    return out


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The pyarrow file system of a path as Spark names it, and the path within it."""
    if re.match(r"file:/|/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


#: Lines that leave an archive member in one batch; no more of a member is held at once.
LINES_PER_BATCH = 20_000

#: Unpacked bytes for which one more task is planned.
BYTES_PER_TASK = 64 << 20


def _list_members(member_glob: str):
    """Names and sizes of the matching members, from each archive's directory alone."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, name = file_system(path)
                with system.open_input_file(name) as source, zipfile.ZipFile(source) as archive:
                    found = [m for m in archive.infolist() if not m.is_dir() and fnmatch.fnmatchcase(m.filename, member_glob)]
                yield pa.record_batch({"archive": pa.array([path] * len(found), pa.string()), "member": pa.array([m.filename for m in found], pa.string()), "bytes": pa.array([m.file_size for m in found], pa.int64())})

    return run


def _member_lines(encoding: str):
    """The lines after the header of every listed member, unpacked as they are read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, member in zip(batch["archive"].to_pylist(), batch["member"].to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(name) as source, zipfile.ZipFile(source) as archive, archive.open(member) as packed:
                    lines = (line.rstrip("\n") for line in io.TextIOWrapper(packed, encoding))
                    next(lines, None)
                    while block := list(islice(lines, LINES_PER_BATCH)):
                        yield pa.record_batch({"archive": pa.array([path] * len(block)), "member": pa.array([member] * len(block)), "line": pa.array(block)})

    return run


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_archives(spark: SparkSession, path: str, member_glob: str, schema: str, sep: str = ",", encoding: str = "utf-8") -> DataFrame:
    """Rows of all CSV members matching ``member_glob`` in many ZIP archives, tagged with archive and member.

    Each member's first line is its header and is dropped; the remaining
    lines are parsed with ``schema``, blank ones dropped.  Members are dealt to tasks one by one, so
    those of a large archive are unpacked in parallel, and none is held as a
    whole.  Archives are opened through pyarrow, which must know their storage.
    """
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path")
    members = archives.mapInArrow(_list_members(member_glob), "archive string, member string, bytes long")
    count, size = members.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    tasks = max(1, min(count, max(spark.sparkContext.defaultParallelism, size // BYTES_PER_TASK)))
    lines = members.repartition(tasks).mapInArrow(_member_lines(encoding), "archive string, member string, line string")
    return lines.where(F.trim("line") != "").select("archive", "member", F.from_csv("line", schema, {"sep": sep}).alias("r")).select("archive", "member", "r.*")


def read_multi_record(spark: SparkSession, path: str, sep: str = ";", tag_col: int = 0) -> DataFrame:
    """Split files that interleave record types into long rows using each file's own ``# Data type(XX)`` headers.

    A header line ``# Data type(XX);col1;col2;...`` names the columns of
    tag ``XX`` in that file; data lines start with their tag.  Returns
    ``(file, tag, values)`` where ``values`` maps header names to the line's
    fields, so each tag can be selected into its own table with
    ``records_of``.
    """
    lines = spark.read.text(path).withColumn("file", F.input_file_name())
    header_re = r"^#\s*Data type\(([A-Za-z]+)\)"
    headers = lines.where(F.col("value").rlike(header_re)).select(
        "file",
        F.regexp_extract("value", header_re, 1).alias("tag"),
        F.slice(F.split("value", sep), F.lit(2), F.size(F.split("value", sep))).alias("names"),
    )
    data = lines.where(~F.col("value").startswith("#") & (F.trim("value") != "")).select(
        "file", F.split("value", sep).alias("fields")
    )
    data = data.withColumn("tag", F.element_at("fields", tag_col + 1)).withColumn("fields", F.slice("fields", F.lit(tag_col + 2), F.size("fields")))
    j = data.join(headers, ["file", "tag"])
    n = F.least(F.size("names"), F.size("fields"))
    values = F.map_from_arrays(F.slice("names", 1, n), F.slice("fields", 1, n))
    return j.select("file", "tag", values.alias("values"))


def records_of(records: DataFrame, tag: str, columns: Sequence[str]) -> DataFrame:
    """One tag's records as a table; columns absent from a file's header are NULL."""
    rows = records.where(F.col("tag") == tag)
    return rows.select("file", *[F.col("values").getItem(c).alias(normalise_name(c)) for c in columns])


def read_xml_records(spark: SparkSession, path: str, row_tag: str, encoding: str = "UTF-8", schema: str | None = None) -> DataFrame:
    """Flat XML records to rows, with the table name taken from the file-name prefix (letters before ``_`` or a digit).

    Files are decoded as whole files (UTF-16 registry exports included),
    records are cut out with a pattern and parsed with ``from_xml``.  Without
    ``schema`` every tag, and every attribute of the record with a leading
    ``_``, is a column: a number if all records have numbers there, else text.
    """
    blobs = spark.read.format("binaryFile").load(path).select("path", F.decode("content", encoding).alias("text"))
    pattern = rf"(<{row_tag}[\s>][\s\S]*?</{row_tag}>)"
    recs = blobs.select(
        F.regexp_extract(F.element_at(F.split("path", "/"), -1), r"^([A-Za-z]+)", 1).alias("table"),
        F.explode(F.regexp_extract_all("text", F.lit(pattern), 1)).alias("xml"),
    )
    if schema is not None:
        return recs.select("table", F.from_xml("xml", schema).alias("record")).select("table", "record.*")
    attributes = F.regexp_extract_all(F.regexp_extract("xml", r"^<[^>]*>", 0), F.lit(r"([\w:.-]+)\s*=\s*[\"']"), 1)
    tags = F.array_except(F.regexp_extract_all("xml", F.lit(r"<(\w[^\s/>]*)"), 1), F.array(F.lit(row_tag)))
    names = [row.name for row in recs.select(F.explode(F.concat(F.transform(attributes, lambda n: F.concat(F.lit("_"), n)), tags)).alias("name")).distinct().orderBy("name").collect()]
    if not names:
        return recs.select("table")
    rows = recs.select("table", F.from_xml("xml", StructType([StructField(name, StringType()) for name in names])).alias("record")).select("table", "record.*")

    def fits(name: str, kind: str):
        """Whether all values are numbers of a kind, and none is written with a leading zero, as codes are."""
        value = F.trim(F.col(f"`{name}`"))
        number = value.try_cast(kind).isNotNull() & ~value.rlike(r"^[+-]?0\d|[a-zA-Z]$")
        return F.bool_and(F.when(value.isNotNull(), number)).alias(f"{name} {kind}")

    found = rows.agg(*(fits(name, kind) for name in names for kind in ("bigint", "double"))).first()
    typed = []
    for i, name in enumerate(names):
        whole, number = found[2 * i], found[2 * i + 1]
        if number is not None:  # null: the tag only occurs inside others, or is always empty
            column = F.col(f"`{name}`")
            typed.append(F.trim(column).cast("bigint" if whole else "double").alias(name) if number else column)
    return rows.select("table", *typed)


def _as_text(rows: DataFrame, names: set[str]) -> DataFrame:
    """The rows with some columns as text; nested ones become JSON."""
    columns = []
    for field in rows.schema.fields:
        column = F.col(f"`{field.name}`")
        nested = isinstance(field.dataType, (StructType, ArrayType))
        columns.append((F.to_json(column) if nested else column.cast("string")).alias(field.name) if field.name in names else column)
    return rows.select(*columns)


def read_json_records(
    spark: SparkSession, path: str, envelope: str | None = None, schema: str | StructType | None = None, multiline: bool = True
) -> DataFrame:
    """Unwrap ``data``/``items``/``value`` (or a named root) envelopes into rows; empty strings become NULL; names lower-case.

    ``multiline`` reads one JSON document per file; without it every line is a document.
    A field that has different types under two envelopes becomes text.
    """
    reader = spark.read.option("multiLine", multiline)
    raw = reader.json(path) if schema is None else reader.schema(schema).json(path)
    roots = [envelope] if envelope else [c for c in ("data", "items", "value") if c in raw.columns]
    if roots:
        parts = [raw.select(F.explode(F.col(root)).alias("r")).select("r.*") for root in roots]
        kinds: dict[str, set[str]] = {}
        for field in (field for part in parts for field in part.schema.fields):
            kinds.setdefault(field.name, set()).add(field.dataType.simpleString())
        mixed = {name for name, found in kinds.items() if len(found) > 1 and not found <= {"bigint", "double"}}
        rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [_as_text(part, mixed) for part in parts])
    else:
        rows = raw
    out = []
    for field in rows.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = F.when(F.trim(c) == "", F.lit(None).cast("string")).otherwise(c)
        out.append(c.alias(field.name.lower()))
    return rows.select(*out)
