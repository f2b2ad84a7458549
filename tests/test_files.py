"""Round trips of the raw-file readers and reshapers on small files written by the tests.

All file contents below are made up for the tests.
"""

import io
import json
import zipfile
from datetime import datetime

import pytest

from gridlens.operators import reshape
from gridlens.sources import files


def test_locale_csv_with_preamble_decimal_commas_and_blank_rows(spark, tmp_path):
    text = "Export of grid frequency\nCreated 2026-01-02\nDatum;Zeit;Wert\n01.01.2026;00:15;1.234,5\n;;\n01.01.2026;00:30;-3,20\n"
    (tmp_path / "f.csv").write_bytes(text.encode("cp1252"))
    df = files.read_locale_csv(
        spark, str(tmp_path / "f.csv"), schema="Datum string, Zeit string, Wert string", skip_lines=2,
        numeric=["Wert"], date_col="Datum", time_col="Zeit", encoding="cp1252",
    )
    rows = sorted(df.collect(), key=lambda r: r.ts)
    assert [r.Wert for r in rows] == [1234.5, -3.2]
    assert rows[0].ts == datetime(2026, 1, 1, 0, 15)


def test_preambles_are_dropped_from_files_of_several_parts(spark, tmp_path):
    for name in range(6):
        (tmp_path / f"{name}.csv").write_text("about\n\nhour;value\n" + "".join(f"{n};{name},5\n" for n in range(name * 100)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    try:
        df = files.read_locale_csv(spark, str(tmp_path), schema="hour string, value string", skip_lines=2, numeric=["value"])
        assert df.rdd.getNumPartitions() > 6 and "Window" not in df._jdf.queryExecution().toString()
        rows = sorted((int(r.hour), r.value) for r in df.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert rows == sorted((n, name + 0.5) for name in range(6) for n in range(name * 100))


def test_zip_archives_keep_matching_members_tagged(spark, tmp_path):
    for name in ("a.zip", "b.zip"):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("prices.csv", "hour,price\n1,10.5\n2,11.0\n")
            zf.writestr("notes.txt", "ignore me\n")
        (tmp_path / name).write_bytes(buf.getvalue())
    df = files.read_archives(spark, str(tmp_path), "*.csv", "hour int, price double")
    rows = df.collect()
    assert len(rows) == 4
    assert {r.member for r in rows} == {"prices.csv"}
    assert sorted(r.price for r in rows) == [10.5, 10.5, 11.0, 11.0]


def test_zip_members_are_read_in_blocks_whatever_their_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "LINES_PER_BATCH", 7)
    with zipfile.ZipFile(tmp_path / "large.zip", "w") as zf:
        for member in range(5):
            zf.writestr(f"in/part{member}.csv", "hour;name\r\n" + "".join(f"{n};Köln\r\n" for n in range(member * 10)))
        zf.writestr("empty.csv", "")
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as zf:
        zf.writestr("notes.txt", "no table")
    df = files.read_archives(spark, str(tmp_path), "*.csv", "hour int, name string", sep=";")
    found = sorted((r.member, r.hour, r.name) for r in df.collect())
    assert found == sorted((f"in/part{m}.csv", n, "Köln") for m in range(5) for n in range(m * 10))
    assert files.read_archives(spark, str(tmp_path), "*.xml", "hour int").count() == 0


def test_multi_record_files_use_their_own_headers(spark, tmp_path):
    (tmp_path / "one.txt").write_text("# Data type(ST);Date;Price\nST;2026-01-01;10\n# Data type(PR);Date;Volume\nPR;2026-01-01;5\n")
    (tmp_path / "two.txt").write_text("# Data type(ST);Price;Date;Extra\nST;12;2026-01-02;x\n")
    recs = files.read_multi_record(spark, str(tmp_path))
    st = sorted(files.records_of(recs, "ST", ["Date", "Price", "Extra"]).collect(), key=lambda r: r.date)
    assert [(r.date, r.price, r.extra) for r in st] == [("2026-01-01", "10", None), ("2026-01-02", "12", "x")]
    assert files.records_of(recs, "PR", ["Volume"]).first().volume == "5"


def test_xml_records_in_utf16(spark, tmp_path):
    xml = '<?xml version="1.0" encoding="UTF-16"?><Root><Unit><Id>A1</Id><Power>12.5</Power></Unit><Unit><Id>B2</Id><Power>7</Power></Unit></Root>'
    (tmp_path / "Units_1.xml").write_bytes(xml.encode("utf-16"))
    df = files.read_xml_records(spark, str(tmp_path / "Units_1.xml"), "Unit", encoding="UTF-16")
    rows = sorted(df.collect(), key=lambda r: r.Id)
    assert [r.table for r in rows] == ["Units", "Units"]
    assert [(r.Id, float(r.Power)) for r in rows] == [("A1", 12.5), ("B2", 7.0)]


def test_xml_values_keep_whatever_types_other_records_have(spark, tmp_path):
    units = "".join(f'<Unit id="{i}"><Power>{p}</Power><Rate>{i}</Rate><Code>0{i}</Code><Share>{i}.5</Share></Unit>' for i, p in enumerate(["1", "7.5", "n/a"]))
    (tmp_path / "Units_1.xml").write_text(f"<Root>{units}<Unit id='9'><Other/></Unit></Root>")
    rows = {r._id: r for r in files.read_xml_records(spark, str(tmp_path), "Unit").collect()}
    assert [(rows[i].Power, rows[i].Rate, rows[i].Code, rows[i].Share) for i in range(3)] == [("1", 0, "00", 0.5), ("7.5", 1, "01", 1.5), ("n/a", 2, "02", 2.5)]
    assert rows[9].Power is None and len(rows) == 4


def test_json_fields_of_two_types_become_text(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps({"data": [{"Value": 1.5, "Level": 1, "At": {"x": 1}}]}))
    (tmp_path / "b.json").write_text(json.dumps({"items": [{"Value": "high", "Level": 2.5, "At": "home"}]}))
    rows = sorted((r.value, r.level, r.at) for r in files.read_json_records(spark, str(tmp_path)).collect())
    assert rows == [("1.5", 1.0, '{"x":1}'), ("high", 2.5, "home")]


def test_json_envelopes_unwrap_and_blank_strings_become_null(spark, tmp_path):
    (tmp_path / "p.json").write_text(json.dumps({"data": [{"Point": "X", "Value": 1.5, "Note": ""}, {"Point": "Y", "Value": 2.0, "Note": "ok"}]}))
    rows = sorted(files.read_json_records(spark, str(tmp_path / "p.json")).collect(), key=lambda r: r.point)
    assert rows[0].note is None and rows[1].note == "ok" and rows[0].value == 1.5


def test_conform_renames_types_and_adds_absent_columns(spark):
    df = spark.createDataFrame([("1,5", "x")], "`Preis [€/MWh]` string, `Größe` string")
    out = reshape.conform(df, {"preis____mwh_": "string", "groesse": "string", "missing": "double"})
    row = out.first()
    assert row.asDict() == {"preis____mwh_": "1,5", "groesse": "x", "missing": None}


def test_series_payload_and_pairs(spark):
    df = spark.createDataFrame([("s1", [1767225600000, 1767229200000], [1.0, None], [5.0, 6.0])], "site string, t array<bigint>, temp array<double>, wind array<double>")
    out = reshape.explode_series_payload(df, ["site"], "t", {"temp": "C", "wind": "m/s"}).collect()
    assert len(out) == 4 and {r.unit for r in out} == {"C", "m/s"}
    pairs = spark.createDataFrame([("s1", [[1767225600000.0, 3.0]])], "site string, p array<array<double>>")
    row = reshape.explode_pairs(pairs, ["site"], "p", "load", "MW").first()
    assert row.time == datetime(2026, 1, 1) and row.value == 3.0


def test_melt_periods_drops_nulls(spark):
    df = spark.createDataFrame([("DE", 1.0, None, 3.0)], "geo string, `2021` double, `2022` double, `2023` double")
    assert sorted((r.year, r.value) for r in reshape.melt_periods(df, ["geo"]).collect()) == [(2021, 1.0), (2023, 3.0)]


def test_splice_fresh_wins_from_cutoff_unless_ready(spark):
    hours = [datetime(2026, 1, 1, h) for h in range(6)]
    archive = spark.createDataFrame([("DE", t, 10.0 + i) for i, t in enumerate(hours)], "area string, ts timestamp, price double")
    fresh = spark.createDataFrame([("DE", t, 20.0 + i) for i, t in enumerate(hours)], "area string, ts timestamp, price double")
    out = {r.ts.hour: r.price for r in reshape.splice(archive, fresh, ["area"], "ts", "price", hours[3], ready=False).collect()}
    assert out[1] == 11.0 and out[4] == 24.0
    ready = {r.ts.hour: r.price for r in reshape.splice(archive, fresh, ["area"], "ts", "price", hours[3], ready=True).collect()}
    assert ready[1] == 21.0


@pytest.mark.parametrize("name, expected", [("Preis [€/MWh]", "preis____mwh_"), ("Größe", "groesse"), ("DateTime(UTC)", "datetime_utc_")])
def test_normalise_name(name, expected):
    assert reshape.normalise_name(name) == expected
