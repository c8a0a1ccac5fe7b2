"""Readers and writers: explicit schemas, CSV exports, typed tables and positional appends."""

import csv
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.plans import fleet
from opsframe.sources import csv_parts, tables
from opsframe.sources.schemas import MAINTENANCE_EXPORT_HEADERS, MAINTENANCE_RAW

EXPORT_HEADER = ["EQUIPO", "UBICACION TECNICA", "NUMERO OTM", "GLOSA", "FECHA", "CLASE DE OTM",
                 "RESPONSABLE", "OPERACION", "TIEMPO DE REPARACION", "HORAS HOMBRE",
                 "DENOMINACION DEL SISTEMA"]


def _write_export(path, first_header, rows):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow([first_header, *EXPORT_HEADER[1:]])
        w.writerows(rows)


def test_csv_export_round_trip_with_and_without_bom(spark, data_root, scratch):
    raw = fleet.read_raw(spark, os.path.join(data_root, "sf0.001"))
    rows = [tuple("" if v is None else v for v in r) for r in raw.limit(50).collect()]
    # Made-up headers for the test: plain, with a byte-order mark, and with the
    # mark mis-decoded as Latin-1 text, as spreadsheet exports produce.
    for i, header in enumerate(["EQUIPO", "\ufeffEQUIPO", "\u00ef\u00bb\u00bfEQUIPO"]):
        path = os.path.join(scratch, f"export{i}.csv")
        _write_export(path, header, rows)
        got = tables.ingest_csv(spark, path, MAINTENANCE_RAW, MAINTENANCE_EXPORT_HEADERS)
        assert got.schema == MAINTENANCE_RAW
        assert got.count() == 50
        assert got.where(F.col("equipo").isNull()).count() == 0


def test_working_copy_is_typed_and_collated(spark, data_root, scratch):
    raw = fleet.read_raw(spark, os.path.join(data_root, "odd"))
    copy = fleet.working_copy(raw, os.path.join(scratch, "copy"))
    assert copy.count() == raw.count()
    assert dict(copy.dtypes)["fecha"] == "date"
    assert [f.name for f in copy.schema.fields] == [f.name for f in MAINTENANCE_RAW.fields]
    stored = spark.read.parquet(os.path.join(scratch, "copy"))
    assert stored.count() == raw.count()


def test_clean_log_written_to_fresh_location(spark, data_root, scratch):
    raw = fleet.read_raw(spark, os.path.join(data_root, "sf0.001"))
    stored = fleet.write_clean_log(raw, os.path.join(scratch, "clean"))
    assert stored.count() == fleet.clean_log(raw).count()


def test_scan_uses_explicit_schema(spark, data_root):
    raw = fleet.read_raw(spark, os.path.join(data_root, "sf0.001"))
    assert raw.schema == MAINTENANCE_RAW


def test_csv_export_with_quotes_line_breaks_and_bad_numbers(spark, scratch):
    # Field values made up for the test.
    path = os.path.join(scratch, "odd.csv")
    _write_export(path, "EQUIPO", [
        ["HT1", "LOC", "n/a", 'perno 3/4"', "05/03/2023", "CORRECTIVA", "VILCA", "10", "5", "x", "CHASIS"],
        ["HT2", "LOC", "7", "first line\nsecond, line", "05/03/2023", "", "VILCA", "20", "5", "10", "CHASIS"]])
    got = tables.ingest_csv(spark, path, MAINTENANCE_RAW, MAINTENANCE_EXPORT_HEADERS).orderBy("equipo").collect()
    assert [(r.numero_otm, r.glosa, r.operacion, r.horas_hombre) for r in got] == [
        (None, 'perno 3/4"', 10, None), (7, "first line\nsecond, line", 20, 10)]


@pytest.fixture
def small_parts(spark, monkeypatch):
    """Cut files every 400 bytes, and the text of a task every 50."""
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    before = [spark.conf.get(name) for name in names]
    for name, value in zip(names, ["400", "1"]):
        spark.conf.set(name, value)
    monkeypatch.setattr(csv_parts, "PART_BYTES", 50)
    yield
    for name, value in zip(names, before):
        spark.conf.set(name, value)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_large_csv_with_line_breaks_is_parsed_by_many_tasks(spark, scratch, small_parts, line_end):
    # Field values made up for the test; the long ones run over several parts.
    notes = ["plain", 'perno 3/4",\nfin', "", "a\n\n\"b\"\n,c", "\n\"\",\n" * 90, " spaces ", "x\\", "\"", "no quote " * 30]
    rows = [(str(i), notes[i * i % 9], notes[i % 9]) for i in range(36)]
    for part in (rows[:27], rows[27:]):
        with open(os.path.join(scratch, f"{part[0][0]}.csv"), "w", newline="", encoding="utf-8") as f:
            writer = csv.writer(f, lineterminator=line_end)
            writer.writerows([("id", "note", "more notes"), *part])
    schema = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("note", T.StringType()),
                           T.StructField("more", T.StringType())])
    got = tables.ingest_csv(spark, scratch, schema, {"more notes": "more"}, whole_file_bytes=100)
    expected = [(int(i), note or None, more or None) for i, note, more in rows]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected
    tasks = got.select(F.spark_partition_id()).distinct().count()
    assert tasks == 2 if line_end == "\r" else tasks > 10


def test_large_csv_with_quotes_in_plain_fields_and_an_open_quote_at_the_end(spark, scratch, small_parts):
    # Deliberately malformed text, made up for the test.
    path = os.path.join(scratch, "odd.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("a,b\n" + '3/4" bolt,"x"y\n\n"p\nq" ,5"\n' * 40 + 'last,"never closed,\nend')
    schema = T.StructType([T.StructField(name, T.StringType()) for name in "ab"])
    whole = tables.ingest_csv(spark, path, schema)
    parts = tables.ingest_csv(spark, path, schema, whole_file_bytes=100)
    assert whole.count() == 81
    assert sorted(parts.collect()) == sorted(whole.collect())
