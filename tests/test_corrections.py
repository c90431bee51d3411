"""Corrected files and rejected lines: tables follow the latest delivery, rejects keep their text. All lines are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from ledgerworks.plans.landing import landing_batch_load
from ledgerworks.schemas import BASE_TABLES, CARD
from ledgerworks.sources import landing, landing_files, text_files
from ledgerworks.sources.loader import QUARANTINE
from ledgerworks.sources.tables import read_table
from ledgerworks.streaming import corrections, ingest
from tests.conftest import data_dir

LINES = "file_path string, arrived_at timestamp_ntz, line_no long, line string"


def _delivery(path, day, *lines):
    return [(path, dt.datetime(2022, 1, day), n, line) for n, line in enumerate(("header", *lines), 1)]


def _load(spark, rows):
    """Tables that the streams keep after these deliveries, and the lines."""
    root = tempfile.mkdtemp()
    spark.createDataFrame(rows, LINES).coalesce(1).write.parquet(f"{root}/in")
    ingest.ingest_streams(spark, spark.readStream.schema(LINES).parquet(f"{root}/in"), f"{root}/out", f"{root}/state")
    return root, spark.read.schema(LINES).parquet(f"{root}/in")


def _stored(spark, out):
    tables = {n: Counter(map(tuple, read_table(spark, out, n).collect())) for n in BASE_TABLES}
    bad = spark.read.parquet(f"{out}/{QUARANTINE}").select("table_name", "file_path", "line_no", "line", "error_fields")
    return tables, Counter(map(tuple, bad.collect()))


def test_latest_delivery_replaces_the_first(spark):
    rows = [
        *_delivery("landing/card/a.csv", 1, "1,1,Gold,2020-01-01", "2,2,Gold,2020-01-01", "x,2,Gold,2020-01-01"),
        *_delivery("landing/card/a.csv", 2, "9,9,Gold,2020-01-01"),
        *_delivery("landing/card/a.csv", 3, "1,1,Silver,2020-01-01", "short"),
        *_delivery("landing/card/b.csv", 1, "1,1,Gold,2020-01-01"),  # equal to a removed row, and stays
        *_delivery("landing/disp/only.csv", 1, "1,1,1,Owner"),
        *_delivery("landing/disp/only.csv", 2),  # corrected to an empty file
    ]
    root, lines = _load(spark, rows)
    report = corrections.apply_corrections(spark, lines, f"{root}/out", f"{root}/state")
    expected = {("landing/card/a.csv", "bank_card", 2, 1, 1), ("landing/disp/only.csv", "bank_disposition", 1, 0, 0)}
    assert {tuple(r) for r in report.collect()} == expected
    tables, bad = _stored(spark, f"{root}/out")
    day = dt.date(2020, 1, 1)
    assert tables["bank_card"] == Counter([(1, 1, "Silver", day), (1, 1, "Gold", day)])
    assert not tables["bank_disposition"]
    assert bad == Counter([("bank_card", "landing/card/a.csv", 3, "short", "field_count")])
    again = corrections.apply_corrections(spark, lines, f"{root}/out", f"{root}/state")
    assert {tuple(r) for r in again.collect()} == expected
    assert _stored(spark, f"{root}/out") == (tables, bad)


def test_a_run_that_died_is_finished(spark, monkeypatch):
    rows = [*_delivery("landing/card/a.csv", 1, "1,1,Gold,2020-01-01"), *_delivery("landing/card/a.csv", 2, "bad")]
    root, lines = _load(spark, rows)

    def die(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(corrections, "bad_lines", die)  # after the base table, before the quarantine
        try:
            corrections.apply_corrections(spark, lines, f"{root}/out", f"{root}/state")
        except RuntimeError:
            pass
    corrections.apply_corrections(spark, lines, f"{root}/out", f"{root}/state")
    tables, bad = _stored(spark, f"{root}/out")
    assert not tables["bank_card"] and sum(bad.values()) == 1


def test_corrected_tables_equal_a_fresh_load(spark):
    root, fresh = tempfile.mkdtemp(), tempfile.mkdtemp()
    tables_dir = data_dir("sf0.001")
    lines = read_table(spark, tables_dir, "landing_lines")
    lines.write.parquet(f"{root}/in")
    stream = spark.readStream.schema(lines.schema).parquet(f"{root}/in")
    ingest.ingest_streams(spark, stream, f"{root}/out", f"{root}/state")
    corrections.apply_corrections(spark, lines, f"{root}/out", f"{root}/state")
    landing_batch_load(spark, tables_dir, fresh)
    assert _stored(spark, f"{root}/out") == _stored(spark, fresh)


def test_over_long_lines_are_rejected(spark):
    long, quoted = "," * 25000, '1,"' + "," * 25000 + '",Gold,2020-01-01'
    lines = spark.createDataFrame(_delivery("landing/card/a.csv", 1, long, quoted, "a" + long, 'a"b' + long + '"'), LINES)
    got = landing.conform_lines(lines, CARD).orderBy("line_no").collect()
    assert [r.error_fields for r in got] == ["field_count", "disp_id", "field_count", "field_count"]
    fields = landing.landing_text(lines, CARD).orderBy("line_no").collect()
    assert [r.card_id for r in fields][:3] == [None, "1", "a"]


def test_line_numbers_of_files_read_in_blocks(spark):
    root = tempfile.mkdtemp()
    os.makedirs(f"{root}/landing/card")
    given = {}
    for name, n in (("a.csv", 400), ("b.csv", 3), ("c d.csv", 90)):
        given[name] = ["header"] + [f' {i},"x, y",{"" if i % 7 else "Gold"}' if i % 5 else "" for i in range(n)]
        with open(f"{root}/landing/card/{name}", "w", encoding="utf-8") as f:
            f.write("\n".join(given[name]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        read = text_files.read_lines(spark, f"{root}/landing/card")
        assert text_files.raw_lines(spark.read, f"{root}/landing/card").select("file_path", "block_start").distinct().count() > 9
        got = {(os.path.basename(r.file_path).replace("%20", " "), r.line_no): r.line for r in read.collect()}
        rejects = landing_files.landing_file_rejects(spark, root).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert got == {(name, n): line for name, lines in given.items() for n, line in enumerate(lines, 1)}
    assert len(rejects) == sum(len(lines) - 1 for lines in given.values())
    assert {r.error_fields for r in rejects} == {"field_count"}
    assert landing_files.landing_file_rejects(spark, f"{root}/nothing").count() == 0
