"""Deliveries that come in pieces, late, clean or again: no row is lost or doubled. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerworks.plans import landing as landing_jobs
from ledgerworks.schemas import CARD
from ledgerworks.sources import loader
from ledgerworks.sources.tables import read_table_stream
from ledgerworks.streaming import ingest
from tests.test_streams import LINES_SCHEMA, _card_file, _counts, _land, _lines_stream

T1, T2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 4, 1, 5)


def test_rest_of_a_file_in_a_later_batch_is_loaded(spark):
    root = tempfile.mkdtemp(prefix="split-file-")
    lines, out, state = f"{root}/lines", f"{root}/tables", f"{root}/state"
    whole = _card_file("landing/card/a.csv", T1, [1, 2, 3, 4])
    _land(spark, lines, "first", whole[:3])
    ingest.ingest_streams(spark, _lines_stream(spark, lines), out, state)
    _land(spark, lines, "second", whole[3:])
    ingest.ingest_streams(spark, _lines_stream(spark, lines), out, state)
    assert _counts(spark, out)["bank_card"] == (4, 0)


def test_a_file_with_an_old_timestamp_is_streamed(spark):
    root = tempfile.mkdtemp(prefix="old-file-")
    table, seen = f"{root}/t.parquet", f"{root}/seen"

    def catch_up():
        stream = read_table_stream(spark, root, "t", "n LONG").writeStream.option("checkpointLocation", f"{root}/c")
        stream.trigger(availableNow=True).start(seen).awaitTermination()

    spark.range(1).select(F.col("id").alias("n")).coalesce(1).write.parquet(table)
    catch_up()
    before = set(os.listdir(table))
    spark.range(1).select(F.col("id").alias("n")).coalesce(1).write.mode("append").parquet(table)
    for name in set(os.listdir(table)) - before:
        os.utime(os.path.join(table, name), (10**9, 10**9))
    catch_up()
    assert spark.read.parquet(seen).count() == 2


def test_a_delivery_without_bad_lines_loads(spark):
    lines = spark.createDataFrame(_card_file("landing/card/a.csv", T1, [1, 2]), LINES_SCHEMA)
    loaded = loader.batch_load(spark, lines, tempfile.mkdtemp(prefix="clean-load-")).collect()
    assert len(loaded) == 8
    assert {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in loaded}["bank_card"] == (2, 0)


def test_a_backfill_that_died_is_replaced(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="died-")
    lines = spark.createDataFrame(_card_file("landing/card/a.csv", T1, [1]), LINES_SCHEMA)
    real = ingest.write_batch

    def dies_before_registering(df, path, key, *more):
        if "loaded_paths" in path and "bank_card" in path:
            raise RuntimeError("made-up failure")
        real(df, path, key, *more)

    monkeypatch.setattr(ingest, "write_batch", dies_before_registering)
    with pytest.raises(RuntimeError, match="made-up"):
        ingest.backfill(spark, lines, f"{root}/out", f"{root}/state")
    monkeypatch.setattr(ingest, "write_batch", real)
    for _ in range(2):
        ingest.backfill(spark, lines, f"{root}/out", f"{root}/state")
        assert _counts(spark, f"{root}/out")["bank_card"] == (1, 0)


def test_the_cutoff_does_not_depend_on_the_time_zone(spark):
    root = tempfile.mkdtemp(prefix="zone-")
    _land(spark, f"{root}/lines", "a", _card_file("landing/card/a.csv", T2, [1]))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        until = dt.datetime(2022, 4, 1)
        ingest.ingest_streams(spark, _lines_stream(spark, f"{root}/lines"), f"{root}/out", f"{root}/state", until=until)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert _counts(spark, f"{root}/out")["bank_card"] == (0, 0)


def test_rows_that_cannot_be_read_back_are_named(spark, monkeypatch):
    rows = spark.createDataFrame([(1, 1, "a type too long", dt.date(2020, 1, 1))], CARD.struct)
    monkeypatch.setattr(landing_jobs.raw_exports, "prepare_card", lambda lines: rows)
    monkeypatch.setattr(landing_jobs, "_lines", lambda *_: None)
    with pytest.raises(ValueError, match="a type too long|type"):
        landing_jobs.landing_csv_round_trip(spark, "unused")
