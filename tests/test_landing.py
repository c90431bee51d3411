"""Landing text: parsing and conforming against a plain-Python version, file
round trips, raw export conversion and the batch loader."""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerworks.plans import landing as landing_jobs
from ledgerworks.schemas import BASE_TABLES, CARD, DISTRICT, LOAN, TRANSACTIONS
from ledgerworks.sources import landing, loader, raw_exports
from tests.conftest import data_dir

NULLS = {"NULL", "null", ""}


def _lines(scale):
    return pq.read_table(os.path.join(data_dir(scale), "landing_lines.parquet")).to_pylist()


def _latest(rows, prefix):
    latest = {}
    for r in rows:
        if r["file_path"].startswith(prefix):
            latest[r["file_path"]] = max(latest.get(r["file_path"], r["arrived_at"]), r["arrived_at"])
    return [r for r in rows if r["file_path"] in latest and r["arrived_at"] == latest[r["file_path"]]]


def _split(line, sep=","):
    fields = next(csv.reader([line], delimiter=sep, quotechar='"', doublequote=True))
    return fields if fields else [""]


def _count_fields(line, sep=","):
    return len(re.sub(r'"([^"]|"")*"', "", line).split(sep))


def _whole(text):
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    value = decimal.Decimal(text).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP)
    return int(value) if -(2**63) <= value < 2**63 else None


def _typed(text, column):
    if text is None:
        return None
    if column.dtype == "bigint":
        return _whole(text)
    if column.dtype == "double":
        return float(text) if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)", text) else None
    if column.dtype == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return dt.date.fromisoformat(text)
        except ValueError:
            return None
    return text if column.max_length is None or len(text) <= column.max_length else None


def brute_force_conform(rows, table):
    out = []
    for r in rows:
        if r["line_no"] < 2:
            continue
        n = len(table.columns)
        if _count_fields(r["line"]) != n:
            out.append((r["file_path"], r["line_no"], *([None] * n), "field_count"))
            continue
        fields = [None if f in NULLS else f for f in _split(r["line"])]
        typed, failed = [], []
        for c, text in zip(table.columns, fields):
            v = _typed(text, c)
            typed.append(v)
            if text is not None and v is None:
                failed.append(c.name)
        out.append((r["file_path"], r["line_no"], *typed, ",".join(failed) or None))
    return sorted(out, key=lambda t: (t[0], t[1]))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_conform_transaction_lines_matches_plain_python(spark, scale):
    want = brute_force_conform(_latest(_lines(scale), "landing/trnx/"), TRANSACTIONS)
    got = sorted((tuple(r) for r in landing_jobs.conform_transaction_lines(spark, data_dir(scale)).collect()),
                 key=lambda t: (t[0], t[1]))
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_read_landing_text_matches_plain_python(spark, scale):
    want = []
    for r in _latest(_lines(scale), "landing/trnx/"):
        if r["line_no"] < 2:
            continue
        fields = [None if f in NULLS else f for f in _split(r["line"])][:10]
        fields += [None] * (10 - len(fields))
        want.append((r["file_path"], r["line_no"], *fields))
    got = [tuple(r) for r in landing_jobs.read_landing_csv_text(spark, data_dir(scale)).collect()]
    assert sorted(got, key=lambda t: (t[0], t[1])) == sorted(want, key=lambda t: (t[0], t[1]))


def _made_up_lines(spark, rows):
    # Made-up landed lines for the test: path, arrival, line number, text.
    return spark.createDataFrame(
        rows, "file_path STRING, arrived_at TIMESTAMP_NTZ, line_no BIGINT, line STRING"
    )


T0 = dt.datetime(2022, 1, 1)


def test_conform_boundaries(spark):
    header = "h1,h2,h3,h4"
    rows = [
        ("landing/card/a.csv", T0, 1, header),
        ("landing/card/a.csv", T0, 2, "100.00,10.5,Gold,2021-02-28"),
        ("landing/card/a.csv", T0, 3, "abc,1,Gold,2021-02-30"),
        ("landing/card/a.csv", T0, 4, "1,2,Platinum+++,2021-01-01"),
        ("landing/card/a.csv", T0, 5, "NULL,null,,Null"),
        ("landing/card/a.csv", T0, 6, "1,2,Gold"),
        ("landing/card/a.csv", T0, 7, '" 5",-2.5,"Go""ld",2021-01-01'),
        ("landing/card/a.csv", T0, 8, "1,2,Gold,2021-01-01,extra"),
    ]
    got = {r.line_no: r for r in landing.conform_lines(_made_up_lines(spark, rows), CARD).collect()}
    assert (got[2].card_id, got[2].disp_id, got[2].error_fields) == (100, 11, None)
    assert got[3].error_fields == "card_id,issued"
    assert got[4].error_fields == "type"
    assert (got[5].card_id, got[5].type, got[5].error_fields) == (None, None, "issued")
    assert got[6].error_fields == "field_count" and got[6].card_id is None
    assert (got[7].disp_id, got[7].type, got[7].error_fields) == (-3, 'Go"ld', "card_id")
    assert got[8].error_fields == "field_count"


def test_prepare_card_recodes_and_redates(spark):
    rows = [
        ("raw/card/c.csv", T0, 1, '"card_id";"disp_id";"type";"issued"'),
        ("raw/card/c.csv", T0, 2, '1;10;"gold";960229 00:00:00'),
        ("raw/card/c.csv", T0, 3, '2;11;"classic";950314 00:00:00'),
        ("raw/card/c.csv", T0, 4, '3;12;"junior";971231 00:00:00'),
        ("raw/card/c.csv", T0, 5, '4;13;"Gold";960301 00:00:00'),
    ]
    got = {r.card_id: (r.type, r.issued) for r in raw_exports.prepare_card(_made_up_lines(spark, rows)).collect()}
    assert got == {
        1: ("Diamond", dt.date(2020, 2, 29)),
        2: ("Gold", dt.date(2019, 3, 14)),
        3: ("Silver", dt.date(2021, 12, 31)),
        4: ("Gold", dt.date(2020, 3, 1)),
    }


def test_prepare_loan_and_district(spark):
    rows = [
        ("raw/loan/l.csv", T0, 1, "header"),
        ("raw/loan/l.csv", T0, 2, '5;7;930921;31536;24;1314.00;"C"'),
        ("raw/district/d.csv", T0, 1, ",".join(f"A{i}" for i in range(1, 17))),
        ("raw/district/d.csv", T0, 2, "1,Town,North,5000,1,2,3,0,1,40.5,9000,,2.5,100,,70"),
    ]
    lines = _made_up_lines(spark, rows)
    loan = raw_exports.prepare_loan(lines).collect()[0]
    assert tuple(loan) == (5, 7, dt.date(1993, 9, 21), 31536, 24, 1314, "C")
    district = raw_exports.prepare_district(lines).collect()[0]
    assert tuple(district) == (1, "Town", "North", 5000, 1, 2, 3, 0, 1, 40.5, 9000, 100, None, 70)


def test_landing_csv_round_trip_is_lossless(spark):
    scale = data_dir("sf0.01")
    prepared = sorted(tuple(r) for r in landing_jobs.prepare_card(spark, scale).collect())
    back = sorted(tuple(r) for r in landing_jobs.landing_csv_round_trip(spark, scale).collect())
    assert back == prepared and len(back) > 0


def test_round_trip_of_awkward_values(spark):
    rows = [(1, 2, 'Go,"ld', dt.date(2020, 2, 29)), (2, None, None, None), (3, 4, " x ", dt.date(2019, 1, 1))]
    df = spark.createDataFrame(rows, CARD.struct)
    path = os.path.join(tempfile.mkdtemp(prefix="round-trip-"), "card")
    landing.write_landing_csv(df, path)
    back = landing.read_csv_files(spark, path, CARD)
    assert back.where(F.col("error_fields").isNotNull()).count() == 0
    assert sorted(tuple(r) for r in back.select(*CARD.column_names).collect()) == sorted(rows, key=lambda r: r[0])


def test_raw_export_conversion_reads_back_as_prepared(spark):
    scale = data_dir("sf0.01")
    target = tempfile.mkdtemp(prefix="converted-")
    counts = {r.table_name: r.rows_written for r in landing_jobs.raw_export_conversion(spark, scale, target).collect()}
    for name, job, spec in [
        ("bank_card", landing_jobs.prepare_card, CARD),
        ("bank_loan", landing_jobs.prepare_loan, LOAN),
        ("bank_district", landing_jobs.prepare_district, DISTRICT),
    ]:
        prepared = sorted(map(tuple, job(spark, scale).collect()), key=str)
        back = landing.read_csv_files(spark, f"{target}/{spec.landing_prefix.rstrip('/')}", spec)
        assert back.where(F.col("error_fields").isNotNull()).count() == 0
        assert sorted(map(tuple, back.select(*spec.column_names).collect()), key=str) == prepared
        assert counts[name] == len(prepared)


def test_batch_load_counts_agree_with_conforming(spark):
    scale = "odd"
    out = tempfile.mkdtemp(prefix="landed-")
    got = {r.table_name: (r.loaded_rows, r.quarantined_rows)
           for r in landing_jobs.landing_batch_load(spark, data_dir(scale), out).collect()}
    assert set(got) == set(BASE_TABLES)
    rows = _lines(scale)
    for name, spec in BASE_TABLES.items():
        conformed = brute_force_conform(_latest(rows, spec.landing_prefix), spec)
        good = sum(1 for r in conformed if r[-1] is None)
        assert got[name] == (good, len(conformed) - good), name
    quarantine = spark.read.parquet(f"{out}/{loader.QUARANTINE}")
    assert set(quarantine.columns) >= {"table_name", "file_path", "line_no", "line", "error_fields"}
