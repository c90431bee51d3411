"""Streams: exactly-once appends across restarts, ignored rewrites, late postings,
and incremental marts equal to their full rebuilds."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgerworks.operators import balances, cleaning
from ledgerworks.schemas import ACCOUNT, TRANSACTIONS
from ledgerworks.sources.loader import load_counts
from ledgerworks.streaming import ingest, kpi_state, marts
from tests.compare import normalize

LINES_SCHEMA = "file_path STRING, arrived_at TIMESTAMP_NTZ, line_no BIGINT, line STRING"
D = dt.date


def _counts(spark, out):
    return {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in load_counts(spark, out).collect()}


def _land(spark, folder, name, rows):
    """Append one Parquet file of made-up landed lines to the landing folder."""
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _card_file(path, arrived, ids):
    lines = [(path, arrived, 1, "card_id,disp_id,type,issued")]
    lines += [(path, arrived, i + 2, f"{c},{c},Gold,2020-01-01") for i, c in enumerate(ids)]
    return lines


def _lines_stream(spark, folder):
    return spark.readStream.schema(LINES_SCHEMA).option("recursiveFileLookup", True).parquet(folder)


def test_landing_streams_load_each_path_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    lines_dir, out, state = f"{root}/lines", f"{root}/tables", f"{root}/state"
    t1, t2, t3 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2), dt.datetime(2022, 1, 3)
    _land(spark, lines_dir, "a", _card_file("landing/card/a.csv", t1, [1, 2, 3, 4]))
    ingest.ingest_streams(spark, _lines_stream(spark, lines_dir), out, state)
    assert _counts(spark, out)["bank_card"] == (4, 0)

    # A rerun with nothing new adds nothing.
    ingest.ingest_streams(spark, _lines_stream(spark, lines_dir), out, state)
    assert _counts(spark, out)["bank_card"] == (4, 0)

    # A new file is added once; a rewrite of a loaded path is ignored.
    _land(spark, lines_dir, "b", _card_file("landing/card/b.csv", t2, [5]))
    _land(spark, lines_dir, "a2", _card_file("landing/card/a.csv", t3, [7, 8]))
    ingest.ingest_streams(spark, _lines_stream(spark, lines_dir), out, state)
    assert _counts(spark, out)["bank_card"] == (5, 0)

    # A copy under a new name loads again; a bad line goes to quarantine.
    bad = _card_file("landing/card/a_resend.csv", t3, [1, 2, 3, 4]) + [("landing/card/a_resend.csv", t3, 6, "x,1,Gold,2020-01-01")]
    _land(spark, lines_dir, "c", bad)
    ingest.ingest_streams(spark, _lines_stream(spark, lines_dir), out, state)
    counts = _counts(spark, out)
    assert counts["bank_card"] == (9, 1)
    assert counts["bank_txn"] == (0, 0)


def test_backfill_loads_latest_version_of_new_paths_once(spark):
    root = tempfile.mkdtemp(prefix="backfill-")
    lines_dir, out, state = f"{root}/lines", f"{root}/tables", f"{root}/state"
    t1, t2, t3 = dt.datetime(2022, 1, 1), dt.datetime(2022, 5, 1), dt.datetime(2022, 5, 2)
    rows = (
        _card_file("landing/card/a.csv", t1, [1, 2])
        + _card_file("landing/card/b.csv", t2, [3])
        + _card_file("landing/card/b.csv", t3, [3, 4, 5])
    )
    _land(spark, lines_dir, "all", rows)
    cutoff = dt.datetime(2022, 4, 1)
    ingest.ingest_streams(spark, _lines_stream(spark, lines_dir), out, state, until=cutoff)
    assert _counts(spark, out)["bank_card"] == (2, 0)
    everything = spark.read.schema(LINES_SCHEMA).option("recursiveFileLookup", True).parquet(lines_dir)
    ingest.backfill(spark, everything, out, state)
    assert _counts(spark, out)["bank_card"] == (5, 0)
    ingest.backfill(spark, everything, out, state)
    assert _counts(spark, out)["bank_card"] == (5, 0)


def _txn_rows():
    return [
        (1, 1, D(2021, 1, 5), "Withdrawal", None, 100, 900.0, None, "Bank A", None),
        (2, 1, D(2021, 1, 31), "Credit", None, 50, 950.0, None, "Bank A", None),
        (3, 1, D(2021, 1, 31), "Credit", None, 50, 1000.0, None, None, None),
        (4, 2, D(2020, 2, 10), "Credit", None, 200, 1200.0, None, "Bank B", None),
        (5, 2, D(2020, 2, 20), "Withdrawal", None, 300, 900.0, None, "Bank B", None),
        (6, None, D(2020, 2, 20), "Credit", None, 300, 900.0, None, "Bank B", None),
        (2, 2, D(2020, 3, 1), "Credit", None, 10, 10.0, None, "Bank A", None),
    ]


def _late_rows():
    # Late postings for months already reported, including a new latest day
    # without a credit (which removes a month-end row) and a repeated row.
    return [
        (7, 1, D(2021, 2, 1), "Withdrawal", None, 5, 5.0, None, "Bank A", None),
        (8, 2, D(2020, 2, 25), "Withdrawal", None, 5, 5.0, None, "Bank B", None),
        (9, 2, D(2020, 3, 1), "Credit", None, 5, 15.0, None, "Bank A", None),
        (9, 2, D(2020, 3, 1), "Credit", None, 5, 15.0, None, "Bank A", None),
        (1, 2, D(2020, 3, 2), "Credit", None, 5, 25.0, None, "Bank A", None),
    ]


def _third_rows():
    # Only account 3, so the rows of other accounts must come from earlier batches.
    return [
        (20, 3, D(2021, 5, 3), "Credit", None, 5, 70.0, None, "Bank C", None),
        (21, 3, D(2021, 5, 3), "Credit", None, 5, 80.0, None, "Bank C", None),
    ]


def _write_txn(spark, folder, name, rows):
    spark.createDataFrame(rows, TRANSACTIONS.struct).coalesce(1).write.mode("append").parquet(os.path.join(folder, name))


def _txn_stream(spark, folder):
    return spark.readStream.schema(TRANSACTIONS.struct).option("recursiveFileLookup", True).parquet(folder)


def test_clean_stream_appends_each_posting_once(spark):
    root = tempfile.mkdtemp(prefix="clean-stream-")
    src, out, ck = f"{root}/src", f"{root}/out", f"{root}/ck"
    _write_txn(spark, src, "one", _txn_rows())
    marts.start_clean_stream(_txn_stream(spark, src), out, ck).awaitTermination()
    marts.start_clean_stream(_txn_stream(spark, src), out, ck).awaitTermination()
    _write_txn(spark, src, "two", _late_rows())
    marts.start_clean_stream(_txn_stream(spark, src), out, ck).awaitTermination()
    got = normalize(tuple(r) for r in spark.read.schema(TRANSACTIONS.struct).parquet(out).collect())
    all_rows = spark.createDataFrame(_txn_rows() + _late_rows(), TRANSACTIONS.struct)
    want = normalize(tuple(r) for r in cleaning.clean_transactions(all_rows).collect())
    assert got == want


def test_month_end_stream_replaces_months_touched_by_late_postings(spark):
    root = tempfile.mkdtemp(prefix="month-end-stream-")
    src, mart, ck = f"{root}/src", f"{root}/mart", f"{root}/ck"
    _write_txn(spark, src, "one", _txn_rows())
    marts.start_month_end_stream(_txn_stream(spark, src), mart, ck).awaitTermination()
    _write_txn(spark, src, "two", _late_rows())
    marts.start_month_end_stream(_txn_stream(spark, src), mart, ck).awaitTermination()
    _write_txn(spark, src, "three", _third_rows())
    marts.start_month_end_stream(_txn_stream(spark, src), mart, ck).awaitTermination()
    got = normalize(tuple(r) for r in marts.read_month_end_mart(spark, mart).collect())
    all_rows = cleaning.clean_transactions(
        spark.createDataFrame(_txn_rows() + _late_rows() + _third_rows(), TRANSACTIONS.struct)
    )
    want = normalize(tuple(r) for r in balances.month_end_balances(all_rows).collect())
    assert got == want


def test_kpi_stream_equals_full_rebuild_after_each_batch(spark):
    root = tempfile.mkdtemp(prefix="kpi-stream-")
    src, kpi, ck = f"{root}/src", f"{root}/kpi", f"{root}/ck"
    account = spark.createDataFrame(
        [(1, 1, "Monthly", D(2014, 1, 1), "Salary account", None),
         (1, 1, "Monthly", D(2014, 1, 1), "Salary account", None),
         (3, 1, "Monthly", D(2014, 1, 1), "Current account", None)],
        ACCOUNT.struct,
    )
    seen = []
    for name, rows in [("one", _txn_rows()), ("two", _late_rows()), ("three", _third_rows())]:
        seen += rows
        _write_txn(spark, src, name, rows)
        kpi_state.start_banking_kpi_stream(_txn_stream(spark, src), account, kpi, ck).awaitTermination()
        txns = cleaning.clean_transactions(spark.createDataFrame(seen, TRANSACTIONS.struct))
        want = balances.banking_kpi(txns, balances.month_end_balances(txns), account)
        got = spark.read.parquet(kpi).select(*want.columns)
        assert normalize(map(tuple, got.collect())) == normalize(map(tuple, want.collect()))


def test_landed_cost_stream_prices_good_lines_of_first_versions(spark):
    root = tempfile.mkdtemp(prefix="landed-costs-")
    lines_dir, state, out, ck = f"{root}/lines", f"{root}/state", f"{root}/out", f"{root}/ck"
    t1, t2 = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    header = "trans_id,account_id,date,type,operation,amount,balance,purpose,bank,account"
    rows = [
        ("landing/trnx/t.csv", t1, 1, header),
        ("landing/trnx/t.csv", t1, 2, "1,5,2016-02-29,Withdrawal,Withdrawal in cash,1001,10.00,NULL,,NULL"),
        ("landing/trnx/t.csv", t1, 3, "2,5,2019-01-01,Credit,Interest Credit,1000,10.00,NULL,X,NULL"),
        ("landing/trnx/t.csv", t1, 4, "x,5,2019-01-01,Credit,Interest Credit,1000,10.00,NULL,X,NULL"),
        ("landing/trnx/t.csv", t2, 1, header),
        ("landing/trnx/t.csv", t2, 2, "9,5,2019-01-01,Credit,Interest Credit,1000,10.00,NULL,X,NULL"),
    ]
    _land(spark, lines_dir, "a", rows)
    marts.start_landed_cost_stream(_lines_stream(spark, lines_dir), state, out, ck).awaitTermination()
    got = sorted((r.trans_id, r.processing_cost) for r in spark.read.parquet(out).collect())
    assert got == [(1, 5.0), (2, 1.5)]
    assert spark.read.parquet(f"{state}/_quarantine").where(F.col("error_fields") == "trans_id").count() == 1
