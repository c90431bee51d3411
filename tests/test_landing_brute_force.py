"""Landing jobs over the real landed lines, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import pytest

from ledgerworks.functions import tariff
from ledgerworks.plans import landing as landing_jobs
from ledgerworks.plans import streams
from ledgerworks.schemas import BASE_TABLES, TRANSACTIONS
from tests.conftest import data_dir
from tests.test_landing import NULLS, _latest, _lines, _split, brute_force_conform

SCALES = ["sf0.01", "odd"]


def _first(rows, prefix, before=None):
    rows = [r for r in rows if r["file_path"].startswith(prefix) and (before is None or r["arrived_at"] < before)]
    first = {}
    for r in rows:
        first[r["file_path"]] = min(first.get(r["file_path"], r["arrived_at"]), r["arrived_at"])
    return [r for r in rows if r["arrived_at"] == first[r["file_path"]]]


def _good_bad(conformed):
    good = sum(1 for r in conformed if r[-1] is None)
    return good, len(conformed) - good


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_report(spark, scale):
    rows = _lines(scale)
    want = Counter()
    for name, spec in BASE_TABLES.items():
        for r in brute_force_conform(_latest(rows, spec.landing_prefix), spec):
            if r[-1] is not None:
                for field in r[-1].split(","):
                    want[(name, field)] += 1
    got = {(r.table_name, r.field): r.bad_lines for r in landing_jobs.landing_quarantine_report(spark, data_dir(scale)).collect()}
    assert got == dict(want)


@pytest.mark.parametrize("scale", SCALES)
def test_stream_ingest_loads_first_versions(spark, scale):
    rows = _lines(scale)
    want = {name: _good_bad(brute_force_conform(_first(rows, spec.landing_prefix), spec))
            for name, spec in BASE_TABLES.items()}
    got = {r.table_name: (r.loaded_rows, r.quarantined_rows)
           for r in streams.landing_stream_ingest(spark, data_dir(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_loads_late_paths_in_latest_version(spark, scale):
    rows = _lines(scale)
    cutoff = streams.DEFAULT_BACKFILL_CUTOFF
    want = {}
    for name, spec in BASE_TABLES.items():
        early = _first(rows, spec.landing_prefix, before=cutoff)
        early_paths = {r["file_path"] for r in early}
        late = [r for r in _latest(rows, spec.landing_prefix) if r["file_path"] not in early_paths]
        a = _good_bad(brute_force_conform(early, spec))
        b = _good_bad(brute_force_conform(late, spec))
        want[name] = (a[0] + b[0], a[1] + b[1])
    got = {r.table_name: (r.loaded_rows, r.quarantined_rows)
           for r in streams.landing_backfill(spark, data_dir(scale)).collect()}
    assert got == want


def _clean_and_price(r):
    # r: (file_path, line_no, trans_id, account_id, date, type, operation, amount, balance, purpose, bank, account, err)
    type_, operation, amount = r[5], r[6], r[7]
    base = tariff.WITHDRAWAL_BASE if type_ == "Withdrawal" else tariff.OTHER_BASE
    band = next((fee for limit, fee in tariff.AMOUNT_BANDS if amount is not None and amount <= limit), tariff.AMOUNT_TOP_FEE)
    return (r[0], r[1], r[2], type_, operation, amount, base + band + tariff.OPERATION_FEES.get(operation, 0.0))


@pytest.mark.parametrize("scale", SCALES)
def test_landed_cost_stream(spark, scale):
    conformed = brute_force_conform(_first(_lines(scale), TRANSACTIONS.landing_prefix), TRANSACTIONS)
    want = sorted(_clean_and_price(r) for r in conformed if r[-1] is None)
    got = sorted(tuple(r) for r in streams.stream_landed_txn_costs(spark, data_dir(scale)).collect())
    assert got == want


def _whole(text):
    if text is None:
        return None
    return int(decimal.Decimal(text).quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_UP))


def _compact_date(text, years=0):
    if text is None:
        return None
    d = dt.date(1900 + int(text[0:2]), int(text[2:4]), int(text[4:6]))
    try:
        return d.replace(year=d.year + years)
    except ValueError:
        return d.replace(year=d.year + years, day=28)


@pytest.mark.parametrize("scale", SCALES)
def test_prepare_card_and_loan(spark, scale):
    rows = _lines(scale)
    tiers = {"classic": "Gold", "junior": "Silver", "gold": "Diamond"}
    want_card, want_loan = [], []
    for r in _latest(rows, "raw/card/"):
        if r["line_no"] >= 2:
            f = [None if x in NULLS else x for x in _split(r["line"], ";")] + [None] * 4
            want_card.append((_whole(f[0]), _whole(f[1]), tiers.get(f[2], f[2]), _compact_date(f[3], 24)))
    for r in _latest(rows, "raw/loan/"):
        if r["line_no"] >= 2:
            f = [None if x in NULLS else x for x in _split(r["line"], ";")] + [None] * 7
            want_loan.append((_whole(f[0]), _whole(f[1]), _compact_date(f[2]), _whole(f[3]), _whole(f[4]),
                              _whole(f[5]), f[6]))
    got_card = [tuple(r) for r in landing_jobs.prepare_card(spark, data_dir(scale)).collect()]
    got_loan = [tuple(r) for r in landing_jobs.prepare_loan(spark, data_dir(scale)).collect()]
    assert sorted(got_card, key=str) == sorted(want_card, key=str)
    assert sorted(got_loan, key=str) == sorted(want_loan, key=str)
