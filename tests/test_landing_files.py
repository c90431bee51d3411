"""Landing CSV files read from a folder: batch loads, manifest, and file streams
that load each file once across restarts."""

from __future__ import annotations

import os
import tempfile

from ledgerworks.schemas import CARD, TRANSACTIONS
from ledgerworks.sources import landing_files
from ledgerworks.sources.loader import load_counts


def _write(root, prefix, name, text):
    folder = os.path.join(root, prefix)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)


def _card_csv(ids):
    return "id,disp,t,issued\n" + "".join(f"{i},{i},Gold,2020-01-0{1 + i % 9}\n" for i in ids)


def _counts(spark, out):
    return {r.table_name: (r.loaded_rows, r.quarantined_rows) for r in load_counts(spark, out).collect()}


def test_file_stream_loads_each_file_once_and_ignores_rewrites(spark):
    root = tempfile.mkdtemp(prefix="landing-files-")
    landing, out, ck = f"{root}/landing", f"{root}/tables", f"{root}/ck"
    _write(landing, "card", "a.csv", _card_csv([1, 2, 3, 4]))
    landing_files.backfill_landing_files(spark, landing, CARD, out, ck)
    assert _counts(spark, out)["bank_card"] == (4, 0)
    landing_files.backfill_landing_files(spark, landing, CARD, out, ck)
    assert _counts(spark, out)["bank_card"] == (4, 0)
    _write(landing, "card", "b.csv", _card_csv([5]))
    landing_files.backfill_landing_files(spark, landing, CARD, out, ck)
    assert _counts(spark, out)["bank_card"] == (5, 0)
    _write(landing, "card", "b.csv", _card_csv([5, 6, 7]))
    landing_files.backfill_landing_files(spark, landing, CARD, out, ck)
    assert _counts(spark, out)["bank_card"] == (5, 0)


def test_batch_load_of_files_flags_bad_lines(spark):
    root = tempfile.mkdtemp(prefix="landing-files-")
    header = "a,b,c,d,e,f,g,h,i,j\n"
    # Made-up postings: one good, one with junk in account_id, one too short.
    body = (
        '1,5,2021-01-02,Credit,"Credit in cash",100.00,10.5,,Bank A,NULL\n'
        "2,abc,2021-01-02,Credit,Credit in cash,1,1,,Bank A,\n"
        "3,5,2021-01-02\n"
    )
    _write(root, "landing/trnx", "t.csv", header + body)
    tables = landing_files.load_landing(spark, root)
    assert set(tables) == {"bank_txn"}
    rows = {r.trans_id: r for r in tables["bank_txn"].collect()}
    assert rows[1].error_fields is None and rows[1].amount == 100 and rows[1].operation == "Credit in cash"
    assert rows[2].error_fields == "account_id"
    bad = [r for r in tables["bank_txn"].collect() if r.error_fields == "field_count"]
    assert len(bad) == 1 and bad[0].line == "3,5,2021-01-02"
    manifest = landing_files.landing_file_manifest(spark, root).collect()
    assert [(m.table_name, m.data_rows) for m in manifest] == [(TRANSACTIONS.name, 3)]
    assert manifest[0].file_bytes == len(header + body)


def test_raw_export_reader(spark):
    root = tempfile.mkdtemp(prefix="raw-")
    _write(root, "card", "c.csv", '"card_id";"disp_id";"type";"issued"\n1;10;"junior";950314 00:00:00\n')
    rows = landing_files.read_raw_export(spark, f"{root}/card", CARD.column_names, sep=";").collect()
    assert tuple(rows[0]) == ("1", "10", "junior", "950314 00:00:00")
