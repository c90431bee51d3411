"""Business rules given as arguments take the place of the usual ones. All rows are made up."""

from __future__ import annotations

import datetime as dt

from ledgerworks.functions import tariff
from ledgerworks.operators import accounts, cleaning, costs
from ledgerworks.sources import raw_exports

TXN = "trans_id long, account_id long, date date, type string, operation string, amount long, balance double, bank string"


def _txns(spark):
    return spark.createDataFrame(
        [(1, 1, dt.date(2020, 2, 29), "Withdrawal", "Credit in cash", 500, 30000.0, None)], TXN
    )


def test_bonus_tiers(spark):
    account = spark.createDataFrame([(1, "Salary account")], "account_id long, account_type string")

    def bonus(**rules):
        return accounts.salary_bonus(_txns(spark), account, **rules).first().bonus_salaried_account

    assert bonus() == 600.0
    assert bonus(tiers=[(25000, "0.125"), (10000, "0.01")]) == 3750.0
    assert bonus(tiers=[]) == 30000.0


def test_years_to_shift(spark):
    def date(**rules):
        return cleaning.shift_txn_years(_txns(spark), **rules).first().date

    assert date() == dt.date(2021, 2, 28)
    assert date(by=4) == dt.date(2024, 2, 29)
    assert date(first=2021) == dt.date(2020, 2, 29)


def test_bank_by_year(spark):
    assert cleaning.impute_missing_bank(_txns(spark)).first().bank is None
    assert cleaning.impute_missing_bank(_txns(spark), {2020: "River Bank"}).first().bank == "River Bank"


def test_tariff(spark):
    def cost(**rules):
        return costs.processing_cost(_txns(spark), **rules).first().processing_cost

    assert cost() == 3 + 0.5 + 1
    assert cost(rates=tariff.Tariff(withdrawal=10, amount_bands=[(100, 1)], amount_top=7, operations={})) == 17


def test_loan_dates_and_statuses(spark):
    header = '"loan_id";"account_id";"date";"amount";"duration";"payments";"status"'
    texts = [header, '1;2;930705;96396;12;8033.00;"B"']
    arrived = dt.datetime(2022, 1, 1)
    lines = spark.createDataFrame(
        [("raw/loan/a.csv", arrived, n, text) for n, text in enumerate(texts, 1)],
        "file_path string, arrived_at timestamp_ntz, line_no long, line string",
    )
    usual = raw_exports.prepare_loan(lines).first()
    assert (usual.date, usual.status) == (dt.date(1993, 7, 5), "B")
    changed = raw_exports.prepare_loan(lines, years=24, status_map={"B": "unpaid"}).first()
    assert (changed.date, changed.status) == (dt.date(2017, 7, 5), "unpaid")
