"""Landed lines are parsed once, whatever is written from them. Lines are made up for the test."""

from __future__ import annotations

import datetime as dt
import tempfile

from ledgerworks.schemas import CARD
from ledgerworks.sources.landing import conform_lines
from ledgerworks.streaming.ingest import write_loaded_batch


def test_landed_lines_are_parsed_once_for_good_and_bad_rows(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    at = dt.datetime(2022, 1, 1)
    texts = ["card_id,disp_id,type,issued", "1,2,Gold,2021-06-30", "x,2,Gold,2021-06-30"]
    schema = "file_path string, arrived_at timestamp_ntz, line_no long, line string"
    lines = spark.createDataFrame([("landing/card/a.csv", at, i, t) for i, t in enumerate(texts, 1)], schema)
    out = tempfile.mkdtemp(prefix="landed-")
    conformed = conform_lines(lines.mapInArrow(count, schema), CARD, ["file_path", "line_no", "line"])
    write_loaded_batch(conformed, CARD, out, "s1")
    assert read.value == len(texts)
    assert spark.read.parquet(f"{out}/bank_card.parquet").count() == 1
    assert spark.read.parquet(f"{out}/_quarantine").count() == 1
