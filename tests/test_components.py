"""Connected components of long chains. All links are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerworks.operators import components


def test_long_chains_end_soon(spark, monkeypatch):
    rounds = []
    store = components.stored
    monkeypatch.setattr(components, "stored", lambda df: rounds.append(1) or store(df))
    links = spark.range(1, 1000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(5000, 4000), (4000, 3000)], "a LONG, b LONG"))
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 1001)} | {3000: 3000, 4000: 3000, 5000: 3000}
    assert len(rounds) < 3 * 30
