"""Retail-bank analytics on Spark.

Loads the eight banking tables (district, account, payment order, loan,
transactions, client, disposition, card) from landed CSV text, repairs them,
and builds the KPI marts and reports that answer six business questions:
client demographics, bank performance over time, account usage, card usage,
processing costs and loan portfolios.

Every operator is a function from DataFrames to DataFrames built from native
Spark expressions, so Catalyst can prune, push down and pipeline the work.
"""

__all__ = ["schemas"]
