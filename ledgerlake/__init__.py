"""Ledger analytics and warehouse data quality on Spark.

Loads delimited feeds with deduplication and upserts, joins facts to
date-versioned dimensions, computes multi-currency daily turnover and running
balances, builds the monthly trial balance (Form 101), the loan-holiday and
balance-turnover marts, and finds and repairs duplicate keys, missing periods
and broken balance chains, with an audit record of every run.
"""

__version__ = "0.1.0"
