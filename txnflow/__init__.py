"""txnflow: mobile-money transaction and fraud analytics on Apache Spark.

The package turns delivered transaction batches into a keyed staging table
and a star schema (accounts, dates, transaction types, fraud events, balance
movements and per-account balances), keeps type 2 history of dimensions,
runs data-quality checks and answers fraud questions on top.

Every operator is a function from DataFrames to a DataFrame built with the
DataFrame API, so Catalyst plans and optimizes the whole chain.
"""

__version__ = "0.1.0"
