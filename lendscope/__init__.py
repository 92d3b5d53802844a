"""Lending-market analytics on Spark.

From daily snapshots of account balances, reserve indices and prices, account
efficiency modes (e-mode) and protocol event feeds, the library values every
position in USD and reports how deposits, debt and liquidation risk are spread
over time and across depositor-size deciles, which collateral assets back which
debts, and how active depositors are.

Layout:

* ``sources``   - typed readers of the raw tables, feed ingest jobs, CSV sink,
  a parallel date-range feed source.
* ``functions`` - column expressions: big-integer amounts, USD valuation,
  labelled bands, thresholds, health factors, event actors.
* ``operators`` - domain-free DataFrame operators: sized broadcast, latest row
  per key, validity intervals and as-of joins, exact distributed quantiles,
  share of group, pro-rata attribution, trailing-window counts, connected
  components.
* ``plans``     - the reports and analytics, one function per result table.
* ``streaming`` - Structured Streaming versions of the stateful jobs.
"""

__all__ = ["config"]
