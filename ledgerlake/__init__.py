"""ledgerlake: Spark jobs that turn landed listed-company data into analysis-ready tables.

Filing facts, vendor statement and ratio pages, company profiles, daily price bars, screener
batches and FX series arrive as raw tables. The jobs in this package reconcile sources and
amendments, standardise line items, convert year-to-date figures into quarters, derive margins
and ratios, convert to US dollars, compute period-over-period change and rolling volatility,
summarise peer groups and publish the results as tables.

Every operator is a plain ``DataFrame -> DataFrame`` function over all companies at once;
``symbol`` (or the filer number) is always part of the key, so nothing loops over companies.
"""

__all__ = ["jobs"]
