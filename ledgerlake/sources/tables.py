"""Access to the landed tables of one data folder."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_cik, strip_ws

# Landed tables of the warehouse, in catalogue order.
LANDED_TABLES = [
    "companies",
    "filing_facts",
    "statement_pages",
    "ratio_pages",
    "profiles",
    "price_bars",
    "screener_batches",
    "fx_series",
    "fx_observations",
    "concept_map",
    "item_aliases",
]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def in_sector(column: Column, sector: str) -> Column:
    """Whether a company's sector is the given one, ignoring case and surrounding blanks."""
    return F.coalesce(F.lower(strip_ws(column)) == sector.strip().lower(), F.lit(False))


def utc_timestamp(text: str) -> Column:
    """A UTC time such as '2026-06-10 00:00:00', whatever the session's time zone."""
    return F.timestamp_micros(F.lit(int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp() * 1_000_000)))


class Tables:
    """Lazy accessor: ``Tables(spark, dir).filing_facts`` reads that table.

    With a ``sector``, or the upper-case symbols of ``companies_only``, every table about companies holds only the rows of
    those companies. With ``before``, it holds only what had landed by then. The rows are left out before anything
    is decoded.
    """

    BY_SYMBOL = ["statement_pages", "ratio_pages", "profiles", "price_bars", "corporate_actions", "screener_batches"]

    def __init__(
        self, spark: SparkSession, tables_dir: str, sector: str | None = None, before: str | None = None, companies_only: DataFrame | None = None
    ):
        self.spark = spark
        self.tables_dir = tables_dir
        self.sector = sector
        self.before = before
        self.companies_only = companies_only

    def only(self, companies: DataFrame) -> "Tables":
        """The same tables with the rows of some companies (``symbol``, upper-case)."""
        return Tables(self.spark, self.tables_dir, self.sector, self.before, companies)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        table = read_table(self.spark, self.tables_dir, name)
        if name not in ["companies", "filing_facts", *self.BY_SYMBOL]:
            return table
        if self.before is not None and "landed_at" in table.columns:
            table = table.filter(F.col("landed_at") < utc_timestamp(self.before))
        if self.sector is None and self.companies_only is None:
            return table
        if name == "companies" and self.sector is not None:
            table = table.filter(in_sector(F.col("sector"), self.sector))
        if name == "filing_facts":
            filers = self.companies.select(normalize_cik(F.col("cik_code")).alias("_company"))
            return table.join(filers, table["cik_code"] == filers["_company"], "left_semi")
        if name == "companies" and self.companies_only is None:
            return table
        chosen = self.companies if self.companies_only is None else self.companies_only
        symbols = chosen.select(F.upper(strip_ws(F.col("symbol"))).alias("_company"))
        return table.join(symbols, F.upper(strip_ws(table["symbol"])) == symbols["_company"], "left_semi")
