"""Copy landed tables into the lake under cleaned names, and the catalogue they come from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import clean_name_py
from ledgerlake.sinks.store import TableStore


def simple_type(dt) -> str:
    return dt.simpleString()


def target_table_name(schema: str, table: str) -> str:
    """Cleaned table name, prefixed by the cleaned schema unless it is 'public'."""
    cleaned = clean_name_py(table)
    return cleaned if schema == "public" else f"{clean_name_py(schema)}_{cleaned}"


def normalize_names(tables: dict[str, DataFrame], schema: str = "public") -> list[tuple]:
    """(table, column, ordinal, target_table, target_column, collision) for every column."""
    targets = {t: target_table_name(schema, t) for t in tables}
    rows = []
    for t, df in tables.items():
        cols = df.columns
        cleaned = [clean_name_py(c) for c in cols]
        table_clash = sum(1 for v in targets.values() if v == targets[t]) > 1
        for i, (c, tc) in enumerate(zip(cols, cleaned), start=1):
            rows.append((t, c, i, targets[t], tc, table_clash or cleaned.count(tc) > 1))
    return rows


def lake_normalize_names(spark: SparkSession, tables: dict[str, DataFrame], schema: str = "public") -> DataFrame:
    return spark.createDataFrame(
        normalize_names(tables, schema),
        "table_name string, column_name string, ordinal int, target_table string, target_column string, collision boolean",
    )


def catalog_inventory(spark: SparkSession, tables: dict[str, DataFrame], schema: str = "public") -> DataFrame:
    """Every table's columns in order with their Spark SQL type and the table's row count.

    Row counts of all tables come from one job: a union of one count per table.
    """
    cols = spark.createDataFrame(
        [(schema, t, f.name, i, simple_type(f.dataType)) for t, df in tables.items() for i, f in enumerate(df.schema.fields, 1)],
        "schema_name string, table_name string, column_name string, ordinal int, data_type string",
    )
    counts = None
    for t, df in tables.items():
        c = df.select(F.lit(t).alias("table_name")).groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))
        counts = c if counts is None else counts.unionByName(c)
    return cols.join(counts, "table_name", "left").select(
        "schema_name", "table_name", "column_name", "ordinal", "data_type", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


class NameCollision(RuntimeError):
    """Two tables, or two columns of one table, clean to the same lake name."""


def lake_replicate(
    spark: SparkSession, tables: dict[str, DataFrame], lake: TableStore, schema: str = "public"
) -> DataFrame:
    """Copy every table under its cleaned name (rows and types unchanged) and report each copy.

    Name collisions are checked for all tables before anything is written. Each copy is a new
    committed version of its target table, read back for the reported row count.
    """
    names = normalize_names(tables, schema)
    clashes = sorted({(t, c) for t, c, _, _, _, hit in names if hit})
    if clashes:
        raise NameCollision(f"cleaned names collide for {clashes}")
    report = []
    for table, df in tables.items():
        target = target_table_name(schema, table)
        try:
            copy = df.toDF(*[clean_name_py(c) for c in df.columns])
            lake.publish(copy, f"{clean_name_py(schema)}/{target}")
            rows = lake.read(f"{clean_name_py(schema)}/{target}").count()
            report.append((schema, table, target, rows, "loaded"))
        except Exception:
            logging.getLogger(__name__).exception("copy of %s failed", table)
            report.append((schema, table, target, None, "failed"))
    out = spark.createDataFrame(
        report, "source_schema string, source_table string, target_table string, row_count bigint, status string"
    )
    lake.publish(out, f"{clean_name_py(schema)}/_replication_report")
    return out
