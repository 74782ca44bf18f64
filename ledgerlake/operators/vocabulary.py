"""Small vocabularies the statement job relies on: label keys, roles and metric placement.

The role and metric lists are parameters with the defaults below; the label data itself comes
from the ``concept_map`` and ``item_aliases`` lookup tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.text import label_key

# Calculation roles and the canonical items that stand for each one.
ROLE_ITEMS = {
    "revenue": ["Revenue", "Product Sales", "Service Sales"],
    "cogs": ["Cost of Revenue", "Cost of Goods Sold"],
    "interest": ["Interest Expense", "Lease Interest Expense"],
    "operating_income": ["Operating Income"],
    "net_income": ["Net Income"],
    "d_and_a": ["Depreciation and Amortization", "Depreciation"],
    "debt": ["Total Borrowings", "Noncurrent Long-Term Debt", "Short-Term Borrowings"],
    "inventory": ["Net Inventory"],
    "assets": ["Total Assets"],
    "equity": ["Total Equity"],
    "receivables": ["Accounts Receivable"],
    "current_assets": ["Total Current Assets"],
    "current_liabilities": ["Total Current Liabilities"],
    "cash": ["Cash and Equivalents"],
}

# Derived metrics: (metric, parent item or metric, order beneath the parent).
METRICS = [
    ("Gross Margin", "Gross Profit", 1),
    ("Operating Margin", "Operating Income", 1),
    ("EBIT", "Operating Income", 2),
    ("EBITDA", "Operating Income", 3),
    ("Interest Coverage", "Interest Expense", 1),
    ("Receivables Turnover", "Accounts Receivable", 1),
    ("Asset Turnover", "Total Assets", 1),
    ("Current Ratio", "Total Current Liabilities", 1),
    ("Quick Ratio", "Total Current Liabilities", 2),
    ("Cash Ratio", "Total Current Liabilities", 3),
    ("Return on Equity", "Total Equity", 1),
    ("Return on Assets", "Total Equity", 2),
    ("Debt to Equity", "Total Equity", 3),
    ("Debt to Assets", "Total Equity", 4),
]

METRIC_NAMES = [m for m, _, _ in METRICS]


def item_label_keys(item_aliases: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Match key of every distinct label among aliases, alias targets and concept items."""
    labels = (
        item_aliases.select(F.col("alias").alias("label"))
        .union(item_aliases.select(F.col("item").alias("label")))
        .union(concept_map.select(F.col("item").alias("label")))
        .filter(F.col("label").isNotNull())
        .distinct()
    )
    return labels.select("label", label_key(F.col("label")).alias("label_key"))


def item_sort_orders(concept_map: DataFrame) -> DataFrame:
    """Per canonical item: the statement and sort order of its smallest-ordered concept row."""
    best = concept_map.groupBy("item").agg(F.min(F.struct("sort_order_item", "statement_type")).alias("m"))
    return best.select("item", F.col("m.statement_type").alias("statement_type"), F.col("m.sort_order_item").alias("sort_order_item"))


def non_additive_items(concept_map: DataFrame) -> DataFrame:
    """Items that some concept row marks as not additive (per-share values, counts, rates)."""
    return concept_map.filter(~F.col("additive")).select("item").distinct()


def synonym_roles(spark: SparkSession, concept_map: DataFrame, item_aliases: DataFrame, role_items=None) -> DataFrame:
    """Every (role, label_key) gathered from role items, their concepts and vendor aliases."""
    role_items = role_items or ROLE_ITEMS
    roles = spark.createDataFrame([(r, i) for r, items in role_items.items() for i in items], "role string, item string")
    labels = (
        roles.select("role", F.col("item").alias("label"))
        .union(roles.join(concept_map, "item").select("role", F.col("concept").alias("label")))
        .union(roles.join(item_aliases, "item").select("role", F.col("alias").alias("label")))
    )
    return labels.select("role", label_key(F.col("label")).alias("label_key")).distinct()


def metric_placement(spark: SparkSession, concept_map: DataFrame, metrics=None) -> DataFrame:
    """Statement, item order and own order of each derived metric under its root parent item.

    Parent chains are followed over the (small, literal) metric list; the root's statement and
    order come from the concept lookup. Unresolvable metrics get 'Unknown' and 9999.
    """
    metrics = metrics or METRICS
    parent = {m: p for m, p, _ in metrics}
    rows = []
    for m, _, order in metrics:
        root, seen = parent[m], {m}
        while root in parent and root not in seen:
            seen.add(root)
            root = parent[root]
        rows.append((m, root, order))
    placed = spark.createDataFrame(rows, "metric string, root_item string, sort_order_metric int")
    orders = F.broadcast(item_sort_orders(concept_map))
    return placed.join(orders, placed["root_item"] == orders["item"], "left").select(
        "metric",
        "root_item",
        F.coalesce(F.col("statement_type"), F.lit("Unknown")).alias("statement_type"),
        F.coalesce(F.col("sort_order_item"), F.lit(9999)).alias("sort_order_item"),
        "sort_order_metric",
    )
