"""Derived financial metrics per company and period.

All role values of a period come from one ``groupBy(symbol, header)`` pass; the prior-year
balances from one self-join; and all fifteen metrics from one projection that is exploded into
rows. Nothing here appends to its own input, so the plan does not grow with each metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_finite, round_half_even
from ledgerlake.operators.vocabulary import item_sort_orders, metric_placement

INCOME = "Income Statement"
CASH_FLOW = "Cash Flow Statement"
BALANCE = "Balance Sheet"

COMPONENT_COLUMNS = [
    "revenue",
    "cogs",
    "gross_profit",
    "operating_income",
    "net_income",
    "interest",
    "d_and_a",
    "debt",
    "inventory",
    "assets",
    "equity",
    "receivables",
    "current_assets",
    "current_liabilities",
    "cash",
]

METRIC_COLUMNS = [
    "symbol",
    "header",
    "item",
    "value",
    "period_date",
    "currency",
    "statement_type",
    "sort_order_item",
    "sort_order_metric",
    "derived_tag",
]

# Which metrics each named query reports.
METRIC_GROUPS = {
    "gross_profit": ["Gross Profit"],
    "ebit_ebitda": ["EBIT", "EBITDA"],
    "margins": ["Gross Margin", "Operating Margin"],
    "return_ratios": ["Return on Assets", "Return on Equity"],
    "turnover_ratios": ["Asset Turnover", "Receivables Turnover"],
    "interest_coverage": ["Interest Coverage"],
    "liquidity_ratios": ["Current Ratio", "Quick Ratio", "Cash Ratio"],
    "leverage_ratios": ["Debt to Equity", "Debt to Assets"],
}


def _either(a: Column, b: Column) -> Column:
    """Sum of whichever of two values are present; NULL when neither is."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0.0)) + F.coalesce(b, F.lit(0.0)))


def statement_components(rows: DataFrame, missing_as_zero: bool = False, sum_all_synonyms: bool = False) -> DataFrame:
    """One row per (symbol, header): each calculation role summed from its synonym items.

    A role only reads rows of its own statement and is NULL (never zero) when none of its items
    is present. The template (period_date, currency) is the period's latest-dated non-share row,
    then its smallest item.

    ``sum_all_synonyms`` adds a total to its parts (revenue, cost, D&A, debt) instead of using the
    total when reported; ``missing_as_zero`` reads a missing role as 0 whenever its statement has
    any row in the period. Both reproduce older conventions and are off by default.
    """

    def v(statement: str, item: str) -> Column:
        return F.max(F.when((F.col("statement_type") == statement) & (F.col("item") == item), F.col("value")))

    money = F.coalesce(F.col("currency"), F.lit("")) != F.lit("SHARES")
    template = F.min(
        F.when(
            money,
            F.struct(
                F.col("period_date").isNull().alias("a"),
                (-F.unix_date(F.col("period_date"))).alias("b"),
                F.col("item").alias("c"),
                F.col("period_date").alias("period_date"),
                F.col("currency").alias("currency"),
            ),
        )
    )
    agg = rows.groupBy("symbol", "header").agg(
        template.alias("_t"),
        *[
            F.max(F.coalesce(F.col("statement_type") == st, F.lit(False))).alias(flag)
            for st, flag in [(INCOME, "_has_income"), (CASH_FLOW, "_has_cash_flow"), (BALANCE, "_has_balance")]
        ],
        v(INCOME, "Revenue").alias("_revenue"),
        v(INCOME, "Product Sales").alias("_product"),
        v(INCOME, "Service Sales").alias("_service"),
        v(INCOME, "Cost of Revenue").alias("_cost_rev"),
        v(INCOME, "Cost of Goods Sold").alias("_cogs"),
        v(INCOME, "Gross Profit").alias("gross_profit"),
        v(INCOME, "Operating Income").alias("operating_income"),
        v(INCOME, "Net Income").alias("net_income"),
        v(INCOME, "Interest Expense").alias("_interest"),
        v(INCOME, "Lease Interest Expense").alias("_lease_interest"),
        v(CASH_FLOW, "Depreciation and Amortization").alias("_dna"),
        v(CASH_FLOW, "Depreciation").alias("_dep"),
        v(BALANCE, "Total Borrowings").alias("_borrowings"),
        v(BALANCE, "Noncurrent Long-Term Debt").alias("_ltd"),
        v(BALANCE, "Short-Term Borrowings").alias("_std"),
        v(BALANCE, "Net Inventory").alias("inventory"),
        v(BALANCE, "Total Assets").alias("assets"),
        v(BALANCE, "Total Equity").alias("equity"),
        v(BALANCE, "Accounts Receivable").alias("receivables"),
        v(BALANCE, "Total Current Assets").alias("current_assets"),
        v(BALANCE, "Total Current Liabilities").alias("current_liabilities"),
        v(BALANCE, "Cash and Equivalents").alias("cash"),
    )
    c = F.col
    if sum_all_synonyms:
        revenue = _either(_either(c("_revenue"), c("_product")), c("_service"))
        cogs = _either(c("_cost_rev"), c("_cogs"))
        dna = _either(c("_dna"), c("_dep"))
        debt = _either(_either(c("_borrowings"), c("_ltd")), c("_std"))
    else:
        revenue = F.coalesce(c("_revenue"), _either(c("_product"), c("_service")))
        cogs = F.coalesce(c("_cost_rev"), c("_cogs"))
        dna = F.coalesce(c("_dna"), c("_dep"))
        debt = F.coalesce(c("_borrowings"), _either(c("_ltd"), c("_std")))
    roles = {
        "revenue": (revenue, INCOME),
        "cogs": (cogs, INCOME),
        "gross_profit": (c("gross_profit"), INCOME),
        "operating_income": (c("operating_income"), INCOME),
        "net_income": (c("net_income"), INCOME),
        "interest": (_either(c("_interest"), c("_lease_interest")), INCOME),
        "d_and_a": (dna, CASH_FLOW),
        "debt": (debt, BALANCE),
        "inventory": (c("inventory"), BALANCE),
        "assets": (c("assets"), BALANCE),
        "equity": (c("equity"), BALANCE),
        "receivables": (c("receivables"), BALANCE),
        "current_assets": (c("current_assets"), BALANCE),
        "current_liabilities": (c("current_liabilities"), BALANCE),
        "cash": (c("cash"), BALANCE),
    }
    present = {INCOME: "_has_income", CASH_FLOW: "_has_cash_flow", BALANCE: "_has_balance"}

    def role(name):
        value, statement = roles[name]
        if missing_as_zero:
            value = F.when(c(present[statement]), F.coalesce(value, F.lit(0.0))).otherwise(value)
        return value.alias(name)

    return agg.select(
        "symbol",
        "header",
        F.col("_t.period_date").alias("period_date"),
        F.col("_t.currency").alias("currency"),
        *[role(n) for n in COMPONENT_COLUMNS],
        F.col("_t").isNotNull().alias("has_template"),
    )


AVERAGE_COLUMNS = ["avg_assets", "avg_equity", "avg_receivables"]


def with_averages(components: DataFrame) -> DataFrame:
    """The components with the average of this and the prior year's assets, equity and receivables.

    The prior row is dated exactly 12 months earlier (month-end clamped); the smallest header
    wins among several. A missing prior falls back to the current value.
    """
    prior = (
        components.filter(F.col("period_date").isNotNull())
        .groupBy("symbol", "period_date")
        .agg(F.min(F.struct("header", "assets", "equity", "receivables")).alias("_p"))
        .select(
            F.col("symbol").alias("_psym"),
            F.col("period_date").alias("_pdate"),
            F.col("_p.assets").alias("_pa"),
            F.col("_p.equity").alias("_pe"),
            F.col("_p.receivables").alias("_pr"),
        )
    )
    joined = components.join(
        prior,
        (components["symbol"] == prior["_psym"]) & (F.add_months(components["period_date"], -12) == prior["_pdate"]),
        "left",
    )

    def avg(cur: str, prev: str) -> Column:
        c, p = F.col(cur), F.col(prev)
        return F.when(c.isNull(), F.lit(None)).when(p.isNull(), c).otherwise((c + p) / F.lit(2.0))

    return joined.select(
        *[components[c] for c in components.columns],
        avg("assets", "_pa").alias("avg_assets"),
        avg("equity", "_pe").alias("avg_equity"),
        avg("receivables", "_pr").alias("avg_receivables"),
    )


def prior_year_average(components: DataFrame) -> DataFrame:
    """Only the averages of ``with_averages``, per (symbol, header)."""
    return with_averages(components).select("symbol", "header", *AVERAGE_COLUMNS)


def _nz(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(0.0))


def _ratio(num: Column, den: Column, cond: Column) -> Column:
    return F.when(cond & _nz(den), num / den)


def derived_metrics(spark: SparkSession, components: DataFrame, concept_map: DataFrame) -> DataFrame:
    """All derived metric rows, one per (symbol, header, item), for periods having a template."""
    c = with_averages(components).filter(F.col("has_template"))
    col = F.col
    derived_gp = F.when(col("gross_profit").isNull() & col("revenue").isNotNull() & col("cogs").isNotNull(), col("revenue") - col("cogs"))
    gp = F.coalesce(col("gross_profit"), col("revenue") - col("cogs"))
    oi = col("operating_income")
    dna = F.when(_nz(col("d_and_a")), col("d_and_a")).otherwise(F.lit(0.0))
    calc, ratio = "Derived-Calc", "Derived-Ratio"
    candidates = [
        ("Gross Profit", derived_gp, calc),
        ("EBIT", oi, calc),
        ("EBITDA", oi + dna, calc),
        ("Gross Margin", _ratio(gp, col("revenue"), gp.isNotNull()), calc),
        ("Operating Margin", _ratio(oi, col("revenue"), oi.isNotNull()), calc),
        ("Return on Assets", _ratio(col("net_income"), col("avg_assets"), _nz(col("net_income"))), ratio),
        ("Return on Equity", _ratio(col("net_income"), col("avg_equity"), _nz(col("net_income"))), ratio),
        ("Asset Turnover", _ratio(col("revenue"), col("avg_assets"), _nz(col("revenue"))), ratio),
        ("Receivables Turnover", _ratio(col("revenue"), col("avg_receivables"), _nz(col("revenue"))), ratio),
        ("Interest Coverage", _ratio(oi, col("interest"), _nz(oi)), ratio),
        ("Current Ratio", _ratio(col("current_assets"), col("current_liabilities"), _nz(col("current_assets"))), ratio),
        (
            "Quick Ratio",
            _ratio(
                col("current_assets") - col("inventory"),
                col("current_liabilities"),
                _nz(col("current_assets")) & _nz(col("inventory")),
            ),
            ratio,
        ),
        ("Cash Ratio", _ratio(col("cash"), col("current_liabilities"), _nz(col("cash"))), ratio),
        ("Debt to Equity", _ratio(col("debt"), col("equity"), _nz(col("debt"))), ratio),
        ("Debt to Assets", _ratio(col("debt"), col("assets"), _nz(col("debt"))), ratio),
    ]
    cells = F.array(*[F.struct(F.lit(n).alias("item"), v.alias("value"), F.lit(t).alias("derived_tag")) for n, v, t in candidates])
    # Rounded once for all metrics: with a rounding in each, Spark's code for a period is too long for the JVM to compile.
    value = F.when(F.col("_m.item") == "Gross Profit", F.col("_m.value")).otherwise(round_half_even(F.col("_m.value"), 4))
    rows = c.select("symbol", "header", "period_date", "currency", F.explode(cells).alias("_m"))
    rows = rows.withColumn("_value", value).filter(is_finite(F.col("_value")))
    placement = metric_placement(spark, concept_map).select(
        F.col("metric").alias("_item"), "statement_type", "sort_order_item", "sort_order_metric"
    )
    gp_place = item_sort_orders(concept_map).filter(F.col("item") == "Gross Profit").select(
        F.col("item").alias("_item"),
        F.lit(INCOME).alias("statement_type"),
        "sort_order_item",
        F.lit(0).alias("sort_order_metric"),
    )
    places = F.broadcast(placement.unionByName(gp_place))
    return rows.join(places, F.col("_m.item") == places["_item"], "left").select(
        "symbol",
        "header",
        F.col("_m.item").alias("item"),
        F.col("_value").alias("value"),
        "period_date",
        "currency",
        F.coalesce(F.col("statement_type"), F.lit("Unknown")).alias("statement_type"),
        F.coalesce(F.col("sort_order_item"), F.lit(9999)).alias("sort_order_item"),
        F.coalesce(F.col("sort_order_metric"), F.lit(0)).alias("sort_order_metric"),
        F.col("_m.derived_tag").alias("derived_tag"),
    )
