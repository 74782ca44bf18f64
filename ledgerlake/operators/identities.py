"""Statement figures that follow from others: fill the gaps, and list what contradicts itself."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_finite

#: The first item of each line is the sum of the other two. Lower lines are tried first.
IDENTITIES = [
    ("Total Assets", "Total Liabilities", "Total Equity"),
    ("Total Borrowings", "Short-Term Borrowings", "Noncurrent Long-Term Debt"),
    ("Revenue", "Product Sales", "Service Sales"),
    ("Revenue", "Cost of Revenue", "Gross Profit"),
]
TOLERANCE = 0.01


def identity_fill(rows: DataFrame, identities: list[tuple[str, str, str]] = IDENTITIES, tolerance: float = TOLERANCE) -> DataFrame:
    """Per period, one row for each identity that supplied a figure or whose reported sides differ.

    While an identity lacks exactly one of its items, the first such one supplies it, and the figure then serves
    the others; so it ends after as many turns as there are identities. An identity that is complete without having
    supplied anything is in conflict when its sides differ by more than ``tolerance`` of the larger one; the
    row then gives the sum of the right side. ``rows`` has one value per item, header and currency.
    """
    items = sorted({i for identity in identities for i in identity})
    place = {item: n for n, item in enumerate(items)}
    wanted = rows.filter(F.col("item").isin(items) & is_finite(F.col("value")))
    known = wanted.groupBy("symbol", "header", "currency").agg(
        F.array(*[F.max(F.when(F.col("item") == i, F.col("value"))) for i in items]).alias("values")
    )

    def turn(state: Column, _: Column) -> Column:
        """Fills in the figure that the first identity with one gap supplies, if there is such a one."""
        fill = F.lit(None).cast("struct<identity:int,place:int,value:double>")
        for number, (total, *parts) in reversed(list(enumerate(identities, 1))):
            whole, a, b = (state["values"][place[i]] for i in (total, *parts))
            gap = F.when(whole.isNull(), place[total]).when(a.isNull(), place[parts[0]]).otherwise(place[parts[1]])
            value = F.when(whole.isNull(), a + b).otherwise(whole - F.coalesce(a, b))
            one = whole.isNull().cast("int") + a.isNull().cast("int") + b.isNull().cast("int") == 1
            supplied = F.struct(F.lit(number).alias("identity"), gap.cast("int").alias("place"), value.alias("value"))
            fill = F.when(one, supplied).otherwise(fill)
        return F.struct(state["values"].alias("values"), state["fills"].alias("fills"), fill.alias("fill"))

    def filled(state: Column, i: Column) -> Column:
        """One turn; the figure goes to its place among the values."""
        step = F.transform(F.array(turn(state, i)), lambda s: F.struct(
            F.when(s["fill"].isNull(), s["values"]).otherwise(
                F.transform(s["values"], lambda v, n: F.when(n == s["fill"]["place"], s["fill"]["value"]).otherwise(v))
            ).alias("values"),
            F.when(s["fill"].isNull(), s["fills"]).otherwise(F.array_append(s["fills"], s["fill"])).alias("fills"),
        ))
        return step[0]

    start = F.struct(F.col("values"), F.array().cast("array<struct<identity:int,place:int,value:double>>").alias("fills"))
    done = known.withColumn("state", F.aggregate(F.sequence(F.lit(1), F.lit(len(identities))), start, filled))
    fills = F.transform("state.fills", lambda f: F.struct(
        f["identity"].alias("identity"), F.lit("filled").alias("status"),
        F.element_at(F.array(*map(F.lit, items)), f["place"] + 1).alias("item"), f["value"].alias("value"),
    ))
    conflicts = []
    for number, (total, *parts) in enumerate(identities, 1):
        whole, a, b = (F.col("state.values")[place[i]] for i in (total, *parts))
        apart = F.abs(whole - (a + b)) > tolerance * F.greatest(F.abs(whole), F.abs(a + b))
        supplied = F.exists("state.fills", lambda f: f["identity"] == number)
        row = F.struct(F.lit(number).alias("identity"), F.lit("conflict").alias("status"), F.lit(total).alias("item"), (a + b).alias("value"))
        conflicts.append(F.when(apart & ~supplied, row))
    found = done.select("symbol", "header", "currency", F.explode(F.concat(fills, F.array_compact(F.array(*conflicts)))).alias("found"))
    return found.select("symbol", "header", "currency", "found.*")
