"""What was known when: each reported fact's values with the days on which they were in force.

Filings restate earlier figures. ``facts_as_known`` turns them into validity intervals, and ``known_on``
looks up what a reader of the filings knew on a given day, for back-tests free of hindsight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.numeric import is_finite
from ledgerlake.sources.filings import accepted_form, is_amendment, parse_iso_date

FACT = ["cik_code", "taxonomy", "concept", "unit", "start_date", "end_date"]


def facts_as_known(facts: DataFrame) -> DataFrame:
    """One row per fact and longest run of days with an unchanged value, ``valid_from`` to ``valid_to``.

    Facts come from report forms with a valid filing date and a finite value. Of rows filed on one day an
    amendment wins, then the largest accession, then the largest value. The last interval stays open (NULL).
    Each fact is first reduced to a row per filing date, map-side; its window holds only those.
    """
    usable = facts.filter(accepted_form(F.col("form")) & is_finite(F.col("val"))).select(
        *[F.upper("unit").alias(c) if c == "unit" else F.col(c) for c in FACT],
        parse_iso_date(F.col("filed")).alias("valid_from"),
        F.struct(is_amendment(F.col("form")).alias("amended"), "accn", "val").alias("row"),
    )
    filed = usable.filter("valid_from is not null").groupBy(*FACT, "valid_from").agg(F.max("row").alias("row"))
    in_time = Window.partitionBy(*FACT).orderBy("valid_from")
    changed = filed.withColumn("before", F.lag("row.val").over(in_time)).filter(~F.col("before").eqNullSafe(F.col("row.val")))
    until = F.date_sub(F.lead("valid_from").over(in_time), 1)
    return changed.select(*FACT, "valid_from", until.alias("valid_to"), F.col("row.val").alias("val"), F.col("row.accn").alias("accn"))


def known_on(history: DataFrame, days: DataFrame) -> DataFrame:
    """The facts in force on each (``cik_code``, ``day``) of ``days``: the interval join for back-tests.

    Intervals and days meet on the filer and the month, so that no interval is compared with days it
    cannot hold. An open interval reaches to the last day asked for.
    """
    asked = days.select("cik_code", "day").distinct()
    last = asked.groupBy("cik_code").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    month = F.trunc("day", "month")
    ranged = history.join(last, "cik_code").withColumns(
        {"first_day": F.greatest("first_day", "valid_from"), "last_day": F.least("last_day", "valid_to")}
    )
    months = F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month"))
    ranged = ranged.filter("first_day <= last_day").select(*history.columns, "first_day", "last_day", F.explode(months).alias("month"))
    met = ranged.join(asked.withColumn("month", month), ["cik_code", "month"])
    return met.filter(F.col("day").between(F.col("first_day"), F.col("last_day"))).select("day", *history.columns)
