"""How share prices moved around report filings, against the rest of the sector."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.text import normalize_cik, strip_ws
from ledgerlake.sources.filings import accepted_form, parse_iso_date

MOST_DAYS = 10


def filing_reaction(facts: DataFrame, companies: DataFrame, bars: DataFrame, most_days: int = MOST_DAYS) -> DataFrame:
    """Per company and filing day the move from the last close before it to the first one after it.

    Filings without a close within ``most_days`` on either side are left out. The sector's move is the median over its
    other companies with closes on the same two dates. Filings of a sector share their pairs of dates, so peers
    are gathered once for each pair; such a list holds at most the sector's companies.
    """
    listed = companies.select("symbol", normalize_cik(F.col("cik_code")).alias("cik_code"), strip_ws(F.col("sector")).alias("sector"))
    filed = facts.filter(accepted_form(F.col("form"))).select("cik_code", parse_iso_date(F.col("filed")).alias("filed")).distinct()
    filed = filed.filter("filed is not null").join(listed, "cik_code").select("symbol", "sector", "filed")
    closes = bars.filter("close > 0").select("symbol", "date", "close")

    # Closes and filings in one line of time; the nearest close on either side of a filing day is a running value.
    day = F.unix_date("day")
    back = Window.partitionBy("symbol").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    ahead = Window.partitionBy("symbol").orderBy(-day).rangeBetween(Window.unboundedPreceding, -1)
    bar = F.struct("date", "close")
    timeline = closes.select("symbol", F.col("date").alias("day"), bar.alias("bar"))
    timeline = timeline.unionByName(filed.withColumn("day", F.col("filed")), allowMissingColumns=True)
    near = timeline.withColumns({"before": F.max("bar").over(back), "after": F.min("bar").over(ahead)}).filter("filed is not null")
    near = near.filter((F.datediff("filed", "before.date") <= most_days) & (F.datediff("after.date", "filed") <= most_days))
    moves = near.select(
        "symbol",
        "sector",
        "filed",
        F.col("before.date").alias("before_date"),
        F.col("after.date").alias("after_date"),
        ((F.col("after.close") / F.col("before.close") - 1) * 100).alias("move_pct"),
    )

    span = ["sector", "before_date", "after_date"]
    peers = closes.join(listed.select("symbol", "sector").filter("sector != ''"), "symbol")
    first = peers.select("sector", "symbol", F.col("date").alias("before_date"), F.col("close").alias("first"))
    last = peers.select("symbol", F.col("date").alias("after_date"), F.col("close").alias("last"))
    moved = moves.select(*span).distinct().join(first, ["sector", "before_date"]).join(last, ["symbol", "after_date"])
    move = ((F.col("last") / F.col("first") - 1) * 100).alias("move")
    moved = moved.groupBy(*span).agg(F.sort_array(F.collect_list(F.struct(move, "symbol"))).alias("peers"))
    others = moves.join(moved, span, "left").withColumn("others", F.filter("peers", lambda p: p["symbol"] != F.col("symbol")))
    n = F.size("others")
    middle = [F.get("others", F.floor((n - i) / 2).cast("int"))["move"] for i in (1, 0)]
    median = F.when(n > 0, (middle[0] + middle[1]) / 2)
    found = others.withColumn("sector_move_pct", median)
    return found.select(
        "symbol", "filed", "before_date", "after_date", "move_pct", "sector_move_pct", (F.col("move_pct") - F.col("sector_move_pct")).alias("excess_pct")
    )
