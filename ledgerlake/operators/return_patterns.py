"""Patterns in daily log returns that need more than SQL: calm and turbulent stretches, and nearest companies.

Both run in Python tasks over whole series of returns. A series is bounded by the trading calendar, about 252 days a
year, and Spark spreads the symbols, or pairs of blocks of symbols, over the cluster.
"""

from __future__ import annotations

from math import ceil, log, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.prices import TRADING_DAYS

SHORTEST = 20
PENALTY = 3.0
TIE = 1e-9
NEIGHBOURS = 10
#: Symbols of a block; a task correlates the symbols of two blocks.
BLOCK = 512


def stretches(returns: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Starts of the consecutive stretches that describe the returns best, and their end.

    The cost of a stretch of m returns is m ln(variance) + ``penalty`` ln(n). The best cut of the returns from a day
    on follows from the best cuts of the days after it. Of cuts that cost the same, fewer stretches win, then
    the earlier first differing start.
    """
    n = len(returns)
    x = (returns - returns.mean()).astype(np.longdouble)
    total, squares = (np.r_[0, np.cumsum(v)] for v in (x, x * x))
    cost, parts, following = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        m = ends - start
        variance = (squares[ends] - squares[start]) / m - ((total[ends] - total[start]) / m) ** 2
        sums = m * np.log(np.maximum(variance, 1e-8)).astype(float) + penalty * log(n) + cost[ends]
        near = ends[sums <= sums.min() + TIE]
        best = near[np.argmin(parts[near])]
        cost[start], parts[start], following[start] = sums[best - start - shortest], parts[best] + 1, best
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def volatility_regimes(returns: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """One row per stretch of a symbol's ``log_return`` series, with its annualised volatility.

    Days without a return don't count; symbols with fewer than ``shortest`` returns have no stretch.
    """

    def cut(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("date")
        x, dates = frame["log_return"].to_numpy(), frame["date"].to_numpy()
        rows = []
        if len(x) >= shortest:
            cuts = stretches(x, shortest)
            for i, (a, b) in enumerate(zip(cuts, cuts[1:]), 1):
                rows.append((frame["symbol"].iat[0], i, dates[a], dates[b - 1], b - a, float(x[a:b].std(ddof=1)) * sqrt(TRADING_DAYS)))
        return pd.DataFrame(rows, columns=["symbol", "regime", "start_date", "end_date", "days", "volatility"])

    given = returns.filter("log_return is not null").select("symbol", "date", "log_return")
    # Few bytes but much computing: a fixed number of partitions keeps adaptive execution from merging them.
    given = given.repartition(int(returns.sparkSession.conf.get("spark.sql.shuffle.partitions")), "symbol")
    return given.groupBy("symbol").applyInPandas(cut, "symbol string, regime int, start_date date, end_date date, days int, volatility double")


def correlations(a: np.ndarray, b: np.ndarray, least_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson correlation of each row of ``a`` with each of ``b`` over the days that both have, and their number.

    Missing days are NaN. Pairs with too few common days, or without variance on them, get NaN.
    """
    (x, seen), (y, held) = ((np.nan_to_num(v - np.nanmean(v, axis=1, keepdims=True)), (~np.isnan(v)).astype(float)) for v in (a, b))
    days = seen @ held.T
    with np.errstate(invalid="ignore", divide="ignore"):
        sum_x, sum_y = x @ held.T, seen @ y.T
        square_x, square_y = (x * x) @ held.T, seen @ (y * y).T
        spread_x, spread_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    varies = (spread_x > 1e-12 * square_x) & (spread_y > 1e-12 * square_y)
    return np.where(varies & (days >= least_days), np.clip(found, -1, 1), np.nan), days.astype(np.int64)


def return_neighbours(returns: DataFrame, neighbours: int = NEIGHBOURS, least_days: int = TRADING_DAYS, block: int = BLOCK) -> DataFrame:
    """The symbols whose daily returns correlate most with each symbol's, closest first.

    Returns of different companies correlate too weakly for hashing to find the closest ones, so all are compared: symbols
    form blocks, a task multiplies the returns of two blocks, and only each symbol's best in the other block leave it.
    """
    given = returns.filter("log_return is not null")
    series = given.groupBy("symbol").agg(F.collect_list(F.unix_date("date")).alias("days"), F.collect_list("log_return").alias("returns"))
    blocks = max(1, ceil(given.select("symbol").distinct().count() / block))
    own, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    spread = series.select("*", own.cast("int").alias("own"), other.alias("other"))
    spread = spread.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")}).drop("other")

    def matrix(frame: pd.DataFrame, first: int, n: int) -> np.ndarray:
        out = np.full((len(frame), n), np.nan)
        for row, days, values in zip(out, frame["days"], frame["returns"]):
            row[np.asarray(days) - first] = values
        return out

    def best(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("symbol")
        first, last = min(map(min, frame["days"])), max(map(max, frame["days"]))
        sides = [frame[frame["own"] == frame[side].iat[0]] for side in ("one", "two")]
        if not len(sides[0]) or not len(sides[1]):
            return pd.DataFrame(columns=["symbol", "neighbour", "correlation", "common_days"])
        x, y = (matrix(side, first, last - first + 1) for side in sides)
        found, days = correlations(x, y, least_days)
        rows = []
        for mine, others, r, d in ((*sides, found, days), (*sides[::-1], found.T, days.T))[: 1 + (frame["one"].iat[0] != frame["two"].iat[0])]:
            names = others["symbol"].to_numpy()
            r = np.where(mine["symbol"].to_numpy()[:, None] == names, np.nan, r)
            order = np.argsort(-r, axis=1, kind="stable")[:, :neighbours]
            for symbol, near, values, common in zip(mine["symbol"], order, r, d):
                rows += [(symbol, names[i], values[i], common[i]) for i in near if not np.isnan(values[i])]
        return pd.DataFrame(rows, columns=["symbol", "neighbour", "correlation", "common_days"])

    found = spread.groupBy("one", "two").applyInPandas(best, "symbol string, neighbour string, correlation double, common_days int")
    position = F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("correlation").desc(), "neighbour"))
    ranked = found.withColumn("position", position).filter(F.col("position") <= neighbours)
    return ranked.select("symbol", "neighbour", "position", "correlation", "common_days")
