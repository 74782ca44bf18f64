"""Ranks of the members of one long linked list that is spread over the cluster.

In each turn every member tosses a coin, and a tail that follows a head is taken out: its neighbour steps
over it. About a quarter of the list goes in a turn, never two neighbours. What is left after a few turns
fits into a task of bounded size. Then those taken out get their ranks back in reverse order, each from
the member that followed it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.session import cut_lineage

#: Members of a list that one task ranks.
SHORT = 1 << 16


def _short_ranks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ranks a whole short list by pointer jumping."""
    if not (held := list(frames)):
        return
    held = pd.concat(held, ignore_index=True).sort_values("arc", ignore_index=True)
    arcs = np.r_[held["arc"].to_numpy(), np.iinfo(np.int64).max]
    end = len(held)
    follows = np.where(held["next"] == 0, end, np.searchsorted(arcs, held["next"]))
    after, follows = np.r_[held["steps"].to_numpy(), 0], np.r_[follows, end]
    while (follows != end).any():
        after, follows = after + after[follows], follows[follows]
    yield pd.DataFrame({"arc": arcs[:-1], "after": after[:-1]})


def steps_to_end(links: DataFrame, short: int = SHORT) -> DataFrame:
    """``arc`` and ``after``, how many members stand from it to the end of the list, itself included.

    ``links`` holds every member once, as a positive bigint ``arc``, with the ``next`` one, 0 at the end.
    """
    left, taken, turn = cut_lineage(links.select("arc", "next", F.lit(1).cast("bigint").alias("steps")), "list"), [], 0
    while left.count() > short:
        turn += 1

        def head(member: Column) -> Column:
            return F.xxhash64(member, F.lit(turn)) % 2 == 0

        heads = left.filter(head(F.col("arc")))
        tails = left.filter(~head(F.col("arc"))).select(*[F.col(c).alias(f"t_{c}") for c in left.columns])
        met = cut_lineage(heads.join(tails, F.col("next") == F.col("t_arc"), "full_outer"), "list")
        taken.append(met.filter("arc is not null and t_arc is not null").select("t_arc", "t_next", "t_steps"))
        none = F.lit(0).cast("bigint")
        steps = F.coalesce("steps", none) + F.coalesce("t_steps", none)
        left = met.select(F.coalesce("arc", "t_arc").alias("arc"), F.coalesce("t_next", "next").alias("next"), steps.alias("steps"))
    ranks = cut_lineage(left.repartition(1).mapInPandas(_short_ranks, "arc bigint, after bigint"), "list-ranks")
    for out in reversed(taken):
        back = out.join(ranks, F.col("t_next") == F.col("arc"), "left")
        after = F.col("t_steps") + F.coalesce("after", F.lit(0))
        ranks = ranks.union(cut_lineage(back.select(F.col("t_arc").alias("arc"), after.alias("after")), "list-ranks"))
    return ranks
