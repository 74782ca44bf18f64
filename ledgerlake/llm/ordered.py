"""Row numbers and running totals over a whole table in one global order.

The table is cut into sorted ranges, every task runs through its own range, and the driver links the
ranges from one summary row each. No group has to fit into a task, however many of the rows it holds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from ledgerlake.session import cut_lineage

#: How a total is carried on, in numpy and in Spark, and how an earlier part is taken out of it.
OPERATIONS = {
    "sum": (np.add, np.subtract, lambda a, b: a + b),
    "xor": (np.bitwise_xor, np.bitwise_xor, lambda a, b: a.bitwiseXOR(b)),
}


def _scan(by: Sequence[str], totals: dict[str, str]):
    """Numbers the rows of one sorted range and runs up their totals, group by group."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen, last, head = TaskContext.get().partitionId(), 0, None, True
        place, carried = 0, dict.fromkeys(totals, 0)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = [a for c in by for a in (pc.fill_null(batch[c], 0), pc.is_null(batch[c]))]
            keys = [k.to_numpy(zero_copy_only=False) for k in keys]
            starts = np.zeros(n, bool)
            for k in keys:
                starts[1:] |= k[1:] != k[:-1]
            starts[0] = last is not None and last != [k[0] for k in keys]
            in_head = head & ~np.logical_or.accumulate(starts)
            index = np.arange(n)
            first = np.maximum.accumulate(np.where(starts, index, -1))
            goes_on = first < 0
            places = index - first + np.where(goes_on, place, 1)
            out = {c: batch[c] for c in batch.schema.names}
            for c, kind in totals.items():
                add, remove, _ = OPERATIONS[kind]
                run = add.accumulate(batch[c].to_numpy(zero_copy_only=False))
                before = np.where(first > 0, run[first - 1], 0)
                run = np.where(goes_on, add(run, carried[c]), remove(run, before))
                out[c], carried[c] = pa.array(run), run[-1]
            out |= {"_part": pa.array(np.full(n, part)), "_at": pa.array(index + seen), "_head": pa.array(in_head), "place": pa.array(places)}
            seen, last, head, place = seen + n, [k[-1] for k in keys], bool(in_head[-1]), places[-1]
            yield pa.RecordBatch.from_pydict(out)

    return apply


def numbered(rows: DataFrame, order: Sequence[Column], by: Sequence[str] = (), **totals: str) -> DataFrame:
    """Adds ``number``, a row's number in the given order, and ``place``, its number in its group; both start at 1.

    ``by`` names the numeric columns of a group, which have to lead the order. Each bigint column in
    ``totals`` (``sum`` or ``xor``) becomes its total over the group's rows up to this one; it holds no NULL.
    """
    added = [StructField(c, LongType()) for c in ("_part", "_at")] + [StructField("_head", BooleanType()), StructField("place", LongType())]
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    done = cut_lineage(ranged.mapInArrow(_scan(by, totals), StructType([*rows.schema.fields, *added])), "numbered")
    tail = F.struct("place", *totals)
    group = F.struct(F.lit(0), *by)
    ends = done.groupBy("_part").agg(
        F.count("*").alias("rows"),
        F.min_by(group, "_at").alias("first"),
        F.max_by(group, "_at").alias("last"),
        F.max_by(tail, "_at").alias("tail"),
        F.bool_and("_head").alias("whole"),
    )
    offsets, before, last, tail_so_far = [], 0, None, None
    for end in sorted(ends.collect(), key=lambda e: e["_part"]):
        carry = tail_so_far if end["first"] == last else [0] * (1 + len(totals))
        offsets.append((end["_part"], before, *carry))
        tail_so_far = list(end["tail"])
        if end["whole"]:
            joined = [np.add, *[OPERATIONS[kind][0] for kind in totals.values()]]
            tail_so_far = [int(add(np.int64(a), np.int64(b))) for add, a, b in zip(joined, tail_so_far, carry)]
        before, last = before + end["rows"], end["last"]
    names = ["_rows", "_place", *[f"_carry_{c}" for c in totals]]
    links = rows.sparkSession.createDataFrame(offsets, ", ".join(f"{c} bigint" for c in ["_part", *names]))
    linked = done.join(F.broadcast(links), "_part")

    def carried(column: str, carry: str, kind: str) -> Column:
        return F.when(F.col("_head"), OPERATIONS[kind][2](F.col(column), F.col(carry))).otherwise(F.col(column)).alias(column)

    return linked.select(
        *[carried(c, f"_carry_{c}", totals[c]) if c in totals else F.col(c) for c in rows.columns],
        (F.col("_rows") + F.col("_at") + 1).alias("number"),
        carried("place", "_place", "sum"),
    )
