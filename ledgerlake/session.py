"""Where jobs keep what they write: checkpoints and stored tables.

On a cluster both live under the shared folder named by ``spark.checkpoint.dir``. A stored
table root can be set apart with ``spark.ledgerlake.store.dir``. Without a checkpoint folder they live
in the session's warehouse folder, which a cluster shares as well.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

STORE_CONF = "spark.ledgerlake.store.dir"
_STAGES: dict[int, tuple[DataFrame, str]] = {}
_PASSING: ContextVar[list[DataFrame] | None] = ContextVar("passing", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, by default one inside the session's warehouse folder.

    A cluster whose warehouse lies in a machine's own files has to name a shared folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not spark.sparkContext.master.startswith("local") and warehouse.startswith(("/", "file:")):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return f"{warehouse}/checkpoints"


def store_root(spark: SparkSession) -> str:
    """Root folder of the tables the jobs publish."""
    root = spark.conf.get(STORE_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_root(spark) + "/ledgerlake-store"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise ``df`` as Parquet in the shared checkpoint folder and continue from the files.

    Used at the few points where a pipeline fans out into many outputs, so that a lost executor
    does not replay the whole upstream plan, the plan stays small, and adaptive execution sees
    real sizes. One write and one read: unlike ``Dataset.checkpoint`` this computes ``df`` once.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/ledgerlake-stages/{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    stage = spark.read.parquet(path)
    _STAGES[id(stage)] = (stage, path)
    if _PASSING.get() is not None:
        _PASSING.get().append(stage)
    return stage


@contextmanager
def passing_stages() -> Iterator[list[DataFrame]]:
    """Deletes the stages written in its block when the block ends, but for those put into the list it gives.

    For jobs whose results are stored by then. What the block returns must not read a deleted stage.
    """
    written, kept = [], []
    outer = _PASSING.set(written)
    try:
        yield kept
    finally:
        _PASSING.reset(outer)
        for stage in written:
            if not any(stage is k for k in kept):
                drop_stage(stage)


def drop_stage(stage: DataFrame) -> None:
    """Delete the files of a stage that this session wrote and nothing will read again."""
    held, path = _STAGES.pop(id(stage), (None, None))
    if held is stage:
        sc = stage.sparkSession.sparkContext
        folder = sc._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(sc._jsc.hadoopConfiguration()).delete(folder, True)
