"""Session set-up, shared scratch space and concurrent Spark actions."""

from __future__ import annotations

import json
import os
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import reduce, wraps
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# No result depends on these; the jobs run on any session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sketches are kept for a few hundred groups, which need no sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # A warehouse build generates far more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression triples plan-building time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SCOPED_SCRATCH_DIR: ContextVar[str | None] = ContextVar("own_scratch", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. Leave ``master`` to ``spark-submit``."""
    builder = SparkSession.builder.appName("tallyhouse")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """The optimizer's estimate of a frame's size, which costs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def input_bytes(rows: DataFrame) -> int:
    """The size of the tables that a frame reads, as far as known. Joins don't inflate it."""
    unknown = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(n).stats().sizeInBytes())) for n in range(leaves.size())
    )
    return sum(size for size in sizes if size < unknown)


@contextmanager
def session_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Apply settings within a block, and afterwards leave the session exactly as it was."""
    before = spark.conf.getAll
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key in conf:
            if key in before:
                spark.conf.set(key, before[key])
            else:
                spark.conf.unset(key)


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used, in the shared folder that ``spark.checkpoint.dir`` names.

    A cluster must have that setting. A session on one machine may do without: it uses the folder in
    the environment variable ``TALLYHOUSE_SCRATCH``, or else its SQL warehouse folder.
    """
    if own := _SCOPED_SCRATCH_DIR.get():
        return f"{own}/{label}-{uuid.uuid4().hex}"
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = os.environ.get("TALLYHOUSE_SCRATCH") or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{root.rstrip('/')}/tallyhouse/{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Within the block, this thread's scratch tables go to a new folder, removed at its end."""
    parent, _, name = scratch_path(spark, "passing").rpartition("/")
    folder = Folder(spark, parent)
    folder.make(name)
    token = _SCOPED_SCRATCH_DIR.set(folder.path(name))
    try:
        yield
    finally:
        _SCOPED_SCRATCH_DIR.reset(token)
        folder.remove(name)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Compute ``rows`` once into shared scratch space and read them back.

    Unlike a cache, the written table outlives lost executors, lets each reader prune
    columns and tells the optimizer its true size.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """A few configuration rows as a DataFrame that needs no Python worker to be read."""
    records = F.from_json(
        F.lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column that a frame lacks is null there."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item side by side, so small jobs don't leave the cluster idle.

    All actions end before the first failure is raised.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run different Spark actions side by side and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def computed_once(compute: Callable[[Any], Result]) -> property:
    """A cached property that concurrent threads wait for instead of computing it again."""
    value = f"_{compute.__name__}_value"
    lock = f"_{compute.__name__}_lock"

    @wraps(compute)
    def get(owner: Any) -> Result:
        state = vars(owner)
        with state.setdefault(lock, threading.Lock()):
            if value not in state:
                state[value] = compute(owner)
        return state[value]

    return property(get)
