"""Spark execution helpers: scratch directories, checkpointing, caching and parallelism."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from evenkeel.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_BROADCAST_ROWS = 1_000_000

_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="evenkeel-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the cluster's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def frozen(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize `frame` to temporary Parquet files, yield the copy and delete it on exit.

    Use for results that must not be recomputed after executor loss because they are expensive
    (model fits) or non-deterministic (newly assigned ids).
    """
    path = new_scratch_path(frame.sparkSession, "frozen")
    try:
        frame.write.parquet(path)
        yield frame.sparkSession.read.schema(frame.schema).parquet(path)
    finally:
        Folder(frame.sparkSession, path).remove()


@contextmanager
def session_default(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily set a session config value, unless it is already set."""
    was_unset = spark.conf.get(name, None) is None
    if was_unset:
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(name)


@contextmanager
def cached(frame: DataFrame, at_once: bool = True) -> Iterator[DataFrame]:
    """Cache `frame`, eagerly if `at_once` and lazily otherwise, and unpersist it on exit.

    Lost partitions are recomputed from lineage.
    """
    # Let AQE coalesce the cached plan; otherwise writes produce one file per shuffle partition.
    with session_default(frame.sparkSession, _COALESCE_CACHES, True):
        frame.persist()
    try:
        if at_once:
            frame.select().write.format("noop").mode("overwrite").save()
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently, and raise the first failure after all finish."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()


def broadcast_if_small(df: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint to a small DataFrame to avoid shuffling the large side of a join.

    Assumes narrow rows, and triggers a count unless `count` is given. Above `MAX_BROADCAST_ROWS`
    rows, `df` is returned unchanged.
    """
    count = df.count() if count is None else count
    return broadcast(df) if count <= MAX_BROADCAST_ROWS else df


def get_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, round-robin or by hash of `keys`.

    Use for compute-heavy steps such as model fits: AQE sizes partitions by bytes and would
    coalesce such a step into a few tasks.
    """
    return frame.repartition(get_parallelism(frame.sparkSession), *keys)
