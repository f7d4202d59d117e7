"""SparkSession setup and the tuning settings that operators read from the session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SLICE_ROWS_SETTING = "spark.tillbook.sliceRows"
_DEFAULT_SLICE_ROWS = 5_000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The jobs add no artifacts. A per-session class loader would make a remote call for every
    # codegen class lookup and prevent sessions from sharing compiled classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. `master` defaults to spark-submit's."""
    builder = SparkSession.builder.appName("tillbook").config(
        map=_SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_stateful_session(
    spark: SparkSession, state_partitions: int | None = None
) -> SparkSession:
    """Clone the session for stateful streaming, defaulting to the RocksDB state store.

    The partition count is fixed when a checkpoint is created, so size `state_partitions` for the
    expected state growth. It defaults to the session's shuffle partitions.
    """
    session = spark.newSession()
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER
    } | spark.conf.getAll
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    for name, value in settings.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps in parallel threads so small Spark jobs don't block each other.

    Waits for all steps, then returns their results or raises the first error in argument order.
    """
    targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]


def get_slice_rows(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a skewed key across multiple tasks."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
