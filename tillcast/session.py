"""Helpers for creating a SparkSession, reading library settings from it, and running concurrent jobs."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_CONF_PREFIX = "spark.tillcast."
_SHARED_DIR_LOCK = threading.Lock()

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"
_INPUT_BYTES_PER_PARTITION = 256 * 1024 * 1024
# Above this limit, tracking shuffle blocks costs more than letting tasks spill to disk.
_MAX_PARTITIONS = 32_000


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the session's Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the session's value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum size in bytes of a lookup table to broadcast.
BROADCAST_BYTES = Setting("spark.tillcast.broadcastBytes", 32 * 1024 * 1024)
# Maximum rows per group that a single task sorts, joins or writes.
TASK_ROWS = Setting("spark.tillcast.taskRows", 500_000)
# Maximum number of sketches or matrices merged into one result.
PARTIAL_RESULTS = Setting("spark.tillcast.partialResults", 10_000)
# Maximum number of a job's independent steps that run concurrently.
CONCURRENT_JOBS = Setting("spark.tillcast.concurrentJobs", 10)
# Maximum length of a feature vector passed to a model; 0 means unlimited.
MAX_SLOTS = Setting("spark.tillcast.maxSlots", 0)

_DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a call site for every column expression dominates planning time for wide queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Small enough for a 200-column batch to fit in the CPU cache.
    _READER_BATCH_SIZE_KEY: "512",
    # Reuse JIT-compiled generated code across slices of a wide table and jobs with the same initial stages.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str, master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs, although they run in any session.

    Omit ``master`` when using ``spark-submit``.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**_DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the number of shuffle partitions from the input size, unless already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None:
        num_partitions = min(input_bytes // _INPUT_BYTES_PER_PARTITION, _MAX_PARTITIONS)
        spark.conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


def configure_reader_batch_size(spark: SparkSession) -> None:
    """Set a Parquet reader batch size suited to wide tables, unless already configured."""
    if spark.conf.get(_READER_BATCH_SIZE_KEY, None) is None:
        spark.conf.set(
            _READER_BATCH_SIZE_KEY, _DEFAULT_SETTINGS[_READER_BATCH_SIZE_KEY]
        )


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same SparkContext and settings but isolated session state."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key.startswith(_CONF_PREFIX) or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Also makes sure that the session can checkpoint. Only a single-machine session may leave the setting
    unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SHARED_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tillcast-"))
    return configured_dir or sc.getCheckpointDir()


def run_concurrently(
    spark: SparkSession,
    steps: Iterable[Callable[[], Result]],
    max_workers: int | None = None,
) -> list[Result]:
    """Run independent steps in a thread pool so that their Spark jobs share the cluster, and return the results.

    Once a failure is detected, steps that have not started are cancelled.
    """
    # Wrap each step so that it inherits the caller's job group.
    thread_targets = [inheritable_thread_target(spark)(step) for step in steps]
    with ThreadPoolExecutor(max_workers or CONCURRENT_JOBS.of(spark)) as pool:
        return list(pool.map(lambda step: step(), thread_targets))
