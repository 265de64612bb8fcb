"""Spark session defaults and helpers for checkpointing, scratch storage, concurrent jobs and task serialization."""

from __future__ import annotations

import atexit
import pickle
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from modelmill.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# On small tables, boosting runs hundreds of very short Python tasks, and over TCP each waits for a delayed ACK.
# Unix domain sockets avoid this, but need short paths, which cluster container directories often exceed.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.python.unix.domain.socket.dir": "/tmp",
}

_SCRATCH_SCOPE: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. ``master`` defaults to the one set by spark-submit."""
    local = LOCAL_SETTINGS if master and _is_local(master) else {}
    builder = SparkSession.builder.appName("modelmill").config(
        map={**DEFAULT_SETTINGS, **local, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def checkpoint_folder(spark: SparkSession) -> Folder:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    Spark applies the setting automatically when a context starts. It is optional only in local mode; on a cluster the
    directory must outlive any executor.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir:
            if not _is_local(sc.master):
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="modelmill-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return Folder(spark, sc.getCheckpointDir())


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so that all downstream steps see the same rows."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique folder on shared storage for this application's intermediate results."""
    return (
        _SCRATCH_SCOPE.get() or checkpoint_folder(spark)
    ) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the ``with`` block."""
    with checkpoint_folder(spark).temporary("scratch") as folder:
        token = _SCRATCH_SCOPE.set(folder)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def run_concurrently(spark: SparkSession, func: Callable, items: Sequence) -> list:
    """Call ``func`` on a small number of items, one thread each, so that their Spark jobs run concurrently.

    If a call fails, the others still run to completion before its exception is raised.
    """
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


class PreserializedFunction:
    """Wrapper that pickles a function once, to avoid reserializing it for each of hundreds of jobs."""

    def __init__(self, func: Callable):
        self._function = func
        self._pickled = cloudpickle.dumps(func)

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
