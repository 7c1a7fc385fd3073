"""Working directories shared by all executors, and lineage truncation that survives executor loss."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from weirhouse.filesystem import FileSystem
from weirhouse.session import is_single_machine

_temp_step_dirs: ContextVar[list[tuple[FileSystem, str]] | None] = ContextVar(
    "temporary_steps", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a one-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_process_dir()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path for the files of a run."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def new_step_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path, registered for cleanup by the enclosing ``temporary_steps``, if any."""
    step_dir = new_run_dir(spark, purpose)
    if (step_dirs := _temp_step_dirs.get()) is not None:
        step_dirs.append((FileSystem(spark, step_dir), step_dir))
    return step_dir


def materialise(rows: DataFrame, purpose: str = "step") -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read them back, truncating the lineage.

    Unlike caching, this keeps the values stable when an executor is lost, lets later steps prune columns, and gives
    the optimizer the actual size of the result.
    """
    spark = rows.sparkSession
    step_dir = new_step_dir(spark, purpose)
    rows.write.parquet(step_dir)
    return spark.read.schema(rows.schema).parquet(step_dir)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete the tables that ``materialise`` created within this block or decorated function.

    Use this for work that writes out its results, so that a stream or nightly job does not fill the shared directory.
    """
    step_dirs = []
    token = _temp_step_dirs.set(step_dirs)
    try:
        yield
    finally:
        _temp_step_dirs.reset(token)
        for fs, step_dir in step_dirs:
            fs.remove(step_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a deterministic DataFrame across several actions and unpersist it on exit. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@functools.cache
def _get_process_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="weirhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
