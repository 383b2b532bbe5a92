"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Paths created by ``materialize`` inside the current ``temporary_steps`` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("made")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, namespaced by application id."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{app_id}/{prefix}-{uuid4().hex}"


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless explicitly configured."""
    was_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if was_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def _materialize_to_parquet(made: list[str], rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = scratch_path(spark, "step")
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path)
    made.append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the checkpoint directory and read them back.

    This truncates the lineage like ``checkpoint``. In addition, downstream steps benefit from
    column pruning, Spark plans their joins with the actual size instead of an estimate, and
    upstream shuffle files are cleaned up immediately.
    """
    return _materialize_to_parquet(_scratch_paths.get([]), rows)


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete only the paths that ``materialize`` created inside the block.

    A result that depends on them must be written or collected inside the block, or passed to the
    yielded function, which materializes it in the enclosing scope so that it outlives the block.
    """
    materialize_in_outer_scope = partial(
        _materialize_to_parquet, _scratch_paths.get([])
    )
    created_paths: list[str] = []
    token = _scratch_paths.set(created_paths)
    try:
        yield materialize_in_outer_scope
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
