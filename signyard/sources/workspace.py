"""Scratch storage in the cluster's shared directory, so intermediate data survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from signyard.sources.folders import ScratchFolder

_scoped_scratch: ContextVar[list[ScratchFolder] | None] = ContextVar(
    "scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="signyard-"))
    return sc.getCheckpointDir()


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder, deleted when the enclosing ``scratch_scope`` or application ends."""
    path = new_folder_path(spark, prefix)
    folder = ScratchFolder(spark, path)
    if (scope := _scoped_scratch.get()) is not None:
        scope.append(folder)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to a scratch Parquet table and read it back.

    This truncates lineage, survives executor loss and allows column pruning in downstream
    reads. The table is deleted when the enclosing ``scratch_scope`` or the application ends.
    """
    spark = df.sparkSession
    path = create_scratch_folder(spark, "scratch")
    df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running streams don't accumulate them."""
    folders: list[ScratchFolder] = []
    token = _scoped_scratch.set(folders)
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for folder in folders:
            folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small jobs can use idle task slots."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
