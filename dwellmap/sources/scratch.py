"""Intermediate results stored in the cluster's shared directory, so they survive executor loss."""

import logging
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from dwellmap.sources.filesystem import FileSystem
from dwellmap.sources.tables import write_partitioned

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

logger = logging.getLogger(__name__)

_scope: ContextVar[Callable[[SparkSession], str]] = ContextVar("scratch scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a single-machine session may leave it unset; it then gets a new temporary folder.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir() or ""
    shared_dir = spark.conf.get(CHECKPOINT_DIR, None) or current_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="dwellmap-")
    if not current_dir or urlsplit(shared_dir).path not in current_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path in the shared folder that does not exist yet, and lasts as long as the open scope."""
    return f"{_scope.get(shared_folder)(spark)}/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a dedicated scratch directory within the context and delete it on exit.

    Results that must outlive the scope must be written to a path allocated before entering it.
    The directory is resolved lazily, so a scope that requests no scratch path needs no shared
    directory.
    """
    get_parent_dir = _scope.get(shared_folder)
    get_scope_dir = cache(lambda: f"{get_parent_dir(spark)}/scope-{uuid4().hex}")
    token = _scope.set(lambda _: get_scope_dir())
    try:
        yield
    finally:
        _scope.reset(token)
        if get_scope_dir.cache_info().currsize:
            FileSystem(spark).discard(get_scope_dir())


def output_path(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if given; otherwise log and return a new path in the shared directory."""
    if output is None:
        output = scratch_path(spark, name)
        logger.warning("no output was given, so %s goes to %s", name, output)
    return output


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, truncating its lineage so later actions do not reparse logs."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table, by default in the shared directory, and read it back.

    Unlike a checkpoint, this gives the optimizer accurate size statistics. Iterative self-joins
    need them, because size estimates would otherwise be squared on every iteration.
    """
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    if partition_by:
        write_partitioned(df, path, partition_by)
    else:
        df.write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    return materialized_df.select(*df.columns) if partition_by else materialized_df


def new_shuffle_cleanup_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration that deletes shuffle files after each action.

    Otherwise shuffle files remain until garbage collection, and a chain of materialized steps
    needs disk space for all steps at once. Use :func:`materialize_for_session` to move DataFrames
    into and out of the session.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Application-level configs cannot be set at runtime, but both sessions already share them.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(SHUFFLE_CLEANUP, "true")
    return session


def materialize_for_session(
    target_session: SparkSession, df: DataFrame, path: str | None = None
) -> DataFrame:
    """Like :func:`materialize`, but read the table back in ``target_session``."""
    path = path or scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return target_session.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist one run's or batch's DataFrame for reuse within the context, and unpersist it on exit.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    try:
        yield df.persist()
    finally:
        df.unpersist()
