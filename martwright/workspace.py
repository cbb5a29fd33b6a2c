"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from martwright.session import is_single_machine, session_settings
from martwright.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Materializes a DataFrame as a table and returns a DataFrame that reads it.
MaterializeFn = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    Only single-machine sessions may leave it unset; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return sc.getCheckpointDir()


def make_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, preserving partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def with_parallelism(df: DataFrame, num_tasks: int, scan_tasks: int = 0) -> DataFrame:
    """Run an aggregation's file scans and shuffles with roughly ``num_tasks`` tasks or more.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partition
    count, so per-task hash tables grow with the input. ``repartition`` could set the task count,
    but would shuffle rows before partial aggregation. Instead, the aggregation is computed eagerly
    into a :func:`checkpoint`, whose partitioning the next step inherits. It stays lazy if one task
    per core, Spark's default target, is enough. Scans use ``scan_tasks`` if that is larger.
    """
    spark = df.sparkSession
    scan_tasks = max(scan_tasks, num_tasks)
    default_tasks = _get_default_task_count(spark)
    if scan_tasks <= default_tasks:
        return df
    settings = {
        "spark.sql.files.minPartitionNum": str(scan_tasks),
        "spark.sql.shuffle.partitions": str(max(num_tasks, default_tasks)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        return checkpoint(df)


def measure_max_scan_task_size(df: DataFrame, size_agg: Column, scan_tasks: int) -> int:
    """Return the maximum per-task value of ``size_agg`` in a :func:`with_parallelism` scan."""
    spark = df.sparkSession
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(scan_tasks, _get_default_task_count(spark))
        )
    }
    with session_settings(spark, settings):
        partition_sizes = df.groupBy(spark_partition_id()).agg(size_agg.alias("size"))
        return partition_sizes.agg(F.max("size")).first()[0] or 0


def get_task_count(df: DataFrame) -> int:
    """Return the task count of a checkpoint or file scan, or one per core if ``df`` is shuffled."""
    spark = df.sparkSession
    # AQE would run the shuffles to get the count. A DataFrame caches its plan, so inspect a copy.
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(_get_default_task_count(spark)),
    }
    with session_settings(spark, settings):
        return df.select("*").rdd.getNumPartitions()


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys``, preserving the task count set by :func:`with_parallelism`."""
    num_tasks = get_task_count(df)
    if num_tasks <= _get_default_task_count(df.sparkSession):
        return df.repartition(*keys)
    return df.repartition(num_tasks, *keys)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning and has a known size,
    which lets Spark decide whether to broadcast it. Iterative algorithms need this for state
    carried between iterations: a checkpoint retains the size estimate, which every join
    multiplies, until query planning is dominated by arithmetic on numbers with millions of digits.
    """
    return _write_and_read_back(df, make_temp_path(df.sparkSession, prefix))


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the ``with`` block exits."""
    shared_dir = get_shared_folder(df.sparkSession)
    with FileSystem(df.sparkSession, shared_dir).temporary_folder(
        shared_dir
    ) as temp_dir:
        yield _write_and_read_back(df, f"{temp_dir}/rows")


@contextmanager
def temporary_tables() -> Iterator[MaterializeFn]:
    """Yield a :func:`temporary_table` factory whose tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda df: stack.enter_context(temporary_table(df))


def _get_default_task_count(spark: SparkSession) -> int:
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
