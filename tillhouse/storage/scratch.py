"""Storage for intermediate results that tolerates executor loss.

Results are either cached with their lineage intact or written under ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.location import Location


def create_scratch_dir(spark: SparkSession) -> Location:
    """Create an empty directory accessible to all executors. It is deleted when the application exits."""
    scratch_dir = _create_temp_dir(spark)
    scratch_dir.remove_on_exit()
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet. This gives the planner accurate sizes for choosing join strategies."""
    return _materialize_to_parquet(rows, create_scratch_dir(rows.sparkSession))


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up when the block exits so jobs that run every minute do not leak files."""
    temp_dir = _create_temp_dir(rows.sparkSession)
    try:
        yield _materialize_to_parquet(rows, temp_dir)
    finally:
        temp_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for reuse across actions, and unpersist it when the block exits."""
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def freeze_partitions(rows: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitioning and row order within each partition."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def _materialize_to_parquet(rows: DataFrame, output_dir: Location) -> DataFrame:
    path = str(output_dir / "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _create_temp_dir(spark: SparkSession) -> Location:
    temp_dir = Location(spark, f"{_get_shared_dir(spark)}/tillhouse-{uuid4().hex}")
    temp_dir.make_folder()
    return temp_dir


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        Location(spark, checkpoint_dir).remove_on_exit()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir
