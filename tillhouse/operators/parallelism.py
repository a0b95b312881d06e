"""Helpers that increase parallelism where Spark would otherwise leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def ensure_min_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition the input across all cores, unless it already has more partitions than cores.

    One Parquet row group of compressed text can take minutes to parse, and is read by a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, unique_key) if df.rdd.getNumPartitions() <= cores else df
    )


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run each item's Spark jobs concurrently. A failure is raised only after all jobs have finished."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
