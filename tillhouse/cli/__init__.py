"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.cli.arguments import parse_arguments
from tillhouse.session import get_spark_session
from tillhouse.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = spark or get_spark_session(f"tillhouse {args.command}", args.settings)
    args.run(Warehouse(spark, args.warehouse, args.catalog_prefix, args.wait), args)
