"""Warehouse creation, and the two jobs that use its table definitions in the SQL catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct

from tillhouse.operators.joins import union_by_name
from tillhouse.schema import CORE_TABLES, FEED_TYPES, RAW, Table, conform_to_schema
from tillhouse.storage.warehouse import Warehouse


def create_core_tables(warehouse: Warehouse) -> None:
    """Create the three layers, the raw history and the five refined tables if they do not exist."""
    with warehouse.writing():
        warehouse.create(*CORE_TABLES)


def insert_with_default_timestamp(warehouse: Warehouse, df: DataFrame) -> None:
    """Insert feed rows into the raw history as is. The column default supplies the ingestion timestamp."""
    warehouse.insert(RAW, conform_to_schema(df, FEED_TYPES))


def describe_tables(
    warehouse: Warehouse, tables: Iterable[Table] = CORE_TABLES
) -> DataFrame:
    """Return one row per column defined in the catalog, with its table's row count."""

    def describe_table(table: Table) -> DataFrame:
        columns = [
            struct(
                lit(name).alias("column_name"),
                lit(index).alias("column_no"),
                lit(dtype).alias("data_type"),
            )
            for index, (name, dtype) in enumerate(
                warehouse.catalog.columns(table).items(), 1
            )
        ]
        row_count = warehouse.catalog.read(table).agg(count("*").alias("table_rows"))
        return row_count.select(
            lit(table.layer).alias("layer"),
            lit(table.name).alias("table_name"),
            inline(array(*columns)),
            "table_rows",
        )

    return union_by_name(map(describe_table, tables))
