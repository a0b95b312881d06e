"""Access to the data folder that the named queries read from.

The folder stores each stage of the feed as ``feed_<stage>.parquet``. It is either a warehouse itself
or contains copies of the warehouse tables as ``<layer>_<table>.parquet``.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import (
    BATCH_TYPES,
    ERASURE_REQUEST_TYPES,
    EXPORT_TYPES,
    RESPONSE_TYPES,
    TEXT_TYPES,
    Entity,
    Table,
    to_ddl,
)
from tillhouse.storage.listing import TableListing
from tillhouse.storage.location import Location
from tillhouse.storage.refined import deduplicate_entity
from tillhouse.storage.sandbox import Sandbox
from tillhouse.storage.warehouse import Warehouse


class Dataset:
    """Read-only access to a data folder. Each table is read with its declared schema."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._warehouse = Warehouse(spark, folder, catalog_prefix=None)

    def responses(self) -> DataFrame:
        """Read the recorded HTTP responses from the shops' endpoints."""
        return self._read("feed_responses", RESPONSE_TYPES)

    def text_records(self) -> DataFrame:
        """Read records that have been parsed into string fields but not yet cast."""
        return self._read("feed_text", TEXT_TYPES)

    def batches(self) -> DataFrame:
        """Read typed rows staged for loading. Rows with the same ``received_at`` form one batch."""
        return self._read("feed_batches", BATCH_TYPES)

    def exports(self) -> DataFrame:
        """Read typed full exports. Rows with the same ``exported_at`` form one export."""
        return self._read("feed_snapshots", EXPORT_TYPES)

    def erasure_requests(self) -> DataFrame:
        """Read customers' requests to erase their personal data."""
        return self._read("erasure_requests", ERASURE_REQUEST_TYPES)

    def table(self, table: Table) -> DataFrame:
        return self._warehouse.read_folders(
            table, TableListing(self._location_of(table)).live_folders()
        )

    def refined(self, entity: Entity) -> DataFrame:
        """Read an entity's refined table, deduplicating it if it has been rebuilt."""
        df = self.table(entity.refined)
        return (
            deduplicate_entity(entity, df)
            if self._warehouse.was_replaced(entity.refined)
            else df
        )

    def sandbox(self, *tables: Table) -> Sandbox:
        """Create a temporary warehouse seeded with this folder's data for the given tables."""
        replaced_tables = [
            table for table in tables if self._warehouse.was_replaced(table)
        ]
        return Sandbox(
            self._spark,
            {table: self._location_of(table) for table in tables},
            replaced_tables,
        )

    def _read(self, name: str, types: Mapping[str, str]) -> DataFrame:
        return self._spark.read.schema(to_ddl(types)).parquet(
            str(self._warehouse.location / f"{name}.parquet")
        )

    def _location_of(self, table: Table) -> Location:
        table_folder = self._warehouse.folder(table)
        return (
            table_folder
            if table_folder.exists()
            else self._warehouse.location / f"{table.layer}_{table.name}.parquet"
        )
