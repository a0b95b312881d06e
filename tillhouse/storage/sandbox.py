"""A temporary warehouse for running a job against real tables without copying or modifying them."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.storage.listing import TableListing
from tillhouse.storage.location import Location
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.storage.warehouse import Warehouse


class Sandbox(Warehouse):
    """A warehouse seeded from the Parquet paths in ``start``. All writes go to a scratch directory.

    ``replaced`` lists the seed tables that were replaced in their source warehouse.
    """

    def __init__(
        self,
        spark: SparkSession,
        start: Mapping[Table, str | Location] | None = None,
        replaced: Collection[Table] = (),
    ) -> None:
        super().__init__(spark, create_scratch_dir(spark), catalog_prefix=None)
        self._start = {
            table: TableListing(Location(spark, path)).live_folders()
            for table, path in (start or {}).items()
        }
        self._replaced = replaced

    def read(self, table: Table) -> DataFrame:
        if not self._rests_on_start(table):
            return super().read(table)
        return self.read_folders(table, [*self._start[table], *self.loads(table)])

    def base(self, table: Table) -> list[str]:
        return (
            [folder.name for folder in self._start[table]]
            if self._rests_on_start(table)
            else super().base(table)
        )

    def was_replaced(self, table: Table) -> bool:
        return table in self._replaced or super().was_replaced(table)

    def _rests_on_start(self, table: Table) -> bool:
        return table in self._start and not self.version(table)
