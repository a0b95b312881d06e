"""Merge-on-read tables that support frequent streaming upserts without a full rewrite each time."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.lookup import filter_by_batch_keys
from tillhouse.schema import Table
from tillhouse.storage.warehouse import Warehouse


@dataclass(frozen=True)
class LiveTable:
    """A keyed table backed by a changelog, where ``table`` is a view of the latest row per key.

    After ``fold_after`` updates, the changelog is compacted to just those rows.
    """

    table: Table
    key: tuple[str, ...]
    fold_after: int = 100

    @property
    def log(self) -> Table:
        types = {**self.table.types, "revision": "bigint", "withdrawn": "boolean"}
        return Table(self.table.layer, f"{self.table.name}_log", types, key=self.key[0])

    def read(
        self,
        warehouse: Warehouse,
        touched_by: DataFrame | None = None,
        keys: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, applying any filters before the changelog is deduplicated.

        ``touched_by`` limits the result to rows that match it on the first key column. ``keys`` is a
        predicate on the key columns.
        """
        log_df = warehouse.read(self.log)
        if keys is not None:
            log_df = log_df.filter(keys)
        if touched_by is not None:
            log_df = filter_by_batch_keys(log_df, touched_by, self.key[0])
        return warehouse.spark.sql(self._current_rows("{log}"), log=log_df)

    def upsert(self, warehouse: Warehouse, changes_df: DataFrame, tag: str) -> None:
        """Upsert one row per changed key, idempotently per ``tag``. A row whose ``withdrawn`` is true deletes its key."""
        if "withdrawn" not in changes_df.columns:
            changes_df = changes_df.withColumn("withdrawn", lit(False))
        with warehouse.writing():
            revision = warehouse.listing(self.log).last + 1
            warehouse.append(
                {self.log: changes_df.withColumn("revision", lit(revision))}, tag
            )
            if revision >= self.fold_after:
                compacted_df = self.read(warehouse).withColumns(
                    {"revision": lit(0), "withdrawn": lit(False)}
                )
                warehouse.replace({self.log: compacted_df})
        self.declare(warehouse)

    def declare(self, warehouse: Warehouse) -> None:
        """Register the view in the SQL catalog."""
        if warehouse.catalog:
            warehouse.create(self.log)
            warehouse.catalog.declare_view(
                self.table, self._current_rows(warehouse.catalog.name(self.log))
            )

    def _current_rows(self, log_name: str) -> str:
        columns = ", ".join(f"latest.{name}" for name in self.table.types)
        latest_query = f"SELECT max_by(struct(*), revision) AS latest FROM {log_name} GROUP BY {', '.join(self.key)}"
        return f"SELECT {columns} FROM ({latest_query}) WHERE NOT latest.withdrawn"
