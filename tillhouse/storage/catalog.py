"""Registers the warehouse's directories as schemas and tables so they can be used from SQL."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import Table
from tillhouse.storage.location import Location


class Catalog:
    """The session catalog scoped to one warehouse. ``prefix`` avoids name collisions between warehouses."""

    def __init__(self, spark: SparkSession, prefix: str = "") -> None:
        self._spark = spark
        self._prefix = prefix

    def name(self, table: Table) -> str:
        return f"{self._prefix}{table}"

    def declare_layer(self, layer: str, folder: Location) -> None:
        schema = f"{self._prefix}{layer}"
        self._spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION :folder",
            {"folder": str(folder)},
        )
        registered_uri = unquote(self._spark.catalog.getDatabase(schema).locationUri)
        if str(Location(self._spark, registered_uri)) != str(folder):
            raise ValueError(
                f"schema {schema} belongs to {registered_uri}; choose another catalog prefix"
            )

    def declare_table(self, table: Table, folder: Location) -> None:
        """Create an external table at ``folder``, or update the location of an existing one."""
        name = self.name(table)
        sql_args = {"folder": str(folder)}
        if self._spark.catalog.tableExists(name):
            self._spark.sql(f"ALTER TABLE {name} SET LOCATION :folder", sql_args)
            self._spark.catalog.refreshTable(name)
            return
        columns = ", ".join(
            f"{column} {dtype}"
            + (f" DEFAULT {table.defaults[column]}" if column in table.defaults else "")
            for column, dtype in table.types.items()
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup true) LOCATION :folder",
            sql_args,
        )

    def declare_view(self, table: Table, query: str) -> None:
        self._spark.sql(f"CREATE VIEW IF NOT EXISTS {self.name(table)} AS {query}")

    def columns(self, table: Table) -> dict[str, str]:
        """Return the table's column names and types from the catalog."""
        return dict(self.read(table).dtypes)

    def read(self, table: Table) -> DataFrame:
        return self._spark.table(self.name(table))

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert by column name through SQL. Columns missing from ``df`` get the table's default values."""
        self._spark.sql(
            f"INSERT INTO {self.name(table)} BY NAME SELECT * FROM {{rows}}", rows=df
        )
