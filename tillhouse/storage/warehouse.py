"""Layered Parquet tables that are written to a staging directory and then published by a rename.

    <location>/<layer>/<table>/v000002/                    the current version (highest number)
    <location>/<layer>/<table>/v000002/load-000000007/     one append

A failed overwrite normally destroys the existing rows, and a failed append can leave an order
partially written. Here each write is atomic for readers. Small appends are compacted as they
accumulate, which keeps the directory count low. Superseded versions and compacted appends are left
in place so that running queries can finish; deleting them is left to a retention policy.
"""

import dataclasses
import logging
import math
import re
import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from os import PathLike
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, regexp_extract

from tillhouse.operators.parallelism import run_concurrently
from tillhouse.schema import (
    FEED_TYPES,
    LAYERS,
    Table,
    conform_to_schema,
    to_ddl,
    union_tables,
)
from tillhouse.storage.catalog import Catalog
from tillhouse.storage.lease import WriterLease
from tillhouse.storage.listing import TableListing, LoadDirectory
from tillhouse.storage.location import Location

logger = logging.getLogger(__name__)

DEFAULT_LEASE_WAIT_SECONDS = 600.0

# Compact a table after MERGE_AFTER uncompacted appends, rewriting at most MAX_MERGED_BYTES at a time.
MERGE_AFTER = 16
MAX_MERGED_BYTES = 1 << 30

_VERSION_PATTERN = re.compile(r"v(\d+)")
# Extra column in compacted files that records which append each row came from.
_ORIGIN_COLUMN = "_origin"


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table does not have the expected row count."""


@dataclasses.dataclass(frozen=True)
class WriteResult:
    """The rows stored by a write, read back from the output files, and their count."""

    rows: DataFrame
    count: int


class Warehouse:
    """Reads and writes the tables under one root location.

    Tables are also registered in the session catalog as ``<catalog_prefix><layer>.<table>``, unless the
    prefix is ``None``. A writer waits up to ``patience`` seconds to acquire the writer lease.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | PathLike | Location,
        catalog_prefix: str | None = "",
        patience: float = DEFAULT_LEASE_WAIT_SECONDS,
    ) -> None:
        self.spark = spark
        self.location = Location(spark, location)
        self.catalog = (
            None if catalog_prefix is None else Catalog(spark, catalog_prefix)
        )
        self._patience = patience
        self._leases: dict[tuple[int, bool], WriterLease] = {}
        self._listings: dict[bool, dict[Table, TableListing]] = {}

    @contextmanager
    def writing(self, landing: bool = False) -> Iterator[WriterLease]:
        """Hold the exclusive writer lease so that a job's reads are still valid when it publishes. Reentrant.

        The ``landing`` tables have a separate lease, so long-running jobs never block responses that cannot be
        fetched again. For the same reason, acquiring that lease has no timeout.
        """
        lease_key = threading.get_ident(), landing
        if lease_key in self._leases:
            yield self._leases[lease_key]
            return
        lease_dir, timeout = (
            ("_landing_writers", math.inf) if landing else ("_writers", self._patience)
        )
        with WriterLease(self.location / lease_dir, timeout) as lease:
            self._leases[lease_key], self._listings[landing] = lease, {}
            try:
                yield lease
            finally:
                del self._leases[lease_key], self._listings[landing]

    def create(self, *tables: Table) -> None:
        """Create the layers and the given tables if they do not exist."""
        for layer in LAYERS:
            (self.location / layer).make_folder()
            if self.catalog:
                self.catalog.declare_layer(layer, self.location / layer)
        for table in tables:
            self.listing(table).folder.make_folder()
        self._declare(tables)

    def folder(self, table: Table) -> Location:
        """Return the directory of the table's current version."""
        return self._version_folder(table, self.version(table))

    def version(self, table: Table) -> int:
        return max(self._versions(table), default=0)

    def was_replaced(self, table: Table) -> bool:
        """Return whether the table has ever been overwritten."""
        return self.version(table) > 0

    def listing(self, table: Table) -> TableListing:
        """Return the directory listing of the table's current version, cached while the writer lease is held."""
        cache = self._listings.get(table.landing, {})
        if table not in cache:
            cache.setdefault(table, TableListing(self.folder(table)))
        return cache[table]

    def base(self, table: Table) -> list[str]:
        """Return the names of the files and directories that hold the base (non-appended) rows."""
        return self.listing(table).base

    def loads(self, table: Table) -> list[Location]:
        """Return the directories that hold the rows appended to the current version, oldest first."""
        listing = self.listing(table)
        return listing.folders(listing.loads)

    def superseded(
        self, table: Table, streams_caught_up: bool = False
    ) -> list[Location]:
        """Return the obsolete directories. A landing table's appends stay in use until its streams have read them."""
        listing = self.listing(table)
        old_version_dirs = [
            self._version_folder(table, version)
            for version in self._versions(table)[:-1]
        ]
        retain_appends = table.landing and not streams_caught_up
        return old_version_dirs + listing.folders(
            load
            for load in sorted(listing.covered)
            if load.is_merged or not retain_appends
        )

    def read(self, table: Table) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. A missing table reads as empty."""
        listing = self.listing(table)
        return self.read_folders(
            table, listing.live_folders() if listing.live_names else []
        )

    def appended_after(self, table: Table, load_number: int) -> DataFrame:
        """Return the rows appended after ``load_number``, whether or not they have since been compacted."""
        loads = [load for load in self.listing(table).loads if load.last > load_number]
        is_newer = col(_ORIGIN_COLUMN).isNull() | (
            col(_ORIGIN_COLUMN) >= LoadDirectory(load_number + 1, load_number + 1).name
        )
        return self._read_loads(table, loads).filter(is_newer).drop(_ORIGIN_COLUMN)

    def read_together(
        self, tables: Iterable[Table], types: Mapping[str, str] = FEED_TYPES
    ) -> DataFrame:
        """Read several tables into one DataFrame using ``union_tables``."""
        return union_tables({table: self.read(table) for table in tables}, types)

    def read_folders(self, table: Table, directories: Sequence[Location]) -> DataFrame:
        if not directories:
            null_columns = ", ".join(
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in table.types.items()
            )
            return self.spark.sql(f"SELECT {null_columns} WHERE false")
        reader = self.spark.read.schema(to_ddl(table.types))
        return reader.parquet(*map(str, directories), recursiveFileLookup=True)

    def append(
        self, table_dfs: Mapping[Table, DataFrame], tag: str | None = None
    ) -> dict[Table, WriteResult]:
        """Append rows to tables, creating them if needed. Publish in the given order once all are staged.

        ``tag`` is an idempotency key: a retry with the same tag writes nothing and returns the original result.
        """
        with self.writing(_has_landing_table(table_dfs)):
            results = {
                table: previous
                for table in table_dfs
                if tag and (previous := self._tagged(table, tag))
            }
            with self._staged(
                {table: table_dfs[table] for table in table_dfs if table not in results}
            ) as staged:
                for table, (staged_dir, count) in staged.items():
                    published_dirs = (
                        [self._publish_load(table, staged_dir, tag)]
                        if count or tag
                        else []
                    )
                    results[table] = WriteResult(
                        self.read_folders(table, published_dirs), count
                    )
                    logger.info("appended %d rows to %s", count, table)
            self.merge_loads({table: self._piled_up(table) for table in table_dfs})
            return results

    def insert(self, table: Table, df: DataFrame) -> None:
        """Insert through the SQL catalog, which applies column defaults. This write is not staged."""
        with self.writing(table.landing):
            self.create(table)
            self.catalog.declare_table(table, self.folder(table))
            try:
                self.catalog.insert(table, df)
            finally:
                del self._listings[table.landing][table]
                self._declare([table])

    def replace(
        self,
        table_dfs: Mapping[Table, DataFrame],
        expected_rows: Mapping[Table, int] | None = None,
        clustered: bool = False,
    ) -> dict[Table, WriteResult]:
        """Overwrite tables. Nothing is published unless all are staged and match ``expected_rows``, where given.

        ``clustered`` sorts each table by its key into evenly sized files.
        """
        with self._staged(table_dfs, expected_rows, clustered) as staged:
            for table, (staged_dir, count) in staged.items():
                if last_tagged := self.listing(table).last_tagged:
                    (
                        staged_dir / LoadDirectory(0, 0, last_tagged.tag).name
                    ).make_folder()
                staged_dir.move_to(self._version_folder(table, self.version(table) + 1))
                del self._listings[table.landing][table]
                logger.info("replaced %s with %d rows", table, count)
            return {
                table: WriteResult(self.read(table), count)
                for table, (_, count) in staged.items()
            }

    def merge_loads(
        self, latest_loads: Mapping[Table, Sequence[LoadDirectory]]
    ) -> None:
        """Compact the given latest loads of each table into one directory, sorted by key. The data is unchanged."""
        to_compact = {
            _with_origin_column(table): loads
            for table, loads in latest_loads.items()
            if loads
        }
        if not to_compact:
            return
        origin = coalesce(
            _ORIGIN_COLUMN,
            regexp_extract("_metadata.file_path", r".*/(load-[^/]+)/", 1),
        )
        table_dfs = {
            table: self._read_loads(table, loads).withColumn(_ORIGIN_COLUMN, origin)
            for table, loads in to_compact.items()
        }
        row_counts = run_concurrently(
            self.spark, lambda table: table_dfs[table].count(), table_dfs
        )
        with self._staged(table_dfs, row_counts, clustered=True) as staged:
            for table, (staged_dir, _) in staged.items():
                tag = next(
                    (load.tag for load in reversed(to_compact[table]) if load.tag), None
                )
                self._publish_load(
                    table, staged_dir, tag, first=to_compact[table][0].first
                )

    @contextmanager
    def _staged(
        self,
        table_dfs: Mapping[Table, DataFrame],
        expected_rows: Mapping[Table, int] | None = None,
        clustered: bool = False,
    ) -> Iterator[dict[Table, tuple[Location, int]]]:
        """Write the tables concurrently to a new staging directory and yield each one's location and row count."""
        staging_root = self.location / f"_staging/{uuid4().hex}"

        def stage_table(table: Table) -> tuple[Location, int]:
            staged_dir = staging_root / str(table)
            partition_columns = [
                expr(expression).alias(name)
                for name, expression in table.divided_by.items()
            ]
            df = conform_to_schema(table_dfs[table], table.types).select(
                "*", *partition_columns
            )
            if clustered:
                # Sorting by the row hash lets a skewed key span multiple files.
                df = df.orderBy(
                    *table.divided_by, *filter(None, [table.key]), F.hash(*table.types)
                )
            df.write.parquet(str(staged_dir), partitionBy=list(table.divided_by))
            # Counting reads only the Parquet footers and verifies that the files can be opened.
            count = self.read_folders(table, [staged_dir]).count()
            if count != (expected := (expected_rows or {}).get(table, count)):
                raise RowCountMismatchError(
                    f"{table} should have {expected} rows, but {count} were written"
                )
            return staged_dir, count

        with self.writing(_has_landing_table(table_dfs)) as lease:
            self.create(*table_dfs)
            try:
                staged = run_concurrently(self.spark, stage_table, table_dfs)
                lease.confirm()
                yield staged
            finally:
                staging_root.remove()
                self._declare(table_dfs)

    def _declare(self, tables: Iterable[Table]) -> None:
        for table in tables if self.catalog else ():
            listing = self.listing(table)
            live_path = (
                listing.folder / f"{{{','.join(listing.live_names)}}}"
                if listing.covered
                else listing.folder
            )
            self.catalog.declare_table(table, live_path)

    def _read_loads(self, table: Table, loads: Sequence[LoadDirectory]) -> DataFrame:
        return self.read_folders(
            _with_origin_column(table), self.listing(table).folders(loads)
        )

    def _piled_up(self, table: Table) -> list[LoadDirectory]:
        listing = self.listing(table)
        latest_loads = listing.loads[-MERGE_AFTER:]
        if len(latest_loads) < MERGE_AFTER or any(
            load.is_merged for load in latest_loads
        ):
            return []
        return listing.worth_merging(0, MAX_MERGED_BYTES)

    def _publish_load(
        self,
        table: Table,
        staged_dir: Location,
        tag: str | None,
        first: int | None = None,
    ) -> Location:
        listing = self.listing(table)
        load = LoadDirectory(
            listing.last + 1 if first is None else first, listing.last + 1, tag
        )
        staged_dir.move_to(listing.folder / load.name)
        listing.add(load)
        return listing.folder / load.name

    def _tagged(self, table: Table, tag: str) -> WriteResult | None:
        """Return the table's latest tagged append if it matches ``tag``, even after a compaction or overwrite.

        An overwrite preserves only the tag. The rows are then read from the superseded version while it is retained.
        """
        last_tagged = self.listing(table).last_tagged
        if not last_tagged or last_tagged.tag != tag:
            return None
        df = self.read_folders(table, [])
        for version in reversed(self._versions(table)):
            listing = TableListing(self._version_folder(table, version))
            if loads := [
                load for load in listing.loads if load.tag == tag and load.last
            ]:
                matches_tag = col(_ORIGIN_COLUMN).isNull() | col(
                    _ORIGIN_COLUMN
                ).endswith(f"-{tag}")
                df = (
                    self.read_folders(
                        _with_origin_column(table), listing.folders(loads)
                    )
                    .filter(matches_tag)
                    .drop(_ORIGIN_COLUMN)
                )
                break
        return WriteResult(df, df.count())

    def _versions(self, table: Table) -> list[int]:
        names = (self.location / f"{table.layer}/{table.name}").names()
        return sorted(
            int(match[1]) for match in map(_VERSION_PATTERN.fullmatch, names) if match
        )

    def _version_folder(self, table: Table, version: int) -> Location:
        return self.location / f"{table.layer}/{table.name}/v{version:06d}"


def _has_landing_table(tables: Iterable[Table]) -> bool:
    return any(table.landing for table in tables)


def _with_origin_column(table: Table) -> Table:
    return dataclasses.replace(table, types={**table.types, _ORIGIN_COLUMN: "string"})
