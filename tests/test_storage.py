import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.harness import values
from tests.made_up import BASE_TIME, make_df, line
from tillhouse.plans.bootstrap import create_core_tables, insert_with_default_timestamp
from tillhouse.plans.queries import default_ingestion_time
from tillhouse.schema import LAYERS, RAW, Table
from tillhouse.sources.dataset import Dataset
from tillhouse.storage import bookmarks, lease
from tillhouse.storage.lease import WarehouseBusyError, WriterLease
from tillhouse.storage.location import Location
from tillhouse.storage.sandbox import Sandbox
from tillhouse.storage.scratch import create_scratch_dir
from tillhouse.storage.warehouse import RowCountMismatchError, Warehouse

RAW_NUMBERS = Table("raw", "numbers", {"id": "bigint"})
REFINED_NUMBERS = Table("refined", "numbers", {"id": "bigint"})


@pytest.mark.parametrize("write", [Warehouse.append, Warehouse.replace])
def test_failed_multi_table_write_leaves_all_tables_unchanged(spark, warehouse, write):
    warehouse.replace({RAW_NUMBERS: spark.range(2), REFINED_NUMBERS: spark.range(2)})
    failing_df = spark.range(9).filter(assert_true(col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        write(warehouse, {RAW_NUMBERS: spark.range(5), REFINED_NUMBERS: failing_df})
    assert (
        values(warehouse.read(RAW_NUMBERS), "id")
        == values(warehouse.read(REFINED_NUMBERS), "id")
        == [0, 1]
    )
    assert (warehouse.location / "_staging").names() == []


def test_replace_with_row_count_mismatch_is_not_committed(spark, warehouse):
    warehouse.append({RAW_NUMBERS: spark.range(2)})
    with pytest.raises(RowCountMismatchError):
        warehouse.replace({RAW_NUMBERS: spark.range(1)}, expected_rows={RAW_NUMBERS: 2})
    assert values(warehouse.read(RAW_NUMBERS), "id") == [0, 1]


def test_read_snapshot_is_isolated_from_later_writes(spark, warehouse):
    warehouse.append({RAW_NUMBERS: spark.range(2)})
    snapshot_df = warehouse.read(RAW_NUMBERS)
    warehouse.append({RAW_NUMBERS: snapshot_df})
    warehouse.replace({RAW_NUMBERS: warehouse.read(RAW_NUMBERS).filter("id = 1")})
    assert values(snapshot_df, "id") == [0, 1]
    assert values(warehouse.read(RAW_NUMBERS), "id") == [1, 1]
    assert len(warehouse.superseded(RAW_NUMBERS)) == 1


def test_tagged_append_is_idempotent_even_after_rewrite(spark, warehouse):
    warehouse.append({RAW_NUMBERS: spark.range(2)}, tag="first")
    warehouse.replace({RAW_NUMBERS: warehouse.read(RAW_NUMBERS)})
    retry_result = warehouse.append({RAW_NUMBERS: spark.range(9)}, tag="first")[
        RAW_NUMBERS
    ]
    warehouse.append({RAW_NUMBERS: spark.range(1)}, tag="second")
    assert (values(retry_result.rows, "id"), retry_result.count) == ([0, 1], 2)
    assert values(warehouse.read(RAW_NUMBERS), "id") == [0, 0, 1]


def test_catalog_table_reflects_each_write(spark, catalogued):
    for write, expected in [
        (catalogued.append, 2),
        (catalogued.append, 4),
        (catalogued.replace, 2),
    ]:
        write({RAW_NUMBERS: spark.range(2)})
        assert spark.table(catalogued.catalog.name(RAW_NUMBERS)).count() == expected


def test_two_warehouses_cannot_share_catalog_prefix(spark, tmp_path):
    create_core_tables(Warehouse(spark, tmp_path / "one", "shared_"))
    assert all(spark.catalog.databaseExists(f"shared_{layer}") for layer in LAYERS)
    with pytest.raises(ValueError, match="another catalog prefix"):
        create_core_tables(Warehouse(spark, tmp_path / "two", "shared_"))


def test_raw_insert_assigns_same_utc_timestamp_to_all_rows(spark, catalogued):
    catalogued.append({RAW: make_df(spark, [line(1)], RAW.types)})
    start_time = datetime.now(UTC)
    insert_with_default_timestamp(
        catalogued, make_df(spark, [line(1), line(None), line(2)]).repartition(3)
    )
    explicit_timestamp, *default_timestamps = values(
        catalogued.read(RAW), "datetime_ingestion"
    )
    assert explicit_timestamp == BASE_TIME
    assert len(default_timestamps) == 3 and len(set(default_timestamps)) == 1
    assert start_time <= default_timestamps[0].replace(tzinfo=UTC) <= datetime.now(UTC)


def test_default_timestamp_applies_to_exactly_the_pending_batches(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    timestamps_df = default_ingestion_time(spark, awkward_data)
    existing_counts = values(dataset.table(RAW).groupBy("datetime_ingestion").count())
    assert values(timestamps_df, "supplied_at", "n_rows") == [
        *existing_counts,
        (None, dataset.batches().count()),
    ]


def test_read_since_bookmark_returns_only_later_appends(spark, warehouse):
    warehouse.append({RAW_NUMBERS: spark.range(2)})
    assert (
        bookmarks.read_since_bookmark(warehouse, RAW_NUMBERS, REFINED_NUMBERS) is None
    )
    bookmarks.update_bookmark(warehouse, RAW_NUMBERS, REFINED_NUMBERS)
    assert bookmarks.read_since_bookmark(
        warehouse, RAW_NUMBERS, REFINED_NUMBERS
    ).isEmpty()
    warehouse.append({RAW_NUMBERS: spark.range(5, 6)})
    warehouse.append({RAW_NUMBERS: spark.range(6, 7)})
    assert values(
        bookmarks.read_since_bookmark(warehouse, RAW_NUMBERS, REFINED_NUMBERS), "id"
    ) == [5, 6]


@pytest.mark.parametrize(
    "change",
    [
        lambda warehouse, df: warehouse.replace({RAW_NUMBERS: df}),
        lambda warehouse, df: warehouse.replace({REFINED_NUMBERS: df}),
        lambda warehouse, df: warehouse.catalog.insert(RAW_NUMBERS, df),
    ],
    ids=["source replaced", "derived table replaced", "sql insert"],
)
def test_replace_or_sql_insert_invalidates_bookmark(spark, catalogued, change):
    catalogued.append({RAW_NUMBERS: spark.range(2)})
    bookmarks.update_bookmark(catalogued, RAW_NUMBERS, REFINED_NUMBERS)
    change(catalogued, spark.range(1))
    assert (
        bookmarks.read_since_bookmark(catalogued, RAW_NUMBERS, REFINED_NUMBERS) is None
    )


def test_sandbox_reads_source_tables_without_modifying_them(spark, warehouse):
    warehouse.append({RAW_NUMBERS: spark.range(2)})
    sandbox = Sandbox(spark, {RAW_NUMBERS: warehouse.folder(RAW_NUMBERS)})
    sandbox.append({RAW_NUMBERS: spark.range(1)})
    assert values(sandbox.read(RAW_NUMBERS), "id") == [0, 0, 1]
    sandbox.replace({RAW_NUMBERS: spark.range(7, 8)})
    assert values(sandbox.read(RAW_NUMBERS), "id") == [7]
    assert values(warehouse.read(RAW_NUMBERS), "id") == [0, 1]


def test_concurrent_writer_is_rejected_until_lease_is_released(spark, warehouse):
    second_writer = Warehouse(
        spark, warehouse.location, catalog_prefix=None, patience=0
    )
    with warehouse.writing(), warehouse.writing(), ThreadPoolExecutor() as pool:
        with pytest.raises(WarehouseBusyError):
            create_core_tables(second_writer)
        with pytest.raises(WarehouseBusyError):
            pool.submit(create_core_tables, warehouse).result()
    create_core_tables(second_writer)


def test_lease_expires_after_crash_but_is_renewed_while_held(spark, tmp_path):
    lease_dir = Location(spark, tmp_path)
    stale_lease_file = tmp_path / "crashed"
    stale_lease_file.touch()
    os.utime(stale_lease_file, (0, 0))
    with WriterLease(lease_dir, patience=0, duration=2):
        time.sleep(2.5)
        with pytest.raises(WarehouseBusyError), WriterLease(
            lease_dir, patience=0, duration=2
        ):
            pass
    assert lease_dir.names() == ["crashed"]


def test_writer_with_expired_lease_cannot_commit(spark, warehouse, monkeypatch):
    with warehouse.writing(), pytest.raises(WarehouseBusyError, match="ran out"):
        monkeypatch.setattr(
            lease,
            "time",
            SimpleNamespace(monotonic=lambda: time.monotonic() + lease.LEASE_SECONDS),
        )
        warehouse.append({RAW_NUMBERS: spark.range(2)})
    assert warehouse.read(RAW_NUMBERS).isEmpty()


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
