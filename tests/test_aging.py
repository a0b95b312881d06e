"""Test that load cost scales with batch size rather than table history in a warehouse loaded every minute."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.harness import apply_retention, crash_after, settings, values
from tests.made_up import make_df, line
from tillhouse.operators import lookup
from tillhouse.plans import compaction, incremental
from tillhouse.schema import LINES, RAW, Table
from tillhouse.storage import bookmarks
from tillhouse.storage.sandbox import Sandbox
from tillhouse.streaming.runner import stream_appends, run_stream

RAW_NUMBERS = Table("raw", "numbers", {"id": "bigint"}, key="id")
REFINED_NUMBERS = Table("refined", "numbers", {"id": "bigint"})


@pytest.fixture
def eager_merging(monkeypatch):
    monkeypatch.setattr("tillhouse.storage.warehouse.MERGE_AFTER", 3)


def count_scanned_rows(spark, df):
    """Execute ``df`` and return the number of rows output by its first scan, after Parquet data skipping."""
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_auto_compaction_preserves_rows_for_all_readers(
    spark, catalogued, eager_merging
):
    for row_id in range(10):
        catalogued.append(
            {RAW_NUMBERS: spark.range(row_id, row_id + 1)}, tag=f"run-{row_id}"
        )
        if row_id == 3:
            bookmarks.update_bookmark(catalogued, RAW_NUMBERS, REFINED_NUMBERS)
            snapshot_df = catalogued.read(RAW_NUMBERS)
    assert len(catalogued.loads(RAW_NUMBERS)) == 2
    assert values(snapshot_df, "id") == [0, 1, 2, 3]
    for reader in (
        catalogued,
        catalogued.catalog,
        Sandbox(spark, {RAW_NUMBERS: catalogued.folder(RAW_NUMBERS)}),
    ):
        assert values(reader.read(RAW_NUMBERS), "id") == list(range(10))

    assert values(
        bookmarks.read_since_bookmark(catalogued, RAW_NUMBERS, REFINED_NUMBERS), "id"
    ) == list(range(4, 10))
    catalogued.insert(RAW_NUMBERS, spark.range(10, 11))
    apply_retention(catalogued, RAW_NUMBERS)
    assert (
        values(catalogued.read(RAW_NUMBERS), "id")
        == values(catalogued.catalog.read(RAW_NUMBERS), "id")
        == list(range(11))
    )


def test_append_retry_is_idempotent_after_compaction_crash_and_retention(
    spark, warehouse, eager_merging
):
    for row_id in range(2):
        warehouse.append({RAW_NUMBERS: spark.range(row_id, row_id + 1)})
    with crash_after(1):
        warehouse.append({RAW_NUMBERS: spark.range(2, 3)}, tag="last")
    for _ in range(2):
        assert values(
            warehouse.append({RAW_NUMBERS: spark.range(2, 3)}, tag="last")[
                RAW_NUMBERS
            ].rows,
            "id",
        ) == [2]
        apply_retention(warehouse, RAW_NUMBERS)
    assert len(warehouse.loads(RAW_NUMBERS)) == 1 and values(
        warehouse.read(RAW_NUMBERS), "id"
    ) == [0, 1, 2]


def test_stream_reads_landed_rows_exactly_once_across_compaction_and_retention(
    spark, warehouse, eager_merging
):
    landing_table = replace(RAW_NUMBERS, landing=True)
    seen_ids = []
    for row_ids in (range(2), range(2, 7)):
        for row_id in row_ids:
            warehouse.append({landing_table: spark.range(row_id, row_id + 1)})
        apply_retention(warehouse, landing_table)
        stream = stream_appends(warehouse, landing_table)
        run_stream(
            warehouse,
            "follower",
            stream,
            lambda batch_df, _: seen_ids.extend(values(batch_df, "id")),
            every=None,
        )
    assert seen_ids == values(warehouse.read(landing_table), "id") == list(range(7))
    assert len(warehouse.superseded(landing_table, streams_caught_up=True)) == 6


def test_redelivered_old_key_does_not_force_full_scan(spark, warehouse):
    for remainder in range(2):
        warehouse.append(
            {RAW_NUMBERS: spark.range(remainder, 1_000_000, 2).repartition(2)}
        )
    compaction.compact(warehouse, RAW_NUMBERS)
    batch_df = spark.createDataFrame(
        [(5,), (999_990,), (1_000_007,), (None,)], "id long"
    )
    matched_df = lookup.filter_by_batch_ids(warehouse.read(RAW_NUMBERS), batch_df, "id")
    assert count_scanned_rows(spark, matched_df) < 100_000
    assert values(matched_df, "id") == [5, 999_990]


def test_lookup_is_exact_for_sparse_and_boundary_ids(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1, *(3**power for power in range(1, 39))]
    existing_df = spark.createDataFrame(
        [(value,) for value in [*ids, 4, -2, None]], "id long"
    )
    batch_df = spark.createDataFrame([(value,) for value in [*ids, 5]], "id long")
    assert values(
        lookup.find_existing_ids(existing_df, batch_df, "id"), "id"
    ) == sorted(ids)


def test_compaction_skips_closed_months_and_next_load_refines_only_new_rows(
    spark, warehouse, monkeypatch
):
    def load_order(order_id, month):
        incremental.load_batches(
            warehouse,
            make_df(
                spark, [line(order_id, received_at=datetime(2025, month, order_id))]
            ),
        )

    load_order(1, month=1)
    january_files = set(compaction.compact_raw(warehouse).rows.inputFiles())
    load_order(2, month=2)
    compaction.compact_raw(warehouse)

    recorded_calls = []
    original_entity_rows = incremental.entity_rows

    def spy_entity_rows(entity, raw_df):
        recorded_calls.append(
            (values(raw_df, "commande_id"), january_files & set(raw_df.inputFiles()))
        )
        return original_entity_rows(entity, raw_df)

    monkeypatch.setattr(incremental, "entity_rows", spy_entity_rows)
    load_order(3, month=2)
    assert recorded_calls == [([3], set())] * 5
    compacted_files = set(compaction.compact_raw(warehouse).rows.inputFiles())
    assert january_files < compacted_files and len(compacted_files) == 2
    apply_retention(warehouse, RAW)
    for table in (RAW, LINES.refined):
        assert values(warehouse.read(table), "commande_id") == [1, 2, 3]
