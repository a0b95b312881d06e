"""Incremental refresh of the summary tables after a load, avoiding a full recompute."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.joins import union_by_name
from tillhouse.operators.lookup import filter_by_batch_ids
from tillhouse.plans.incremental import refine, store_batches
from tillhouse.plans.merges import upsert_changes
from tillhouse.reports.summaries import SUMMARIES, SummaryReport, publish_from_refined
from tillhouse.storage import bookmarks
from tillhouse.storage.refined import read_refined
from tillhouse.storage.warehouse import Warehouse


def load_and_refresh(
    warehouse: Warehouse,
    batches: DataFrame,
    summaries: Sequence[SummaryReport] = SUMMARIES,
) -> dict[SummaryReport, DataFrame]:
    """Load batches into the summaries' source tables and merge the new rows into each summary.

    Returns each summary with an ``action`` per row: ``inserted``, ``updated`` or ``unchanged``. Each
    summary keeps a bookmark per source table to avoid double counting. A summary without valid
    bookmarks is fully recomputed before the load.
    """
    with warehouse.writing():
        publish_from_refined(
            warehouse,
            [
                summary
                for summary in summaries
                if not _get_pending_increments(warehouse, summary)
            ],
        )
        store_batches(warehouse, batches)
        refine(
            warehouse, [entity for summary in summaries for entity in summary.sources]
        )
        return {summary: _merge_increments(warehouse, summary) for summary in summaries}


def _get_pending_increments(
    warehouse: Warehouse, summary: SummaryReport
) -> list[DataFrame] | None:
    """Return the summary's unprocessed dimension and fact rows, or None if either source lacks a valid bookmark."""
    increments = [
        bookmarks.read_since_bookmark(warehouse, entity.refined, summary.table)
        for entity in summary.sources
    ]
    return None if any(rows is None for rows in increments) else increments


def _merge_increments(warehouse: Warehouse, summary: SummaryReport) -> DataFrame:
    new_dim_rows, new_facts = _get_pending_increments(warehouse, summary)
    # Dimension rows can arrive long after their facts, so include previously stored facts for each new key.
    matching_facts = filter_by_batch_ids(
        read_refined(warehouse, summary.facts), new_dim_rows, summary.key
    )
    inserted = summary.compute(new_dim_rows, matching_facts).withColumn(
        "action", lit("inserted")
    )
    updated = summary.add(warehouse.read(summary.table), new_facts).withColumn(
        "action", lit("updated")
    )
    refreshed = upsert_changes(
        warehouse, summary.table, summary.key, union_by_name([inserted, updated])
    )
    for entity in summary.sources:
        bookmarks.update_bookmark(warehouse, entity.refined, summary.table)
    return refreshed
