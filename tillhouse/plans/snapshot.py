"""Snapshot load: overwrite the five entity tables of the raw layer with a full export.

Each accepted snapshot overwrites the previous one, so a backlog is audited in one pass and only the
latest valid snapshot is written. Summaries are only ever replaced together with the tables.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.fields import DEFAULT_FORMAT, FieldFormat
from tillhouse.functions.values import timestamp_ntz_literal
from tillhouse.operators.joins import skew_join, union_by_name
from tillhouse.operators.keys import violates_primary_key, count_versions_per_key
from tillhouse.plans.progress import LoadCheckpoint
from tillhouse.reports.summaries import SUMMARIES, SummaryReport
from tillhouse.schema import (
    CUSTOMERS,
    ENTITIES,
    EXPORT_TYPES,
    EXPORTED_AT,
    FEED_TYPES,
    KEYED_ENTITIES,
    LINES,
    MONEY_TOTAL,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TIME,
    Entity,
    Table,
    conform_to_schema,
    union_tables,
)
from tillhouse.sources.deliveries import (
    REJECTED_DELIVERIES,
    explode_records,
    get_new_rejections,
    type_deliveries,
    filter_new_rows,
)
from tillhouse.storage.scratch import working_copy
from tillhouse.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_ROW_COUNT_COLUMNS = {
    CUSTOMERS: "n_clients",
    ORDERS: "n_commandes",
    LINES: "n_details",
    PRODUCTS: "n_produits",
    PAYMENTS: "n_paiements",
}
_SUM_COLUMNS = {"montant_total": "totale_ventes", "sous_total": "totale_revenue"}
CONTROL_TOTALS = {
    **dict.fromkeys(_ROW_COUNT_COLUMNS.values(), "bigint"),
    **dict.fromkeys(_SUM_COLUMNS.values(), MONEY_TOTAL),
}
DELIVERY_ORDER = ("fetched_at", "response_id")
_AUDIT_TYPES = {"outcome": "string", "reason": "string", **CONTROL_TOTALS}

EXPORT_LOG = Table("raw", "export_log", {EXPORTED_AT: TIME, **_AUDIT_TYPES})
SNAPSHOT_LOG = Table(
    "raw", "snapshot_log", {"response_id": "bigint", "fetched_at": TIME, **_AUDIT_TYPES}
)
QUARANTINED_ROWS = Table(
    "raw", "quarantined_rows", {"table_name": "string", **FEED_TYPES}
)
PROGRESS = LoadCheckpoint("snapshots")
# Outcomes indicating that a snapshot was written to the tables.
_ACCEPTED_OUTCOMES = ("loaded", "quarantined")


def audit_snapshots(rows: DataFrame, snapshot_col: str) -> DataFrame:
    """Validate the primary keys of each snapshot, identified by ``snapshot_col``.

    The ``outcome`` is ``bad_key`` with a ``reason``, or ``loaded`` with the control totals of the five tables.
    """
    audited = (
        union_by_name(_audit_entity(entity, rows, snapshot_col) for entity in ENTITIES)
        .groupBy(snapshot_col)
        .agg(
            # There are at most two violation types per key.
            array_join(sort_array(collect_set("fault")), ", ").alias("faults"),
            *[
                F.sum(total_col).cast(data_type).alias(total_col)
                for total_col, data_type in CONTROL_TOTALS.items()
            ],
        )
    )
    is_valid = col("faults") == ""
    return audited.select(
        snapshot_col,
        when(is_valid, "loaded").otherwise("bad_key").alias("outcome"),
        when(~is_valid, col("faults")).alias("reason"),
        *[
            when(is_valid, col(total_col)).alias(total_col)
            for total_col in CONTROL_TOTALS
        ],
    )


def load_exports(
    warehouse: Warehouse,
    exports: DataFrame,
    summaries: Sequence[SummaryReport] = SUMMARIES,
) -> None:
    """Overwrite the five tables with the latest export that has valid keys, and recompute the summaries.

    Every export is logged in ``raw.export_log``, with a reason if rejected. An export that is rejected,
    or older than the current one, changes no other table. Older exports already logged are not audited again.
    """
    exports = conform_to_schema(exports, EXPORT_TYPES)
    with warehouse.writing():
        log = warehouse.read(EXPORT_LOG)
        with working_copy(
            audit_snapshots(_exclude_processed_exports(exports, log), EXPORTED_AT)
        ) as audit:
            for rejected in audit.filter(col("outcome") != "loaded").toLocalIterator():
                logger.warning(
                    "rejected the export of %s: %s",
                    rejected[EXPORTED_AT],
                    rejected["reason"],
                )
            warehouse.append({EXPORT_LOG: audit.subtract(log)})
            warehouse.create(*(entity.snapshot for entity in ENTITIES))
            if latest := _select_snapshot_to_load(audit, log, EXPORTED_AT):
                export = exports.filter(
                    col(EXPORTED_AT) == timestamp_ntz_literal(latest[EXPORTED_AT])
                )
                warehouse.replace(
                    _with_summaries(_build_entity_tables(export), summaries)
                )


def load_snapshot_deliveries(
    warehouse: Warehouse,
    responses: DataFrame,
    field_format: FieldFormat = DEFAULT_FORMAT,
) -> None:
    """Load full-export CSV deliveries like ``load_exports``, logging to ``raw.snapshot_log``.

    A header-only delivery is a valid, empty snapshot. Deliveries completed by an earlier run are not
    parsed again.
    """
    with (
        warehouse.writing(),
        PROGRESS.unfinished(warehouse, responses, field_format) as pending,
        working_copy(type_deliveries(pending, field_format)) as deliveries,
        working_copy(audit_deliveries(deliveries)) as audit,
    ):
        log = warehouse.read(SNAPSHOT_LOG)
        log_entries = filter_new_rows(warehouse, SNAPSHOT_LOG, audit, "outcome")
        warehouse.append(
            {
                SNAPSHOT_LOG: log_entries,
                REJECTED_DELIVERIES: get_new_rejections(warehouse, deliveries),
            }
        )
        warehouse.create(*(entity.snapshot for entity in ENTITIES))
        if latest := _select_snapshot_to_load(audit, log, *DELIVERY_ORDER):
            latest_delivery = deliveries.filter(
                col("response_id") == latest["response_id"]
            )
            warehouse.replace(
                _with_summaries(
                    _build_entity_tables(explode_records(latest_delivery)), SUMMARIES
                )
            )
        warehouse.append(PROGRESS.entries(audit, field_format))


def get_snapshot_runs(warehouse: Warehouse) -> DataFrame:
    """Return the snapshot delivery log, with ``is_current`` flagging the currently loaded delivery."""
    log = warehouse.read(SNAPSHOT_LOG)
    latest = _get_latest_valid_snapshot(log, *DELIVERY_ORDER)
    is_latest = col("response_id") == latest["response_id"] if latest else lit(False)
    return log.withColumn("is_current", is_latest & (col("outcome") == "loaded"))


def load_latest_export_with_quarantine(
    warehouse: Warehouse, exports: DataFrame, summaries: Sequence[SummaryReport] = ()
) -> None:
    """Load the latest export, quarantining any rows that violate a primary key.

    All conflicting versions of a key go to ``raw.quarantined_rows``; none takes precedence. The load is
    logged as ``quarantined``. It never overwrites a newer export and is never overwritten by an older one.
    """
    exports = conform_to_schema(exports, EXPORT_TYPES)
    with warehouse.writing():
        log = warehouse.read(EXPORT_LOG)
        candidates = exports.select(EXPORTED_AT, lit("quarantined").alias("outcome"))
        if not (latest := _select_snapshot_to_load(candidates, log, EXPORTED_AT)):
            return
        is_latest = col(EXPORTED_AT) == timestamp_ntz_literal(latest[EXPORTED_AT])
        export = exports.filter(is_latest)
        tables = _build_entity_tables(export)
        quarantined = {}
        for entity in KEYED_ENTITIES:
            rows, key_cols = tables[entity.snapshot], [entity.key]
            invalid_keys = count_versions_per_key(
                export, key_cols, entity.attributes
            ).filter(violates_primary_key(entity.key))
            tables[entity.snapshot] = skew_join(
                rows, invalid_keys, key_cols, "left_anti", nulls_match=True
            )
            quarantined[entity.snapshot] = skew_join(
                rows, invalid_keys, key_cols, "left_semi", nulls_match=True
            )
        warehouse.append(
            {
                EXPORT_LOG: union_by_name(
                    [log, candidates.filter(is_latest).distinct()]
                ).subtract(log)
            }
        )
        warehouse.replace(
            {
                QUARANTINED_ROWS: union_tables(quarantined),
                **_with_summaries(tables, summaries),
            }
        )


def _exclude_processed_exports(exports: DataFrame, log: DataFrame) -> DataFrame:
    """Drop logged exports older than the current one, which is reprocessed in case its load was interrupted."""
    if not (current := _get_latest_valid_snapshot(log, EXPORTED_AT)):
        return exports
    return exports.join(
        log.filter(col(EXPORTED_AT) < timestamp_ntz_literal(current[EXPORTED_AT])),
        EXPORTED_AT,
        "left_anti",
    )


def _with_summaries(
    tables: Mapping[Table, DataFrame], summaries: Sequence[SummaryReport]
) -> dict[Table, DataFrame]:
    reports = {
        summary.table: summary.compute(
            *(tables[entity.snapshot] for entity in summary.sources)
        )
        for summary in summaries
    }
    return {**tables, **reports}


def _audit_entity(entity: Entity, rows: DataFrame, snapshot_col: str) -> DataFrame:
    """Compute an entity's contribution to each snapshot's control totals, with a ``fault`` per key violation."""
    sum_exprs = [
        F.sum(amount_col).alias(total_col)
        for amount_col, total_col in _SUM_COLUMNS.items()
        if amount_col in entity.columns
    ]
    versions = rows.select(snapshot_col, *entity.columns).distinct()
    if not entity.unique:
        return versions.groupBy(snapshot_col).agg(
            count("*").alias(_ROW_COUNT_COLUMNS[entity]), *sum_exprs
        )
    key_stats = versions.groupBy(snapshot_col, entity.key).agg(
        count("*").alias("n_versions"), *sum_exprs
    )
    violation = when(col(entity.key).isNull(), f"null {entity.key}").otherwise(
        f"repeated {entity.key}"
    )
    validated = key_stats.withColumn(
        "fault", when(violates_primary_key(entity.key), violation)
    )
    return validated.withColumnRenamed("n_versions", _ROW_COUNT_COLUMNS[entity]).drop(
        entity.key
    )


def _build_entity_tables(snapshot: DataFrame) -> dict[Table, DataFrame]:
    return {
        entity.snapshot: snapshot.select(*entity.columns).distinct()
        for entity in ENTITIES
    }


def _get_latest_valid_snapshot(audit: DataFrame, *order_cols: str) -> Row | None:
    return (
        audit.filter(col("outcome").isin(*_ACCEPTED_OUTCOMES))
        .agg(F.max(struct(*order_cols)))
        .first()[0]
    )


def _select_snapshot_to_load(
    audit: DataFrame, log: DataFrame, *order_cols: str
) -> Row | None:
    """Return the latest valid incoming snapshot, unless it is older than the current one.

    The current snapshot can be selected again, in case its load was interrupted.
    """
    candidate = _get_latest_valid_snapshot(audit, *order_cols)
    current = _get_latest_valid_snapshot(log, *order_cols)
    return None if candidate and current and candidate < current else candidate


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Run ``audit_snapshots`` on typed deliveries; a delivery-level ``fault`` takes precedence as the outcome."""
    audit = audit_snapshots(explode_records(deliveries), "response_id")
    delivery_statuses = deliveries.select(
        "url", *DELIVERY_ORDER, "fault", col("reason").alias("fault_reason")
    )
    joined = delivery_statuses.join(audit, "response_id", "left").withColumns(
        {
            "outcome": coalesce("fault", "outcome", lit("loaded")),
            "reason": coalesce("fault_reason", "reason"),
        }
    )
    is_loaded = col("outcome") == "loaded"
    return joined.withColumns(
        {
            count_col: when(is_loaded, zeroifnull(count_col))
            for count_col in _ROW_COUNT_COLUMNS.values()
        }
    )
