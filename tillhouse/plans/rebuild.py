"""Full rebuilds of derived tables from the raw history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from tillhouse.operators.ranking import with_row_numbers
from tillhouse.reports.summaries import publish_from_refined
from tillhouse.schema import ENTITIES, ORDERS, RAW, Entity, Table
from tillhouse.storage.warehouse import Warehouse, WriteResult

SORTED_ORDERS = Table(
    "refined", "commandes_sorted", {"row_no": "bigint", **ORDERS.refined.types}
)


def rebuild_tables(warehouse: Warehouse) -> dict[Table, WriteResult]:
    """Overwrite the five refined tables with every distinct version of their rows. Key uniqueness is not enforced."""
    with warehouse.writing():
        raw = warehouse.read(RAW)
        return warehouse.replace(
            {entity.refined: _get_all_versions(entity, raw) for entity in ENTITIES}
        )


def rebuild_and_report(warehouse: Warehouse) -> None:
    """Rebuild the refined tables and recompute both summaries from them, counting each key once."""
    with warehouse.writing():
        rebuild_tables(warehouse)
        publish_from_refined(warehouse)


def write_sorted_orders(warehouse: Warehouse) -> WriteResult:
    """Overwrite ``SORTED_ORDERS`` with numbered, distinct order rows, globally sorted when read in filename order."""
    with warehouse.writing():
        orders = warehouse.read(RAW).select(*ORDERS.columns).distinct()
        numbered = with_row_numbers(
            orders, [asc_nulls_last(name) for name in ORDERS.columns]
        )
        return warehouse.replace({SORTED_ORDERS: numbered})[SORTED_ORDERS]


def _get_all_versions(entity: Entity, raw: DataFrame) -> DataFrame:
    versions = raw.select(*entity.columns).distinct()
    if not entity.unique:
        return versions
    # Sort by the key, then by the other columns so that a key with many versions can span several files.
    return versions.orderBy(*map(asc_nulls_last, entity.columns))
