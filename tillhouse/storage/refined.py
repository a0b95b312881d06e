"""Reads refined tables for reports, which must count each customer, order, product and payment once."""

from pyspark.sql import DataFrame

from tillhouse.functions.values import present
from tillhouse.operators.keys import first_per_key
from tillhouse.schema import Entity
from tillhouse.storage.warehouse import Warehouse


def deduplicate_entity(entity: Entity, df: DataFrame) -> DataFrame:
    """Keep the first row per non-null key, sorted by entity attributes, nulls last. Order lines are left unchanged."""
    return (
        first_per_key(df.filter(present(entity.key)), [entity.key], entity.attributes)
        if entity.unique
        else df
    )


def read_refined(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return one row per key. Loads add each key once, so only replaced (e.g. rebuilt) tables are deduplicated."""
    df = warehouse.read(entity.refined)
    return (
        deduplicate_entity(entity, df) if warehouse.was_replaced(entity.refined) else df
    )
