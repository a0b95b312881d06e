"""Tests for customer PII erasure and load rollback. All personal data is synthetic."""

import pyarrow.parquet as pq
import pytest

from tests.harness import apply_retention, crash_after, values
from tests.made_up import at_minute, csv_body, make_df, line, response
from tillhouse.inventory import TABLES
from tillhouse.plans import erasure, incremental
from tillhouse.plans.delivery_load import load_deliveries
from tillhouse.plans.retraction import roll_back_loads
from tillhouse.schema import (
    CORE_TABLES,
    CUSTOMERS,
    FEED_COLUMNS,
    LINES,
    ORDERS,
    RAW,
    RESPONSE_TYPES,
)
from tillhouse.sources.landing import LANDED_RESPONSES, land_responses

CUSTOMER_TO_ERASE = {
    "client_id": 7,
    "nom_client": 'Secret "Name",\nJr',
    "email": "secret@shop.example",
    "ville": "Secretville",
}


def test_erasure_redacts_all_tables_and_deliveries_after_crash_and_retry(
    spark, warehouse, tmp_path
):
    rows = [
        line(1),
        line(2, **CUSTOMER_TO_ERASE),
        line(3, **{**CUSTOMER_TO_ERASE, "client_id": None}),
        line(4, client_id=None),
    ]
    bodies = [
        csv_body(*rows, ending="\r\n"),
        csv_body(line(5)),
        csv_body(line(6, **CUSTOMER_TO_ERASE, stock="?")),
        "<html>",
    ]
    land_responses(
        warehouse, make_df(spark, map(response, range(4), bodies), RESPONSE_TYPES)
    )
    load_deliveries(warehouse, warehouse.read(LANDED_RESPONSES))
    requests_df = make_df(
        spark,
        [{"client_id": 7}, {"client_id": 7}, {"client_id": None}],
        {"client_id": "bigint"},
    )

    with crash_after(2):
        erasure.erase(warehouse, requests_df, TABLES)
    superseded_paths = erasure.erase(warehouse, requests_df, TABLES)
    versions = [warehouse.version(table) for table in TABLES]
    assert list(map(str, erasure.erase(warehouse, requests_df, TABLES))) == list(
        map(str, superseded_paths)
    )
    assert [warehouse.version(table) for table in TABLES] == versions

    redacted_rows = [
        rows[0],
        *({**row, **dict.fromkeys(erasure.PII_COLUMNS)} for row in rows[1:3]),
        rows[3],
    ]
    assert values(warehouse.read(RAW), *FEED_COLUMNS) == values(
        make_df(spark, [*redacted_rows, line(5)]), *FEED_COLUMNS
    )
    landed_bodies = dict(
        values(warehouse.read(LANDED_RESPONSES), "response_id", "body")
    )
    assert (landed_bodies[0], landed_bodies[1]) == (
        csv_body(*redacted_rows).rstrip(),
        bodies[1],
    )
    unsearchable_deliveries = values(warehouse.read(erasure.UNSEARCHABLE_DELIVERIES))
    assert unsearchable_deliveries == [
        ("landed_responses", 3),
        ("rejected_deliveries", 3),
    ]
    assert {
        str(folder) for table in TABLES for folder in warehouse.superseded(table)
    } == set(map(str, superseded_paths))
    for table in TABLES:
        apply_retention(warehouse, table)
    assert not any(
        "secret" in str(pq.read_table(path).to_pylist()).lower()
        for path in tmp_path.rglob("*.parquet")
    )


@pytest.mark.parametrize("publications", [1, 5])
def test_rollback_repairs_refined_tables_and_allows_reloading_orders(
    spark, warehouse, publications
):
    bad_rows = [
        line(2, client_id=2, ville="Wrong", received_at=at_minute(1)),
        line(3, client_id=3, received_at=at_minute(1)),
    ]
    incremental.load_batches(
        warehouse,
        make_df(
            spark, [line(1), *bad_rows, line(4, client_id=2, received_at=at_minute(2))]
        ),
    )
    with crash_after(publications):
        roll_back_loads(warehouse, at_minute(1), at_minute(2))
    assert roll_back_loads(warehouse, at_minute(1), at_minute(2)) == 2
    versions = [warehouse.version(table) for table in CORE_TABLES]
    assert (
        roll_back_loads(warehouse, at_minute(1), at_minute(2)) == 0
        and [warehouse.version(table) for table in CORE_TABLES] == versions
    )
    assert values(warehouse.read(CUSTOMERS.refined), "client_id", "ville") == [
        (1, "Lille"),
        (2, "Lille"),
    ]
    assert values(warehouse.read(ORDERS.refined), "commande_id") == [1, 4]

    incremental.load_batches(
        warehouse, make_df(spark, [line(2, received_at=at_minute(3))])
    )
    assert values(warehouse.read(LINES.refined), "commande_id") == [1, 2, 4]
