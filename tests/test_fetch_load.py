"""Test fetch-and-load runs end to end, using stubbed shop endpoints and no network requests."""

import pytest

from tests.harness import crash_after, values
from tests.made_up import HEADER, at_minute, csv_body, make_df, line, response
from tillhouse.plans import delivery_load, shop_snapshots, snapshot
from tillhouse.plans.fetch_load import fetch_and_load, fetch_and_report, get_run_metrics
from tillhouse.schema import LINES, ORDERS, RESPONSE_TYPES
from tillhouse.sources.fetch import FeedUnavailableError
from tillhouse.sources.http_client import PerEndpointClient
from tillhouse.storage.lease import WarehouseBusyError
from tillhouse.storage.warehouse import Warehouse

STUB_CLIENT = PerEndpointClient(
    lambda shop: lambda url: (503 if shop["answer"] is None else 200, shop["answer"])
)


def make_endpoints_df(spark, **bodies):
    rows = [{"url": url, "answer": body} for url, body in bodies.items()]
    return make_df(spark, rows, {"url": "string", "answer": "string"})


def test_later_run_loads_responses_landed_by_blocked_or_crashed_runs(spark, warehouse):
    def run_pipeline(minute, **bodies):
        fetch_and_load(
            warehouse,
            make_endpoints_df(spark, **bodies),
            STUB_CLIENT,
            scheduled_at=at_minute(minute),
            retry_delay=0,
        )

    with Warehouse(spark, warehouse.location, None).writing(), pytest.raises(
        WarehouseBusyError
    ):
        run_pipeline(0, a=csv_body(line(1), line(1, produit_id=11)))
    with crash_after(4):
        run_pipeline(1, a=csv_body(line(1), line(2, client_id=2)), b="<html>")
    with pytest.raises(FeedUnavailableError):
        run_pipeline(1, a=csv_body(line(9)), c=None)
    assert values(get_run_metrics(warehouse).drop("response_id")) == [
        ("a", at_minute(0), "loaded", 2, 1, 1, 2, 1),
        ("a", at_minute(1), "loaded", 1, 1, 1, 0, 1),
        ("b", at_minute(1), "unreadable", 0, 0, 0, 0, 0),
        ("c", at_minute(1), "failed", 0, 0, 0, 0, 0),
    ]
    assert values(warehouse.read(LINES.refined), "commande_id") == [1, 1, 2]


def test_keeps_latest_valid_snapshot_per_shop(spark, warehouse):
    def fetch_and_read_orders(minute, **bodies):
        fetch_and_report(
            warehouse,
            make_endpoints_df(spark, **bodies),
            STUB_CLIENT,
            scheduled_at=at_minute(minute),
        )
        return values(
            warehouse.read(shop_snapshots.SHOP_TABLES[ORDERS]), "url", "commande_id"
        )

    assert fetch_and_read_orders(0, **dict.fromkeys("abc", csv_body(line(1)))) == [
        ("a", 1),
        ("b", 1),
        ("c", 1),
    ]
    with crash_after(5):
        fetch_and_read_orders(
            1, a=csv_body(line(2), line(3)), b=csv_body(line(None)), c=HEADER
        )
    shop_snapshots.load_shop_snapshots(
        warehouse, make_df(spark, [response(1, HEADER, url="b")], RESPONSE_TYPES)
    )
    assert fetch_and_read_orders(2) == [("a", 2), ("a", 3), ("b", 1)]
    sales_df = warehouse.read(shop_snapshots.SHOP_SUMMARIES[0].table)
    assert values(sales_df, "url", "client_id", "totale_ventes") == [
        ("a", 1, 10),
        ("b", 1, 5),
    ]


@pytest.mark.parametrize(
    ("module", "load"),
    [
        (delivery_load, delivery_load.load_deliveries),
        (snapshot, snapshot.load_snapshot_deliveries),
        (shop_snapshots, shop_snapshots.load_shop_snapshots),
    ],
    ids=["incremental", "snapshot", "shops"],
)
def test_rerun_does_not_reparse_processed_deliveries(
    spark, warehouse, monkeypatch, module, load
):
    deliveries = [
        response(1, csv_body(line(1))),
        response(2, "<html>"),
        response(3, csv_body(line(3))),
    ]
    load(warehouse, make_df(spark, deliveries[:2], RESPONSE_TYPES))
    parsed_ids = []
    type_deliveries = module.type_deliveries

    def spy(responses_df, field_format):
        parsed_ids.extend(values(responses_df, "response_id"))
        return type_deliveries(responses_df, field_format)

    monkeypatch.setattr(module, "type_deliveries", spy)
    load(warehouse, make_df(spark, deliveries, RESPONSE_TYPES))
    assert parsed_ids == [3]
