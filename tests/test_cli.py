"""End-to-end CLI tests that chain commands in typical operator workflows."""

from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from tests.made_up import (
    BASE_TIME,
    make_arrow_table,
    at_minute,
    csv_body,
    line,
    response,
)
from tillhouse import cli, inventory
from tillhouse.cli import commands
from tillhouse.quality.keys import KeyViolationError
from tillhouse.schema import (
    BATCH_TYPES,
    EXPORT_TYPES,
    LAYERS,
    RESPONSE_TYPES,
    TEXT_TYPES,
)
from tillhouse.sources.fetch import FeedUnavailableError
from tillhouse.sources.http_client import API_KEY_ENV_VAR


class CliRunner:
    """Run CLI commands against one warehouse, each with a unique catalog prefix to simulate a new process."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.warehouse = str(folder / "warehouse")

    def run(self, *args):
        cli.main(
            [
                *args,
                "--warehouse",
                self.warehouse,
                "--catalog-prefix",
                f"cli_{uuid4().hex}_",
            ],
            self.spark,
        )

    def feed(self, rows, column_types=BATCH_TYPES):
        input_dir = self.folder / uuid4().hex
        input_dir.mkdir()
        pq.write_table(make_arrow_table(rows, column_types), input_dir / "rows.parquet")
        return f"--feed={input_dir}"

    def select(self, columns, table):
        prefix = f"cli_{uuid4().hex}_"
        statement = f"SELECT {columns} FROM {prefix}{table}"
        return self.output_of(
            "sql", statement, "--warehouse", self.warehouse, "--catalog-prefix", prefix
        )

    def output_of(self, *args):
        output_path = str(self.folder / uuid4().hex)
        cli.main([*args, "--output", output_path], self.spark)
        return sorted(
            tuple(row.values()) for row in pq.read_table(output_path).to_pylist()
        )


@pytest.fixture
def shell(spark, tmp_path):
    return CliRunner(spark, tmp_path)


def test_typed_batches_from_bootstrap_to_report(shell):
    shell.run("bootstrap")
    with pytest.raises(KeyViolationError):
        shell.run("load", shell.feed([line(1), line(2)]), "--strict")
    shell.run("load", shell.feed([line(1), line(2)]))
    shell.run("store", shell.feed([line(3, client_id=2)]))
    shell.run("compact")
    shell.run("refine")
    shell.run(
        "merge", "orders", shell.feed([line(2, client_id=2, received_at=at_minute(1))])
    )
    shell.run("refresh", shell.feed([line(4, client_id=3)]))
    assert shell.select("client_id, totale_commandes", "refined.sales_summary") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    profiles = shell.output_of(
        "query", "customer_rfm", "--data", shell.warehouse, "--date", "2025-03-11"
    )
    assert [row[:3] for row in profiles] == [(1, 10, 1), (2, 10, 2), (3, 10, 1)]


def test_ingests_csv_from_landing_zone_from_files_and_in_bulk(shell):
    shell.run("stream-csv", "--once")
    shell.run("land", shell.feed([response(1, csv_body(line(1)))], RESPONSE_TYPES))
    shell.run("stream-csv", "--once")
    shell.run("parse-csv")
    csv_dir = shell.folder / "files"
    csv_dir.mkdir()
    (csv_dir / "a.csv").write_text(
        csv_body(line(2, pays="NA", date_commande="3/27/2025"))
    )
    shell.run(
        "load-csv",
        "--files",
        str(csv_dir),
        "--date-format",
        "M/d/yyyy",
        "--keep",
        "pays",
        "NA",
    )
    (csv_dir / "b.csv").write_text(csv_body(line(3)))
    shell.run("stream-csv", "--once", "--files", str(csv_dir))
    (csv_dir / "bulk.txt").write_text(csv_body(line(4)))
    shell.run("load-bulk-csv", "--feed", str(csv_dir / "bulk.txt"), "--single-line")
    shell.run("rebuild")
    shell.run("publish", "sorted-orders")
    assert shell.select("commande_id, pays", "raw.ecom_db") == [
        (1, "FR"),
        (2, "NA"),
        (3, "FR"),
        (4, "FR"),
    ]
    assert shell.select("max(row_no)", "refined.commandes_sorted") == [(4,)]


def test_snapshot_loads_and_type_casting(shell):
    shell.run("snapshot", shell.feed([line(1)], EXPORT_TYPES))
    shell.run(
        "snapshot-csv", shell.feed([response(1, csv_body(line(2)))], RESPONSE_TYPES)
    )
    assert shell.select("commande_id", "raw.commandes") == [(2,)]
    conflicting_rows = [
        line(3, exported_at=at_minute(9)),
        line(4, ville="Metz", exported_at=at_minute(9)),
    ]
    shell.run("snapshot", "--quarantine", shell.feed(conflicting_rows, EXPORT_TYPES))
    assert shell.select("ville", "raw.quarantined_rows") == [("Lille",), ("Metz",)]
    shell.run(
        "type-records",
        shell.feed(
            [{"row_id": 1, "stock": "3.0", "received_at": BASE_TIME}], TEXT_TYPES
        ),
    )
    assert shell.select("stock", "raw.typed_records") == [(3,)]


def test_screen_and_backtest_use_warehouse_data(shell):
    shell.run("load", shell.feed([line(1)]))
    feed_arg = shell.feed([line(1), line(2)])
    with pytest.raises(LookupError):
        shell.run("screen", feed_arg)
    shell.run("publish", "known-orders")
    assert shell.output_of("screen", feed_arg, "--warehouse", shell.warehouse) == [
        (1, 1, True),
        (2, 1, False),
    ]
    for command in (
        ["load", feed_arg],
        ["retract", "--start", "2025-03-01", "--end", "2025-03-02"],
    ):
        shell.run(*command)
        assert shell.output_of("screen", feed_arg, "--warehouse", shell.warehouse) == [
            (1, 1, True),
            (2, 1, True),
        ]
    shell.run("backtest", "demand", "--cutoff", "2025-03-03")
    assert shell.select(
        "model, score < baseline AS better", "report.model_quality"
    ) == [("demand", True)]


def test_all_merge_publish_and_stream_commands_can_share_one_warehouse(shell):
    feed_arg = shell.feed([line(1, stock=0)])
    for name in commands.BATCH_STREAMS:
        shell.run("stream", name, "--once", feed_arg)
    for name in commands.MERGES:
        shell.run("merge", name, feed_arg)
    for name in commands.PUBLICATIONS:
        shell.run("publish", name)
    stored_tables = {
        f"{path.parent.name}.{path.name}"
        for layer in LAYERS
        for path in Path(shell.warehouse, layer).iterdir()
    }
    assert stored_tables <= set(map(str, inventory.TABLES))
    assert shell.select("commande_id, nom_client", "report.order_lines") == [
        (1, "Client Un")
    ]
    shell.run("erase", shell.feed([{"client_id": 1}], {"client_id": "bigint"}))
    for table in (
        "report.order_lines",
        "report.live_sales_summary",
        "refined.clients_history",
    ):
        assert shell.select("client_id, nom_client", table) == [(1, None)]


def test_query_without_date_parameter_rejects_date_option(shell):
    with pytest.raises(SystemExit):
        shell.output_of(
            "query", "daily_sales", "--data", shell.warehouse, "--date", "2025-03-11"
        )


def test_health_monitor_reports_successful_and_failed_fetches(shell, monkeypatch):
    # The API key is a dummy value. The URL lacks TLS, so it is rejected before any request is sent.
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    endpoints_file = shell.folder / "shops.txt"
    endpoints_file.write_text("# one shop\nhttp://shop.example/2\n")
    shell.run("land", shell.feed([response(0)], RESPONSE_TYPES))
    with pytest.raises(FeedUnavailableError):
        shell.run("fetch", "--endpoints", str(endpoints_file))
    shell.run("monitor", "health", "--once")
    assert shell.select(
        "DISTINCT url, n_responses, n_failed", "report.feed_health"
    ) == [
        ("http://shop.example/2", 2, 2),
        ("https://shop.example/1", 1, 0),
    ]


def test_live_tables_can_be_read_with_sql(shell):
    shell.run(
        "stream",
        "product-performance",
        "--once",
        shell.feed([line(1), line(1), line(2)]),
    )
    shell.run(
        "monitor",
        "gaps",
        "--once",
        shell.feed([response(0), response(3)], RESPONSE_TYPES),
    )
    assert shell.select(
        "totale_quantite_par_produit, nombre_commande",
        "report.live_product_performance",
    ) == [(3, 2)]
    assert shell.select("max(missed_runs)", "report.feed_gaps") == [(2,)]
