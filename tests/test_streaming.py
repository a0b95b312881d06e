"""Tests for incremental processing and crash recovery in the streaming jobs."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import timedelta
from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest

from tests.harness import apply_retention, crash_after, values
from tests.made_up import (
    BASE_TIME,
    make_arrow_table,
    at_minute,
    make_df,
    line,
    response,
)
from tillhouse.plans import compaction
from tillhouse.reports.summaries import SALES_SUMMARY
from tillhouse.schema import BATCH_TYPES, LINES, RAW, RESPONSE_TYPES
from tillhouse.streaming import alerts, loads, monitors, reports
from tillhouse.streaming.replay import replay
from tillhouse.streaming.runner import read_inbox

WEEK = timedelta(days=7)
LIVE_SALES = reports.live_summary(SALES_SUMMARY)


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes rows to an inbox directory and returns a streaming DataFrame over it."""
    inbox, file_ids = tmp_path / "inbox", count()
    inbox.mkdir()

    def write_to_inbox(*rows, types=BATCH_TYPES):
        pq.write_table(make_arrow_table(rows, types), tmp_path / "draft")
        (tmp_path / "draft").rename(inbox / f"{next(file_ids)}.parquet")
        return read_inbox(spark, str(inbox), types)

    return write_to_inbox


def test_replay_emits_complete_batches_in_chronological_order(spark):
    batches = []
    recorded_df = make_df(
        spark,
        [line(order_id, received_at=at_minute(order_id // 2)) for order_id in range(6)],
    )
    for stream in replay(recorded_df, "received_at"):
        writer = stream.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df, "commande_id"))
        )
        writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [[0, 1], [0, 1, 2, 3], [0, 1, 2, 3, 4, 5]]


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, warehouse, deliver
):
    def wait_for_lines(expected):
        deadline = time.monotonic() + 120
        while values(warehouse.read(LINES.refined), "commande_id") != expected:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.5)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            loads.stream_batches, warehouse, deliver(line(1)), "1 second"
        )
        try:
            wait_for_lines([1])
            deliver(
                line(1, received_at=at_minute(1)), line(2, received_at=at_minute(1))
            )
            wait_for_lines([1, 2])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    future.result()


def test_restart_recovers_from_crash_between_raw_and_refined_writes(warehouse, deliver):
    loads.stream_batches(warehouse, deliver(line(1)))
    one_year_later = BASE_TIME + 52 * WEEK
    stream = deliver(
        line(1, received_at=one_year_later), line(2, received_at=one_year_later)
    )
    loads.simulate_crash_before_refining(warehouse, stream)
    assert values(warehouse.read(RAW), "commande_id") == [1, 2]
    assert values(warehouse.read(LINES.refined), "commande_id") == [1]
    loads.stream_batches(warehouse, stream)
    assert (
        values(warehouse.read(RAW), "commande_id")
        == values(warehouse.read(LINES.refined), "commande_id")
        == [1, 2]
    )


@pytest.mark.parametrize(
    ("job", "table", "counter"),
    [
        (
            partial(reports.stream_summary, summary=SALES_SUMMARY),
            LIVE_SALES,
            "totale_commandes",
        ),
        (reports.stream_sales_per_day, reports.LIVE_DAILY_SALES, "n_orders"),
        (alerts.stream_stock_alerts, alerts.STOCKOUTS, "n_readings"),
    ],
    ids=["summary", "daily sales", "stockouts"],
)
def test_micro_batch_retry_after_upsert_is_idempotent(
    warehouse, deliver, monkeypatch, job, table, counter
):
    original_upsert = type(table).upsert

    def upsert_and_crash(*args):
        original_upsert(*args)
        raise OSError("simulated crash")

    job(warehouse, deliver(line(1, stock=0)))
    stream = deliver(
        line(1, stock=0, received_at=at_minute(1)),
        line(2, stock=0, received_at=at_minute(1)),
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(type(table), "upsert", upsert_and_crash)
        job(warehouse, stream)
    job(warehouse, stream)
    assert values(table.read(warehouse), counter) == [2]


def test_orders_marked_counted_before_crash_are_reported_after_restart(
    warehouse, deliver
):
    stream = deliver(line(1), line(2))
    with crash_after(1):
        reports.stream_sales_per_day(warehouse, stream)
    reports.stream_sales_per_day(warehouse, stream)
    assert values(reports.LIVE_DAILY_SALES.read(warehouse), "n_orders") == [2]


@pytest.mark.parametrize("rewrite", ["compact", "replace"])
@pytest.mark.parametrize("report_written", [False, True])
def test_restart_after_rewrite_and_retention_matches_clean_run(
    warehouse, deliver, monkeypatch, rewrite, report_written
):
    live_table = reports.LIVE_DAILY_SALES
    original_upsert = type(live_table).upsert

    def simulate_crash(*args):
        if report_written:
            original_upsert(*args)
        raise OSError("simulated crash")

    reports.stream_sales_per_day(warehouse, deliver(line(1)))
    stream = deliver(
        *(line(order_id, received_at=at_minute(1)) for order_id in (1, 2, 3))
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(type(live_table), "upsert", simulate_crash)
        reports.stream_sales_per_day(warehouse, stream)
    for table in (reports.counted_orders(live_table), live_table.log):
        if rewrite == "compact":
            compaction.compact(warehouse, table)
        else:
            warehouse.replace({table: warehouse.read(table)})
        apply_retention(warehouse, table)
    reports.stream_sales_per_day(warehouse, stream)
    assert values(live_table.read(warehouse), "n_orders") == [3]


def test_file_with_missing_columns_fails_stream_or_is_quarantined(
    spark, warehouse, deliver, tmp_path
):
    def drop_columns(*names):
        return {name: dtype for name, dtype in BATCH_TYPES.items() if name not in names}

    with pytest.raises(Exception, match="missing columns: email"):
        loads.stream_batches(
            warehouse, deliver(line(1), line(2), types=drop_columns("email"))
        )
    assert warehouse.read(RAW).isEmpty()

    deliver(
        line(3, received_at=at_minute(1)), types=drop_columns("stock", "commande_id")
    )
    deliver(
        line(1, email=None, received_at=at_minute(2)),
        types={"note": "string", **dict(reversed(BATCH_TYPES.items()))},
    )
    deliver(line(4), types=drop_columns("received_at", "date_commande", "sous_total"))
    permissive_stream = read_inbox(
        spark, str(tmp_path / "inbox"), BATCH_TYPES, report_missing=True
    )
    with crash_after(2):
        loads.stream_batches(warehouse, permissive_stream)
    loads.stream_batches(warehouse, permissive_stream)
    assert values(warehouse.read(loads.BATCH_LEDGER)) == [
        (BASE_TIME, "rejected", "email", 2, 0),
        (at_minute(1), "rejected", "commande_id,stock", 1, 0),
        (at_minute(2), "loaded", "", 1, 1),
        (None, "rejected", "date_commande,sous_total,received_at", 1, 0),
    ]
    assert values(warehouse.read(loads.REJECTED_BATCHES), "commande_id") == [
        1,
        2,
        4,
        None,
    ]
    assert values(warehouse.read(LINES.refined), "commande_id") == [1]


def test_retries_split_and_close_gaps(warehouse, deliver):
    def ingest_and_get_gaps(*minutes):
        monitors.stream_endpoint_gaps(
            warehouse, deliver(*map(response, minutes), types=RESPONSE_TYPES)
        )
        return values(
            monitors.get_closed_gaps(warehouse), "gap_start", "gap_end", "missed_runs"
        )

    assert ingest_and_get_gaps(10, 11, 16) == [(at_minute(11), at_minute(16), 4)]
    assert ingest_and_get_gaps(13, 11) == [
        (at_minute(11), at_minute(13), 1),
        (at_minute(13), at_minute(16), 2),
    ]
    assert ingest_and_get_gaps(12, 14, 7, 17) == [
        (at_minute(7), at_minute(10), 2),
        (at_minute(14), at_minute(16), 1),
    ]


def test_late_arriving_retry_is_counted_in_its_original_windows(warehouse, deliver):
    retry = response(3, "é", minute=0, fetched_at=at_minute(9001))
    for feed_response in (
        response(1, minute=0, http_status=500),
        response(2, minute=9000),
        retry,
    ):
        monitors.stream_endpoint_health(
            warehouse, deliver(feed_response, types=RESPONSE_TYPES)
        )
    windows = values(monitors.FEED_HEALTH.read(warehouse).drop("url"))
    assert windows[:2] == [(at_minute(-5), 2, 1, 2), (at_minute(0), 2, 1, 2)]


def test_payment_alert_fires_once_and_only_after_deadline(warehouse, deliver):
    def ingest_and_get_alerts(stream):
        alerts.stream_payment_alerts(warehouse, stream)
        return values(
            warehouse.read(alerts.UNPAID_ORDER_ALERTS), "commande_id", "had_failure"
        )

    deadline = BASE_TIME + WEEK
    assert (
        ingest_and_get_alerts(
            deliver(
                line(1, statut_paiement="failed"), line(2, statut_paiement="pending")
            )
        )
        == []
    )
    assert ingest_and_get_alerts(deliver(line(2, received_at=deadline))) == []
    past_deadline_stream = deliver(
        line(None, received_at=deadline + timedelta(microseconds=1))
    )
    with crash_after(1):
        ingest_and_get_alerts(past_deadline_stream)
    assert ingest_and_get_alerts(past_deadline_stream) == [(1, True)]
    later = deadline + WEEK
    assert ingest_and_get_alerts(
        deliver(
            line(1, received_at=later), line(2, statut_paiement=None, received_at=later)
        )
    ) == [(1, True)]


def test_live_table_log_compaction_preserves_rows_and_view(spark, catalogued):
    live_table = replace(monitors.FEED_GAPS, fold_after=2)
    for tag, changes in enumerate(
        [{"a": 1, "b": 1, "c": 1}, {"a": 2, "b": None}, {"c": 3}]
    ):
        df = make_df(
            spark,
            [{"url": url, "missed_runs": runs} for url, runs in changes.items()],
            live_table.table.types,
        )
        live_table.upsert(
            catalogued, df.withColumn("withdrawn", df.missed_runs.isNull()), str(tag)
        )
    assert catalogued.read(live_table.log).count() == 3
    for current_df in (
        live_table.read(catalogued),
        catalogued.catalog.read(live_table.table),
    ):
        assert values(current_df, "url", "missed_runs") == [("a", 2), ("c", 3)]
