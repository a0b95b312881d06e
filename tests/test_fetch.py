"""Test fetching and landing responses, using a dummy API key and no network requests."""

import io
import ssl
from email.message import Message
from pathlib import Path
from unittest.mock import patch
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from tests.harness import values
from tests.made_up import BASE_TIME, at_minute, make_df, response
from tillhouse.schema import RESPONSE_TYPES
from tillhouse.sources.fetch import FeedUnavailableError, fetch_feed
from tillhouse.sources.http_client import API_KEY_ENV_VAR, HttpResponse, HttpsClient
from tillhouse.sources.landing import (
    FAILED_RUNS,
    LANDED_RESPONSES,
    land_responses,
    get_run_outcomes,
)
from tillhouse.storage.lease import WarehouseBusyError, WriterLease
from tillhouse.storage.warehouse import Warehouse

URL = "https://shop.example/orders.csv"


def fake_http_response(url=URL):
    return addinfourl(
        io.BytesIO("\N{BYTE ORDER MARK}é\r\n".encode()), Message(), url, 200
    )


def test_client_sends_api_key_from_environment_over_verified_tls(monkeypatch):
    monkeypatch.setenv(API_KEY_ENV_VAR, "made-up-key")
    client = HttpsClient.from_environment(timeout=7)
    with patch("urllib.request.urlopen", return_value=fake_http_response()) as urlopen:
        assert client(URL) == HttpResponse(200, "\N{BYTE ORDER MARK}é\r\n", "utf-8")
    (request,), kwargs = urlopen.call_args
    assert (request.unredirected_hdrs, request.headers) == (
        {"X-api-key": "made-up-key"},
        {},
    )
    assert kwargs["timeout"] == 7
    assert (
        kwargs["context"].verify_mode == ssl.CERT_REQUIRED
        and kwargs["context"].check_hostname
    )
    assert "made-up-key" not in repr(client)


def test_client_requires_api_key(monkeypatch):
    monkeypatch.delenv(API_KEY_ENV_VAR, raising=False)
    with pytest.raises(RuntimeError, match=API_KEY_ENV_VAR):
        HttpsClient.from_environment()


def test_client_returns_http_error_status():
    with patch(
        "urllib.request.urlopen", side_effect=HTTPError(URL, 429, "", Message(), None)
    ):
        assert HttpsClient("made-up-key")(URL) == HttpResponse(429)


def test_client_rejects_non_https_urls_and_redirects():
    with patch(
        "urllib.request.urlopen", return_value=fake_http_response("http://shop.example")
    ) as urlopen:
        with pytest.raises(ConnectionError):
            HttpsClient("made-up-key")("http://shop.example")
        urlopen.assert_not_called()
        with pytest.raises(ConnectionError):
            HttpsClient("made-up-key")(URL)


@pytest.mark.parametrize(
    ("content", "declared", "text", "charset"),
    [
        ("Orléans".encode("latin-1"), "", "Orléans", "iso-8859-1"),
        ("Orléans".encode("latin-1"), "; charset=utf-8", "Orléans", "iso-8859-1"),
        ("Orléans".encode(), "; charset=UTF-8", "Orléans", "utf-8"),
        ("Orléans".encode(), "; charset=utf8mb4", "Orléans", "utf-8"),
        ("Orléans".encode(), "; charset=hex", "Orléans", "utf-8"),
        (b"5 \x80", '; charset="Windows-1252"', "5 €", "windows-1252"),
        (b"\x80\x81", "; charset=windows-1252", "\x80\x81", "iso-8859-1"),
        (b"", "; charset=utf8mb4", "", "utf-8"),
    ],
)
def test_client_decodes_body_losslessly_for_any_declared_charset(
    content, declared, text, charset
):
    headers = Message()
    headers["Content-Type"] = f"text/csv{declared}"
    client = HttpsClient(
        "made-up-key",
        opener=lambda *_, **__: addinfourl(io.BytesIO(content), headers, URL, 200),
    )
    assert client(URL) == HttpResponse(200, text, charset)


def test_lands_responses_despite_concurrent_writer_and_malformed_url(spark, warehouse):
    def opener(request, timeout):
        return addinfourl(io.BytesIO(b"body"), Message(), request.full_url, 200)

    endpoints_df = make_df(
        spark, [{"url": URL}, {"url": "https://[broken"}], {"url": "string"}
    )
    with Warehouse(spark, warehouse.location, None).writing(), pytest.raises(
        FeedUnavailableError, match="1 endpoints"
    ):
        fetch_feed(
            warehouse,
            endpoints_df,
            HttpsClient("made-up-key", opener=opener),
            BASE_TIME,
            retry_delay=0,
        )
    assert values(get_run_outcomes(warehouse), "url", "outcome") == [
        ("https://[broken", "failed"),
        (URL, "landed"),
    ]


def test_lands_responses_when_lease_expires_during_write(spark, warehouse):
    with patch.object(
        WriterLease, "confirm", side_effect=[WarehouseBusyError("ran out"), None, None]
    ):
        fetch_feed(
            warehouse,
            make_df(spark, [{"url": URL}], {"url": "string"}),
            lambda url: (200, "body"),
        )
    assert values(warehouse.read(LANDED_RESPONSES), "body") == ["body"]


def test_lands_successful_responses_once_when_another_endpoint_fails(
    spark, warehouse, tmp_path
):
    def client(url):
        call_log_path = Path(tmp_path, url)
        with call_log_path.open("a") as log:
            log.write(".")
        if url == "slow" and call_log_path.read_text() == ".":
            raise TimeoutError
        return (503 if url == "down" else 200), f"from {url}"

    endpoints_df = make_df(
        spark,
        [{"url": url} for url in ("fine", "fine", "slow", "down", None)],
        {"url": "string"},
    )
    for _ in range(2):
        with pytest.raises(FeedUnavailableError, match="1 endpoints"):
            fetch_feed(warehouse, endpoints_df, client, BASE_TIME, retry_delay=0)

    landed_df = warehouse.read(LANDED_RESPONSES)
    assert values(landed_df, "body", "attempts", "scheduled_at") == [
        ("from fine", 1, BASE_TIME),
        ("from slow", 2, BASE_TIME),
    ]
    assert values(warehouse.read(FAILED_RUNS), "url", "http_status") == [("down", 503)]
    assert [len((tmp_path / url).read_text()) for url in ("fine", "slow", "down")] == [
        1,
        2,
        4,
    ]


def test_failed_run_lands_on_second_attempt_but_not_third(spark, warehouse):
    first_attempts = [
        response(1, minute=0, http_status=500),
        response(2, minute=1, http_status=None),
    ]
    retries = [
        response(3, None, minute=0, fetched_at=at_minute(5)),
        response(4, minute=1, fetched_at=at_minute(6), http_status=404),
        response(5, "too late", minute=1, fetched_at=at_minute(11)),
    ]
    land_responses(warehouse, make_df(spark, first_attempts, RESPONSE_TYPES))
    assert values(get_run_outcomes(warehouse), "outcome", "attempts") == [
        ("failed", 1),
        ("failed", 1),
    ]
    for _ in range(2):
        land_responses(
            warehouse, make_df(spark, first_attempts + retries, RESPONSE_TYPES)
        )
    assert values(
        get_run_outcomes(warehouse), "outcome", "attempts", "response_id", "body_bytes"
    ) == [
        ("failed", 2, None, None),
        ("landed", 2, 3, 0),
    ]
