"""HTTP requests made by each task. This is the only Python code that the warehouse's jobs run on executors."""

import codecs
import logging
import os
import ssl
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlsplit

import pyarrow as pa

logger = logging.getLogger(__name__)

API_KEY_ENV_VAR = "TILLHOUSE_API_KEY"
LATIN_1 = "iso-8859-1"
# Maps Python codec names to their IANA charset names where the two differ.
_CHARSET_NAMES = {"iso8859-1": LATIN_1, "cp1252": "windows-1252"}

ATTEMPT_SCHEMA = pa.schema(
    {
        "response_id": pa.int64(),
        "url": pa.string(),
        "scheduled_at": pa.timestamp("us"),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.string(),
        "charset": pa.string(),
    }
)


class HttpResponse(NamedTuple):
    """An endpoint's response. The fetch job fills in ``response_id`` and ``fetched_at`` if the client does not."""

    http_status: int | None
    body: str | None = None
    charset: str | None = None
    response_id: int | None = None
    fetched_at: datetime | None = None


# Takes a URL and returns an HttpResponse, or at least a (status, body) tuple. Raises if there is no response.
Client = Callable[[str], tuple]


def decode_body(content: bytes, declared: str | None) -> tuple[str, str]:
    """Return the decoded text and the charset used: the declared one, Latin-1 if missing, or UTF-8 if unknown.

    If any bytes are invalid in that charset, the whole body is decoded as Latin-1, which is lossless.
    """
    try:
        text = content.decode(declared or LATIN_1)
        # Some codecs allow lone surrogates, which cannot be stored in a table.
        text.encode()
        codec_name = codecs.lookup(declared or LATIN_1).name
    except UnicodeError:
        return content.decode(LATIN_1), LATIN_1
    except (LookupError, ValueError):
        return decode_body(content, "utf-8")
    return text, _CHARSET_NAMES.get(codec_name, codec_name)


@dataclass(frozen=True)
class HttpsClient:
    """Client that sends the API key only over verified TLS and does not forward it on redirects.

    ``opener`` overrides ``urllib.request.urlopen``. Responses without a Content-Type header default to UTF-8.
    """

    api_key: str = field(repr=False)
    timeout: float = 30.0
    opener: Callable | None = None

    @classmethod
    def from_environment(cls, timeout: float = 30.0) -> "HttpsClient":
        if not os.environ.get(API_KEY_ENV_VAR):
            raise RuntimeError(f"set {API_KEY_ENV_VAR} to the feed's API key")
        return cls(os.environ[API_KEY_ENV_VAR], timeout)

    @cached_property
    def _tls(self) -> ssl.SSLContext:
        return ssl.create_default_context()

    def __call__(self, url: str) -> HttpResponse:
        if urlsplit(url).scheme != "https":
            raise ConnectionError(f"not an https address: {url}")
        req = request.Request(url)
        req.add_unredirected_header("X-API-Key", self.api_key)
        try:
            with self._open(req) as response:
                if urlsplit(response.url).scheme != "https":
                    raise ConnectionError(f"{url} redirects to an address without TLS")
                declared = (
                    response.headers.get_content_charset()
                    if "Content-Type" in response.headers
                    else "utf-8"
                )
                return HttpResponse(
                    response.status, *decode_body(response.read(), declared)
                )
        except HTTPError as error:
            return HttpResponse(error.code)
        except HTTPException as protocol_error:
            raise ConnectionError(f"broken answer from {url}") from protocol_error

    def _open(self, req: request.Request):
        if self.opener:
            return self.opener(req, timeout=self.timeout)
        return request.urlopen(req, timeout=self.timeout, context=self._tls)


@dataclass(frozen=True)
class PerEndpointClient:
    """Builds a client from each endpoint's row, for shops with their own API keys or timeouts."""

    client_for: Callable[[Mapping], Client]


def send_request(client: Client, url: str) -> HttpResponse:
    """Send one request. On an exception, return a response with no status so other endpoints are unaffected."""
    try:
        return HttpResponse(*client(url))
    except Exception as error:
        logger.info("no answer from %s: %r", url, error)
        return HttpResponse(None)


@dataclass(frozen=True)
class PartitionFetcher:
    """Fetches a partition's endpoints concurrently, retrying each until it succeeds or runs out of attempts."""

    client: Client | PerEndpointClient
    attempts: int
    retry_delay: float
    threads: int = 16

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Fetch in small chunks to limit how many response bodies a task holds in memory.
        chunk_size = 4 * self.threads
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    runs = pool.map(
                        self._run, batch.slice(start, chunk_size).to_pylist()
                    )
                    yield pa.RecordBatch.from_pylist(
                        [attempt for run in runs for attempt in run], ATTEMPT_SCHEMA
                    )

    def _run(self, endpoint: dict) -> list[dict]:
        client = (
            self.client.client_for(endpoint)
            if isinstance(self.client, PerEndpointClient)
            else self.client
        )
        attempts = []
        while len(attempts) < self.attempts:
            if attempts:
                time.sleep(self.retry_delay)
            response = send_request(client, endpoint["url"])
            attempts.append(
                {
                    **endpoint,
                    **response._asdict(),
                    "fetched_at": response.fetched_at or datetime.now(UTC),
                }
            )
            if (
                response.http_status is not None
                and response.http_status < HTTPStatus.BAD_REQUEST
            ):
                break
        return attempts
