"""Call the weather service from the executors for each row in a DataFrame of requests."""

import http.client
import sys
import time
import urllib.parse
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# API protocol: query parameters sent with every request, and the auth token header.
FIXED_PARAMETERS = {"aqi": "no", "alerts": "no"}
TOKEN_HEADER = "key"

_RESPONSE_SCHEMA = pa.schema(
    {"http_status": pa.int32(), "body": pa.string(), "error_text": pa.string()}
)
_RESPONSES_PER_BATCH = 500


@dataclass(frozen=True)
class HttpRequest:
    """A GET request. ``context`` passes the row's ``context`` column to transports that need it."""

    url: str
    params: Mapping[str, str]
    headers: Mapping[str, str] = field(repr=False)
    timeout: float
    context: object = None


Transport = Callable[[HttpRequest], tuple[int, str | None]]
"""Returns the response status and body. Any exception is treated as a connection failure."""


class HttpTransport:
    """HTTP(S) transport. Each task has its own copy and reuses its connection."""

    def __init__(self) -> None:
        self._open: dict[tuple[str, str], http.client.HTTPConnection] = {}

    def __call__(self, request: HttpRequest) -> tuple[int, str]:
        scheme, host, path, *_ = urllib.parse.urlsplit(request.url)
        if (scheme, host) not in self._open:
            connection_classes = {
                "https": http.client.HTTPSConnection,
                "http": http.client.HTTPConnection,
            }
            self._open[scheme, host] = connection_classes[scheme](
                host, timeout=request.timeout
            )
        connection = self._open[scheme, host]
        try:
            query = urllib.parse.urlencode(request.params)
            connection.request("GET", f"{path}?{query}", headers=request.headers)
            response = connection.getresponse()
            return response.status, response.read().decode(errors="replace")
        except Exception:
            # Force the next request to reconnect.
            connection.close()
            raise


@dataclass(frozen=True)
class Service:
    """Connection, rate limit and retry settings for the weather service.

    ``connections`` tasks run concurrently and share the ``calls_per_second`` limit. Connection
    failures, HTTP 429 and server errors are retried, up to ``attempts`` attempts in total, with
    exponential backoff starting at ``retry_wait`` seconds. Responses are written in batches of
    about ``requests_per_wave``.
    """

    base_url: str
    token: str = field(repr=False)
    timeout: float = 30.0
    connections: int = 8
    calls_per_second: float | None = None
    attempts: int = 3
    retry_wait: float = 1.0
    requests_per_wave: int = 100_000
    transport: Transport = field(default_factory=HttpTransport)


def fetch(requests_df: DataFrame, service: Service) -> DataFrame:
    """Send requests and add ``http_status``, ``body`` and ``error_text``, keeping failed rows.

    ``requests_df`` must have ``endpoint``, ``request_id``, ``q`` and ``dt``. Every action on the
    result calls the service again, so write it once and read the files in downstream steps.
    """
    passthrough_columns = [name for name in requests_df.columns if name != "context"]
    request_columns = [
        name
        for name in requests_df.columns
        if name in ("endpoint", "q", "dt", "context")
    ]
    schema = StructType(
        [
            *requests_df.select(*passthrough_columns).schema,
            *from_arrow_schema(_RESPONSE_SCHEMA),
        ]
    )

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        connection = _RateLimitedConnection(service)
        for batch in batches:
            for start in range(0, len(batch), _RESPONSES_PER_BATCH):
                chunk = batch.slice(start, _RESPONSES_PER_BATCH)
                responses = [
                    connection.ask(row)
                    for row in chunk.select(request_columns).to_pylist()
                ]
                response_arrays = pa.array(
                    responses, pa.struct(_RESPONSE_SCHEMA)
                ).flatten()
                yield pa.record_batch(
                    [*chunk.select(passthrough_columns).columns, *response_arrays],
                    names=schema.names,
                )

    partitioned_df = requests_df.repartition(service.connections, "request_id")
    return partitioned_df.mapInArrow(fetch_batches, schema)


class _RateLimitedConnection:
    """A per-task client that throttles requests to its share of the rate limit."""

    def __init__(self, service: Service) -> None:
        self._service = service
        rate_limit = service.calls_per_second
        self._spacing = service.connections / rate_limit if rate_limit else 0.0
        self._next_call = 0.0

    def ask(self, row: dict) -> tuple[int | None, str | None, str | None]:
        service = self._service
        params = {"q": row["q"], **FIXED_PARAMETERS}
        if row["dt"] is not None:
            params["dt"] = row["dt"].isoformat()
        url = f"{service.base_url.rstrip('/')}/{row['endpoint']}"
        headers = {TOKEN_HEADER: service.token}
        request = HttpRequest(url, params, headers, service.timeout, row.get("context"))

        response = self._send(request)
        for retry in range(service.attempts - 1):
            status = response[0]
            if status is not None and status != 429 and status < 500:
                break
            time.sleep(service.retry_wait * 2**retry)
            response = self._send(request)
        return response

    def _send(self, request: HttpRequest) -> tuple[int | None, str | None, str | None]:
        if (delay := self._next_call - time.monotonic()) > 0:
            time.sleep(delay)
        self._next_call = time.monotonic() + self._spacing
        try:
            status, body = self._service.transport(request)
            if status >= 400:
                return status, self._without_token(body), f"status {status}"
        except Exception as exc:
            return None, None, self._without_token(f"{type(exc).__name__}: {exc}")
        return status, body, None

    def _without_token(self, text: str | None) -> str | None:
        """Redact the token, since error messages often echo the request and its headers."""
        token = self._service.token
        return text.replace(token, "***") if text and token else text
