"""Tests for the HTTP fetch operator, using offline stub transports and a dummy API token."""

import json
import time
from datetime import date
from itertools import pairwise
from unittest.mock import Mock, patch

import pytest

from barolake.sources.service import HttpRequest, HttpTransport, Service, fetch
from tests.comparison import assert_same_rows

BASE_URL = "https://weather.invalid/v1/"
TOKEN = "made-up-token"


def requests(spark, *queries, dt=None):
    rows = [("history.json", n, q, dt) for n, q in enumerate(queries)]
    return spark.createDataFrame(
        rows, "endpoint string, request_id long, q string, dt date"
    )


def test_request_includes_query_parameters_and_token(spark):
    def echo_transport(request):
        return 200, json.dumps(
            [request.url, request.params, request.headers, request.timeout]
        )

    service = Service(BASE_URL, TOKEN, timeout=5, transport=echo_transport)
    requests_df = requests(spark, "Río, X", dt=date(2025, 3, 9)).union(
        requests(spark, "Y")
    )
    sent_requests = {
        row.q: json.loads(row.body) for row in fetch(requests_df, service).collect()
    }
    assert sent_requests["Río, X"] == [
        "https://weather.invalid/v1/history.json",
        {"q": "Río, X", "aqi": "no", "alerts": "no", "dt": "2025-03-09"},
        {"key": TOKEN},
        5,
    ]
    assert "dt" not in sent_requests["Y"][1]


def test_failures_are_returned_as_rows_with_token_redacted(spark):
    def failing_transport(request):
        if request.params["q"] == "down":
            raise TimeoutError(f"sent {request.headers['key']}")
        if request.params["q"] == "odd":
            raise ValueError(f"cannot send {request.headers['key']}")
        if request.params["q"] == "denied":
            return 401, f"bad key {request.headers['key']}"
        return 200, ""

    service = Service(BASE_URL, TOKEN, attempts=1, transport=failing_transport)
    assert TOKEN not in repr(service)
    responses_df = fetch(requests(spark, "down", "denied", "fine", "odd"), service)
    assert_same_rows(
        responses_df.drop("endpoint", "q", "dt"),
        [
            (0, None, None, "TimeoutError: sent ***"),
            (1, 401, "bad key ***", "status 401"),
            (2, 200, "", None),
            (3, None, None, "ValueError: cannot send ***"),
        ],
    )


def test_only_transient_errors_are_retried(spark):
    attempts = []

    def status_transport(request):
        attempts.append(request.params["q"])
        n_attempts = attempts.count(request.params["q"])
        recovered = request.params["q"] == "429" and n_attempts == 2
        return 200 if recovered else int(request.params["q"]), str(n_attempts)

    service = Service(
        BASE_URL, TOKEN, attempts=3, retry_wait=0, transport=status_transport
    )
    responses_df = fetch(requests(spark, "429", "503", "400"), service).select(
        "http_status", "body"
    )
    assert_same_rows(responses_df, [(200, "2"), (503, "3"), (400, "1")])


def test_requests_respect_rate_limit(spark):
    service = Service(
        BASE_URL,
        TOKEN,
        connections=1,
        calls_per_second=10,
        transport=lambda request: (200, str(time.monotonic())),
    )
    times = [
        float(row.body) for row in fetch(requests(spark, *"abcdef"), service).collect()
    ]
    assert sum(later - earlier for earlier, later in pairwise(times)) > 0.45


def test_http_transport_reuses_connection_and_returns_error_statuses():
    transport = HttpTransport()
    request = HttpRequest(f"{BASE_URL}current.json", {"q": "a&b"}, {"key": TOKEN}, 3)
    with patch("http.client.HTTPSConnection") as mock_connect:
        connection = mock_connect.return_value
        connection.getresponse.return_value = Mock(status=429, read="más tarde".encode)
        assert [transport(request), transport(request)] == [(429, "más tarde")] * 2
        connection.getresponse.side_effect = TimeoutError
        with pytest.raises(TimeoutError):
            transport(request)
    mock_connect.assert_called_once_with("weather.invalid", timeout=3)
    connection.request.assert_called_with(
        "GET", "/v1/current.json?q=a%26b", headers={"key": TOKEN}
    )
    connection.close.assert_called_once()
