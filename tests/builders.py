"""Build small synthetic input tables and API responses for tests."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from barolake.weather.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hour: float, day: int = 9) -> datetime:
    """Return a timestamp in March 2025. On the 9th, New York has a DST gap from 2:00 to 3:00."""
    return datetime(2025, 3, day) + timedelta(hours=hour)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows using an input table's schema; missing columns are set to null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SCHEMAS[table].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables; any that are not provided are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def run_time_for_hour(hour: datetime) -> datetime:
    """Return the start time of a run whose window covers only the given local hour."""
    return hour + timedelta(hours=3, minutes=2)


def time_text(timestamp: datetime) -> str:
    return f"{timestamp:%Y-%m-%d} {timestamp.hour}:{timestamp:%M}"


def make_response(
    request_id: int, run_utc: datetime, payload: object, **columns: object
) -> dict:
    return {
        "request_id": request_id,
        "run_utc": run_utc,
        "location_id": 1,
        "q": "somewhere",
        "dt": run_utc.date(),
        "http_status": 200,
        "body": json.dumps(payload),
        **columns,
    }


def current_response(
    request_id: int, name: str, timestamp: datetime, condition: str, **columns
) -> dict:
    location = {
        "name": name,
        "region": "R",
        "country": "C",
        "localtime": time_text(timestamp),
    }
    current = {
        "last_updated": time_text(timestamp),
        "temp_c": 5.0,
        "condition": {"text": condition},
    }
    payload = {"location": location, "current": current}
    return make_response(request_id, run_time_for_hour(timestamp), payload, **columns)


def history_response(
    request_id: int, name: str, hour: datetime, temp_c: float, **columns
) -> dict:
    day = {"hour": [{"time": time_text(hour), "temp_c": temp_c}]}
    payload = {"location": {"name": name}, "forecast": {"forecastday": [day]}}
    return make_response(request_id, run_time_for_hour(hour), payload, **columns)


def make_history_watermark(timestamp: datetime) -> list[dict]:
    return [
        {
            "dataset": "history_responses",
            "incremental_column": "time",
            "mark_value": timestamp,
        }
    ]
