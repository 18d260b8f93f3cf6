"""Small input tables with many edge cases. All data, including the malformed values, is synthetic.

Timestamps span midnight and a DST gap and are not always on the hour. Locations include the pole
and the date line. Rows are skewed, with a third sharing one name, and a tenth are duplicated.
"""

import json
import math
from datetime import datetime, timedelta
from random import Random

from barolake.weather.tables import MEASURES, SCHEMAS
from tests.builders import at, make_response, time_text

_NAMES = ["Hot"] * 5 + [
    "",
    "006",
    "hot",
    "Hot ",
    "a/b=c%",
    "Río",
    "Río",
    "霧𠮷",
    "￮",
    None,
]
_LONG_NAMES = ["𠮷" * 255, "x" * 255 + " "]
_POSITIONS = [
    (0.0, 179.99),
    (0.01, -179.99),
    (0.0, 180.0),
    (89.99, 10.0),
    (89.99, -170.0),
    (-34.65, -58.57),
    (-34.65, -58.57),
    (-34.68, -58.6),
    (-34.72, -58.6),
    (32767.9, -32768.9),
    (32768.0, math.inf),
    (math.nan, 1.0),
    (None, None),
]
_VALID_VALUES = {
    "temp_c": [10.5] * 8 + [-90.0, 60.0, 1.0, 19.5],
    "pressure_mb": [1000.0, 1013.2, 850.0, 1100.0],
    "precip_mm": [0.0, 0.0, 0.2, 0.2, 1.5, 400.0],
    "humidity": [0.0, 55.0, 71.0, 100.0],
}
_EDGE_CASE_VALUES = [None, math.nan, math.inf, -math.inf, -1.0, 1100.5]
_EDGE_CASE_JSON_VALUES = [None, "n/a", "1.5", True, [1], {"value": 1}]
_BAD_TIMES = [
    None,
    "",
    "unknown",
    "2025-02-30 1:00",
    "2025-03-09 27:00",
    "2025-03-09T01:00",
]
_CONDITIONS = ["Mist", "Mist", "mist", "Rain", "", None, "y" * 256]
_BAD_BODIES = [
    None,
    "",
    "<html>",
    "[]",
    "{}",
    "7",
    '{"location":{"na',
    '{"location":{}} trailing',
]
_RUNS = [*map(at, (1.03, 2.5, 3.04, 4.01, 4.6, 5.03, 9.7)), datetime(2025, 3, 9, 6, 5)]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _RandomRowGenerator(seed)
    watermarks = {
        "history_responses": ("time", at(22, day=8)),
        "source_observations": ("updated_at", at(2)),
        "bronze_current": ("current_last_updated", at(0, day=20)),
        "bronze_history": ("hour_time", at(2)),
    }
    extracted_columns = [
        name for name in SCHEMAS["source_observations"] if name != "operator_note"
    ]
    return {
        "ingest_runs": [{"run_utc": run} for run in _RUNS],
        "ingest_marks": [
            {"dataset": dataset, "incremental_column": column, "mark_value": value}
            for dataset, (column, value) in watermarks.items()
        ],
        "source_catalog": [
            {
                "table_name": "source_observations",
                "column_name": name,
                "column_pos": extracted_columns.index(name) + 1,
                "sql_type": (
                    "VARCHAR(255)" if name.endswith(("name", "text")) else "ANY"
                ),
                "is_nullable": name not in ("id", "humidity"),
                "is_primary_key": name == "id",
            }
            for name in sorted(extracted_columns)
        ],
        "tracked_locations": [
            {"location_id": n, "q": f"search {n % 3}"} for n in range(3, 12)
        ],
        "current_responses": generator.with_copies(generator.current_response, 150),
        "history_responses": generator.with_copies(generator.history_response, 150),
        "bronze_current": generator.with_copies(generator.snapshot, 300),
        "bronze_history": generator.with_copies(generator.hour, 700),
        "reading_updates": generator.with_copies(generator.update, 200),
        "source_observations": [generator.observation(3 * n) for n in range(200)],
        "warehouse_current": [generator.loaded_snapshot(3 * n) for n in range(30)],
        "warehouse_history": [generator.loaded_hour(3 * n) for n in range(300)],
    }


class _RandomRowGenerator(Random):
    def mostly(
        self, default: object, edge_cases: list, odd_share: float = 0.12
    ) -> object:
        return self.choice(edge_cases) if self.random() < odd_share else default

    def with_copies(self, make_row, count: int) -> list[dict]:
        rows = [make_row(7 * n - 70) for n in range(count)]
        rows += self.choices(rows, k=count // 10)
        self.shuffle(rows)
        return rows

    def name(self) -> str | None:
        return self.mostly(self.choice(_NAMES), _LONG_NAMES, 0.05)

    def time(self) -> datetime | None:
        hour = at(self.randrange(-8, 30))
        return self.mostly(
            hour, [None, hour + timedelta(minutes=30), hour + timedelta.resolution]
        )

    def measures(
        self, edge_cases: list = _EDGE_CASE_VALUES, odd_share: float = 0.12
    ) -> dict:
        return {
            m: self.mostly(self.choice(_VALID_VALUES[m]), edge_cases, odd_share)
            for m in MEASURES
        }

    def landed(self, landing_id: int) -> dict:
        latitude, longitude = self.choice(_POSITIONS)
        return {
            "landing_id": landing_id,
            "run_utc": self.mostly(self.choice(_RUNS), [at(8)]),
            "location_name": self.name(),
            "location_region": self.mostly("North", ["South", "", None], 0.3),
            "location_country": self.mostly("X", ["Y", None]),
            "location_lat": latitude,
            "location_lon": longitude,
        }

    def snapshot(self, landing_id: int) -> dict:
        return self.landed(landing_id) | {
            "location_localtime": self.mostly(
                time_text(at(self.randrange(12) + 0.5)), _BAD_TIMES
            ),
            "current_last_updated": self.time(),
            "current_condition_text": self.choice(_CONDITIONS),
            **{f"current_{name}": value for name, value in self.measures().items()},
        }

    def hour(self, landing_id: int) -> dict:
        timestamp = self.time()
        return self.landed(landing_id) | {
            "hour_time": timestamp,
            "update_date": self.mostly(
                timestamp and timestamp.date(), [None, at(0, day=1).date()]
            ),
            "update_hour": self.mostly(timestamp and timestamp.hour, [None, 300, -1]),
            "condition_text": self.choice(_CONDITIONS),
            **self.measures(),
        }

    def update(self, update_id: int) -> dict:
        key = {"location_name": self.name(), "hour_time": self.time()}
        return (
            {"update_id": update_id, "received_utc": at(1)}
            | key
            | self.measures(odd_share=0.5)
        )

    def observation(self, row_id: int) -> dict:
        measures = self.measures()
        return {
            "id": row_id,
            "location_name": self.name(),
            "requested_at": self.time(),
            "updated_at": self.time(),
            "temperature": measures["temp_c"],
            "humidity": measures["humidity"],
            "condition_text": self.choice(_CONDITIONS),
        }

    def loaded_snapshot(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "location_name": self.mostly(self.name(), ["Gone"]),
            "region_name": self.mostly("North", [None]),
            "country_name": "X",
            "local_time": self.time(),
            "latitude": self.choice([-34, -1, None]),
            "longitude": -58,
            "condition_text": self.choice(_CONDITIONS),
        }

    def loaded_hour(self, row_id: int) -> dict:
        return {
            "id": row_id,
            "location_name": self.name(),
            "obs_date": self.mostly(at(0), [None, datetime(1900, 1, 1), at(5)]),
            "obs_hour": self.mostly(self.randrange(4), [None]),
            **dict.fromkeys(MEASURES, self.choice([-1.0, 0.0, math.nan, None])),
        }

    def item(self, time_field: str, timestamp: datetime) -> object:
        fields = {
            time_field: self.mostly(time_text(timestamp), _BAD_TIMES, 0.04),
            "condition": self.mostly({"text": "Mist"}, [None, {}, "Mist", {"text": 7}]),
            **self.measures(_EDGE_CASE_JSON_VALUES, 0.02),
        }
        return self.mostly(fields, [None, 5, "text", [fields], {}], 0.04)

    def answer(self, request_id: int, run_utc: datetime, content: dict) -> dict:
        location = {
            "name": self.mostly(self.name(), [6, True, ["a"]]),
            "region": self.mostly(f"Region {self.randrange(40)}", [None]),
            "country": "X",
            "lat": self.mostly(-34.65, [*_EDGE_CASE_JSON_VALUES, 99999]),
            "lon": 58,
            "localtime": self.mostly(time_text(at(self.randrange(4))), _BAD_TIMES),
        }
        extras = self.mostly(
            {}, [{"notices": [[{"level": 1}], []], "empty": {}, "Odd key": False}]
        )
        payload = {
            "location": self.mostly(location, [None, "text", []]),
            **content,
            **extras,
        }
        json_options = self.choice([{}, {"indent": 1}, {"ensure_ascii": False}])
        return make_response(
            request_id,
            run_utc,
            payload,
            location_id=self.randrange(10),
            http_status=self.mostly(200, [None, 204, 399, 400, 503], 0.3),
            body=self.mostly(json.dumps(payload, **json_options), _BAD_BODIES),
        )

    def current_response(self, request_id: int) -> dict:
        current = self.item("last_updated", at(2.25))
        return self.answer(request_id, self.choice(_RUNS), {"current": current})

    def history_response(self, request_id: int) -> dict:
        run_utc = self.choice(_RUNS)
        hours = [
            self.item("time", at(run_utc.hour - self.choice([1, 2, 2, 2.5, 3, 3, 4])))
            for _ in range(self.randrange(7))
        ]
        days = self.mostly(
            [{"hour": hours}], [[], [{}, {"hour": hours}], [{"hour": {}}], None]
        )
        return self.answer(request_id, run_utc, {"forecast": {"forecastday": days}})
