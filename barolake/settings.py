"""Deployment settings loaded from an INI file. All sections and most keys are optional."""

import re
from collections.abc import Mapping
from configparser import ConfigParser, SectionProxy
from dataclasses import dataclass, field, replace
from datetime import timedelta
from pathlib import Path

from pyspark.sql import SparkSession

from barolake.scratch import new_scratch_path
from barolake.sources.lake import DEFAULT_BUCKETS
from barolake.sources.service import Service
from barolake.sources.sql import Database
from barolake.weather.rules import HOURLY, Schedule
from barolake.weather.workspace import Workspace


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _parse_table_name(text: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", text):
        raise ValueError(f"expected table or schema.table, not {text!r}")
    return text


_DATABASE_KEYS = {
    "url": str,
    "user": str,
    "password": str,
    "connections": int,
    "batch_size": int,
}
_SECTION_KEYS = {
    "lake": {"root": str, "n_buckets": int},
    "service": {
        "base_url": str,
        "token": str,
        "timeout": float,
        "connections": int,
        "calls_per_second": float,
        "attempts": int,
        "retry_wait": float,
        "requests_per_wave": int,
    },
    "warehouse": _DATABASE_KEYS,
    "targets": {
        "warehouse_current": _parse_table_name,
        "warehouse_history": _parse_table_name,
    },
    "source": _DATABASE_KEYS,
    "schedule": {
        "utc_offset": _parse_minutes,
        "lag": _parse_minutes,
        "width": _parse_minutes,
    },
}
_REQUIRED_KEYS = {
    "service": {"base_url", "token"},
    "warehouse": {"url"},
    "source": {"url"},
}
_SECTION_FACTORIES = {
    "service": Service,
    "warehouse": Database,
    "targets": dict,
    "source": Database,
    "schedule": Schedule,
}


@dataclass(frozen=True)
class Settings:
    """Configuration for the lake, the weather service, the databases and the run schedule."""

    root: str | None = None
    n_buckets: int = DEFAULT_BUCKETS
    service: Service | None = None
    warehouse: Database | None = None
    targets: Mapping[str, str] = field(default_factory=dict)
    source: Database | None = None
    schedule: Schedule = HOURLY

    def workspace(self, spark: SparkSession) -> Workspace:
        """Build a workspace from these settings, using a new scratch path if no root is set."""
        root = self.root or new_scratch_path(spark)
        return Workspace(spark, root, self.warehouse, self.n_buckets, self.targets)


def read_settings(path: Path) -> Settings:
    """Read a settings file, rejecting unknown sections and keys to catch typos."""
    parser = ConfigParser(interpolation=None)
    parser.read_string(path.read_text(encoding="utf-8"), source=str(path))
    settings = Settings()
    for name in parser.sections():
        values = _parse_section(parser[name])
        if name in _SECTION_FACTORIES:
            values = {name: _SECTION_FACTORIES[name](**values)}
        settings = replace(settings, **values)
    return settings


def _parse_section(section: SectionProxy) -> dict[str, object]:
    if section.name not in _SECTION_KEYS:
        raise ValueError(f"unknown section [{section.name}]")
    converters = _SECTION_KEYS[section.name]
    if unknown := sorted(section.keys() - converters.keys()):
        raise ValueError(f"unknown keys in [{section.name}]: {', '.join(unknown)}")
    if missing := sorted(_REQUIRED_KEYS.get(section.name, set()) - section.keys()):
        raise ValueError(f"missing keys in [{section.name}]: {', '.join(missing)}")
    return {key: converters[key](text) for key, text in section.items()}
