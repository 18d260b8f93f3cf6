"""Cleaning rules, range checks and extraction windows for the weather feed."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from barolake.functions.clock import HOUR, MINUTE, to_date
from barolake.operators.cleaning import DatasetSpec, FieldSpec
from barolake.weather.tables import MEASURES

# Location names are not unique, so the key also includes region and country.
PLACE_KEY = ("location_name", "location_region", "location_country")

# Sentinel values for missing data in silver and the warehouse.
DEFAULT_DATE = "1900-01-01"
DEFAULT_HOUR = 0
DEFAULT_NUMBER = -1
DEFAULT_CONDITION = "Nada"

CURRENT = DatasetSpec(
    fields=(
        FieldSpec("location_name", "location_name", "string"),
        FieldSpec("region_name", "location_region", "string"),
        FieldSpec("country_name", "location_country", "string"),
        FieldSpec("local_time", "location_localtime", "timestamp_ntz", DEFAULT_DATE),
        FieldSpec("latitude", "location_lat", "smallint", DEFAULT_NUMBER),
        FieldSpec("longitude", "location_lon", "smallint", DEFAULT_NUMBER),
        FieldSpec(
            "condition_text", "current_condition_text", "string", DEFAULT_CONDITION
        ),
    ),
    key="location_name",
    recency=("local_time",),
)

HISTORY = DatasetSpec(
    fields=(
        FieldSpec("location_name", "location_name", "string"),
        FieldSpec("obs_date", "update_date", "date", DEFAULT_DATE),
        FieldSpec("obs_hour", "update_hour", "tinyint", DEFAULT_HOUR),
        *(
            FieldSpec(measure, measure, "double", DEFAULT_NUMBER)
            for measure in MEASURES
        ),
    ),
    key="location_name",
    recency=("obs_date", "obs_hour"),
)

WAREHOUSE_TEXT_LENGTH = 255
WAREHOUSE_HISTORY = HISTORY.retyped({"obs_date": "timestamp_ntz", "obs_hour": "int"})

# Physically plausible range for each measure, with inclusive bounds.
PLAUSIBLE_RANGES = {
    "temp_c": (-90, 60),
    "pressure_mb": (850, 1100),
    "precip_mm": (0, 400),
    "humidity": (0, 100),
}


def is_plausible(measure: str) -> Column:
    """Return whether a measure is within its plausible range. NaN is out of range."""
    return F.col(measure).between(*PLAUSIBLE_RANGES[measure])


def plausible_or_null(measure: str) -> Column:
    """Return the measure if it is within its plausible range, otherwise null."""
    return F.when(is_plausible(measure), F.col(measure))


def is_wet() -> Column:
    """Return whether a row's precipitation is positive and within the plausible range."""
    return is_plausible("precip_mm") & (F.col("precip_mm") > 0)


@dataclass(frozen=True)
class Schedule:
    """A local-time extraction window of length ``width``, starting ``lag`` before each run."""

    utc_offset: timedelta = -3 * HOUR
    lag: timedelta = 5 * MINUTE
    width: timedelta = HOUR

    def local(self, utc: Column) -> Column:
        """Convert a UTC timestamp to local time."""
        return utc + self.utc_offset

    def window_start(self, run_utc: Column) -> Column:
        """Return the inclusive start of a run's window."""
        return run_utc + (self.utc_offset - self.lag)

    def window_end(self, run_utc: Column) -> Column:
        """Return the inclusive end of a run's window."""
        return run_utc + (self.utc_offset - self.lag + self.width)

    def first_run_reaching(self, local_time: datetime) -> datetime:
        """Return the earliest UTC start of a run whose window ends at or after ``local_time``."""
        return local_time - (self.utc_offset - self.lag + self.width)

    def covers(self, run_utc: Column, local_time: Column) -> Column:
        """Return whether ``local_time`` is within a run's window."""
        return local_time.between(self.window_start(run_utc), self.window_end(run_utc))

    def dates(self, run_utc: Column) -> Column:
        """Return an array of the calendar dates that a run's window spans."""
        start = to_date(self.window_start(run_utc))
        end = to_date(self.window_end(run_utc))
        return F.transform(
            F.sequence(F.lit(0), F.datediff(end, start)), lambda day: start + day
        )


HOURLY = Schedule()
