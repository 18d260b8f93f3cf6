"""Projection, casting and null handling, driven by one declarative spec per dataset."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.functions.clock import parse_time
from barolake.functions.numbers import nan_to_null
from barolake.operators.joins import lookup_join
from barolake.operators.latest import latest_per_key
from barolake.schema import Schema
from barolake.scratch import store


@dataclass(frozen=True)
class FieldSpec:
    """An output column. Nulls are filled with ``default``; without a default, the row is dropped."""

    name: str
    source: str
    data_type: str
    default: str | int | None = None


@dataclass(frozen=True)
class DatasetSpec:
    """A dataset's output columns, its key and the ordering columns that determine the latest row."""

    fields: tuple[FieldSpec, ...]
    key: str
    recency: tuple[str, ...]

    @property
    def schema(self) -> dict[str, str]:
        """The output column names mapped to their data types."""
        return {field.name: field.data_type for field in self.fields}

    @property
    def identity(self) -> list[str]:
        """The columns that identify an observation: the key and the recency columns."""
        return [self.key, *self.recency]

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null for a row to be kept."""
        return [field.name for field in self.fields if field.default is None]

    @property
    def defaults(self) -> dict[str, str | int]:
        """The default value of each optional column."""
        return {
            field.name: field.default
            for field in self.fields
            if field.default is not None
        }

    def retyped(self, types: Schema) -> "DatasetSpec":
        """Return a copy of the spec with the given column types overridden."""
        fields = (
            replace(f, data_type=types.get(f.name, f.data_type)) for f in self.fields
        )
        return replace(self, fields=tuple(fields))


def any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns), F.lit(False))


def select_and_rename(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a mapping of output name to source column."""
    return df.select(
        *(F.col(source).alias(name) for name, source in column_mapping.items())
    )


def cast_or_null(value: Column, from_type: str, to_type: str) -> Column:
    """Cast a value, returning null for NaN and for values the target type cannot represent.

    Fractions are truncated toward zero, and timestamp strings must match ``yyyy-MM-dd H:mm``.
    """
    if (from_type, to_type) == ("string", "timestamp_ntz"):
        return parse_time(value)
    return (nan_to_null(value) if from_type == "double" else value).try_cast(to_type)


def cast_columns(df: DataFrame, types: Schema) -> DataFrame:
    """Apply :func:`cast_or_null` to the named columns."""
    current_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: cast_or_null(F.col(name), current_types[name], dtype)
            for name, dtype in types.items()
        }
    )


def drop_null_keys(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null in a required column. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(~any_null(required))


def fill_defaults(
    df: DataFrame, defaults: Mapping[str, str | int], only_where: Column | None = None
) -> DataFrame:
    """Fill nulls with per-column defaults, optionally only in rows matching ``only_where``."""
    types = dict(df.dtypes)
    condition = F.lit(True) if only_where is None else only_where
    return df.withColumns(
        {
            name: F.coalesce(name, F.when(condition, F.lit(default).cast(types[name])))
            for name, default in defaults.items()
        }
    )


def conform(df: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Select, rename and cast to the spec, ``keep`` columns first. Invalid values become null."""
    column_mapping = {name: name for name in keep} | {
        f.name: f.source for f in spec.fields
    }
    return cast_columns(select_and_rename(df, column_mapping), spec.schema)


def clean(df: DataFrame, spec: DatasetSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Conform to the spec, drop rows with nulls in required columns and fill remaining nulls."""
    return fill_defaults(
        drop_null_keys(conform(df, spec, keep), spec.required), spec.defaults
    )


def clean_and_deduplicate(
    df: DataFrame,
    spec: DatasetSpec,
    tie_break: Sequence[str],
    keep: Sequence[str] = (),
    **aggregates: Column,
) -> DataFrame:
    """Clean the data and return the latest row per key, retaining the ``tie_break`` columns.

    ``keep`` columns pass through uncleaned. ``aggregates`` cover all cleaned rows of each key.
    """
    cleaned_df = clean(df, spec, [*tie_break, *keep])
    return latest_per_key(
        cleaned_df, [spec.key], [*spec.recency, *tie_break], **aggregates
    )


def clean_batches_with_null_keys(
    df: DataFrame, spec: DatasetSpec, batch: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform all rows, but apply null handling only to batches that contain a null key.

    ``was_cleaned`` flags the rows that belong to those batches.
    """
    typed_df = conform(df, spec, [*keep, batch])
    dirty_batches_df = typed_df.filter(F.col(spec.key).isNull()).select(
        batch, F.lit(True).alias("was_cleaned")
    )
    flagged_df = lookup_join(
        typed_df, store(dirty_batches_df.distinct()), [batch]
    ).fillna(False, ["was_cleaned"])
    needs_cleaning = F.col("was_cleaned")
    filtered_df = flagged_df.filter(~(needs_cleaning & any_null(spec.required)))
    filled_df = fill_defaults(filtered_df, spec.defaults, only_where=needs_cleaning)
    return filled_df.select(*keep, batch, "was_cleaned", *spec.schema)
