"""Idempotent merges and upserts: reapplying the same changes leaves the data values unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.functions.numbers import nan_to_null
from barolake.operators.joins import lookup_join, union_by_name
from barolake.scratch import store


def update_cells(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str], id_column: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite cells of ``target_df`` with the non-null, non-NaN values of the matching update.

    No target rows or columns are added or removed, and key matching is null-safe. Updates are
    rejected as ambiguous if their key has multiple update ids. Returns the updated rows, with the
    number of overwritten cells in ``n_cells``, and the rejected updates.
    """
    shared_columns = [
        name
        for name in target_df.columns
        if name in updates_df.columns and name not in keys
    ]
    update_aliases = {
        name: f"_new_{name}" for name in shared_columns if name != id_column
    }
    is_ambiguous = F.min(id_column) != F.max(id_column)
    updates_by_key = store(
        updates_df.groupBy(*keys).agg(
            is_ambiguous.alias("_ambiguous"),
            *(
                F.when(~is_ambiguous, F.max(nan_to_null(F.col(c)))).alias(
                    update_aliases[c]
                )
                for c in update_aliases
            ),
        )
    )
    n_cells = sum(
        F.col(alias).isNotNull().cast("int") for alias in update_aliases.values()
    )
    updated_df = (
        lookup_join(target_df, updates_by_key, keys, nulls_match=True)
        .withColumns(
            {name: F.coalesce(alias, name) for name, alias in update_aliases.items()}
        )
        .select(*target_df.columns, n_cells.alias("n_cells"))
    )
    rejected_df = lookup_join(
        updates_df, updates_by_key, keys, nulls_match=True
    ).filter("_ambiguous")
    return updated_df, rejected_df.select(*updates_df.columns)


def upsert_cells(
    target_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Upsert by key, setting each cell to the non-null, non-NaN value with the greatest update id.

    ``target_df`` must have one row per key and ``updates_df`` one per id. ``n_updates`` counts the
    updates per key; ``change_kind`` is ``inserted``, ``updated`` or ``kept``. Uses a single
    aggregation and no join.
    """
    combined_df = union_by_name(
        [
            target_df.select(*keys, *value_columns),
            updates_df.select(*keys, *value_columns, id_column),
        ]
    )
    is_target = F.col(id_column).isNull()
    merged_columns = []
    for name in value_columns:
        value = nan_to_null(F.col(name))
        latest_value = F.max_by(value, F.when(value.isNotNull(), F.col(id_column)))
        merged_columns.append(
            F.coalesce(latest_value, F.max(F.when(is_target, value))).alias(name)
        )
    n_updates = F.count(id_column)
    change_kind = F.when(~F.bool_or(is_target), "inserted").when(
        n_updates > 0, "updated"
    )
    return combined_df.groupBy(*keys).agg(
        *merged_columns,
        n_updates.alias("n_updates"),
        change_kind.otherwise("kept").alias("change_kind"),
    )


def upsert_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert whole rows: replace target rows that match a source key, and insert new keys.

    Each side must have one row per key. ``change_kind`` is ``inserted``, ``replaced`` or ``kept``.
    """
    existing_df = target_df.select(*source_df.columns, F.lit(False).alias("_incoming"))
    combined_df = existing_df.unionByName(
        source_df.withColumn("_incoming", F.lit(True))
    )
    change_kind = F.when(F.bool_and("_incoming"), "inserted").when(
        F.bool_or("_incoming"), "replaced"
    )
    return combined_df.groupBy(*keys).agg(
        *(
            F.max_by(name, "_incoming").alias(name)
            for name in source_df.columns
            if name not in keys
        ),
        change_kind.otherwise("kept").alias("change_kind"),
    )


def select_rows_to_insert(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one source row for each key missing from ``target_df``. Key matching is null-safe.

    A single aggregation, which starts map-side, removes both duplicates and existing keys.
    """
    combined_df = union_by_name(
        [source_df, target_df.select(*keys, F.lit(True).alias("_stored"))]
    )
    first_values = [
        F.first(name).alias(name) for name in source_df.columns if name not in keys
    ]
    per_key_df = combined_df.groupBy(*keys).agg(
        F.count("_stored").alias("_n_stored"), *first_values
    )
    return per_key_df.filter(F.col("_n_stored") == 0).select(*source_df.columns)


def replace_groups(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each key in ``source_df``, replace all of its target rows with all of its source rows."""
    source_keys = store(source_df.select(*keys).distinct())
    return lookup_join(
        target_df, source_keys, keys, "left_anti", nulls_match=True
    ).unionByName(source_df)


def latest_batch_per_key(
    df: DataFrame, keys: Sequence[str], batch_column: str
) -> DataFrame:
    """For each key, return all of its rows from the latest batch that contains it."""
    latest_batches = store(
        df.groupBy(*keys).agg(F.max(batch_column).alias(batch_column))
    )
    return lookup_join(
        df, latest_batches, [*keys, batch_column], "left_semi", nulls_match=True
    )
