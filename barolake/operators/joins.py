"""Unions and skew-tolerant joins."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.scratch import Stored, store

_MAX_SALTED_KEYS = 200
# Salts hash to arbitrary partitions, so many are needed per task to balance the load.
_SALTS_PER_TASK = 16


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs_by_source: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Like :func:`union_by_name`, but prepend a ``label`` column with each row's source name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label), "*") for name, df in dfs_by_source.items()
    )
    return union_by_name(labelled_dfs)


def lookup_join(
    df: DataFrame,
    lookup: Stored,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise each hot key is salted in
    proportion to its frequency, and its lookup rows are replicated for every salt.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if lookup.fits_broadcast:
        return equi_join(df, F.broadcast(lookup.rows), keys, how, nulls_match)
    n_salts = _estimate_salt_count(df, _key_hash(df, lookup.rows, keys))
    salt = F.pmod(
        F.xxhash64(*_get_hashable_columns(df), F.spark_partition_id()), n_salts
    ).cast("int")
    replicated_df = lookup.rows.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted_df = df.withColumn("_salt", salt)
    # Without the hint, Spark estimates size from the files and may still broadcast the lookup.
    joined_df = equi_join(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"], how, nulls_match
    )
    return joined_df.drop("_salt")


def equi_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named columns, keeping the left side's column order and key values."""
    right_keys = {key: f"_right_{key}" for key in keys}
    operator = "<=>" if nulls_match else "="
    condition = F.expr(
        " AND ".join(
            f"`{key}` {operator} `{alias}`" for key, alias in right_keys.items()
        )
    )
    return left_df.join(right_df.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_parents_to_children(
    parents_df: DataFrame, children_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join unique parents to their children, adding ``has_parent`` and ``has_child``.

    Spark can neither broadcast nor split a hot key in a full outer join, so this unions a lookup
    join with the childless parents. ``children_df`` is scanned twice; materialize it first if it
    is expensive to compute.
    """
    parent_lookup = store(parents_df.withColumn("has_parent", F.lit(True)))
    joined_df = lookup_join(
        children_df.withColumn("has_child", F.lit(True)), parent_lookup, keys
    )
    childless_df = equi_join(
        parent_lookup.rows, children_df.select(*keys).distinct(), keys, "left_anti"
    )
    return union_by_name([joined_df, childless_df]).fillna(
        False, ["has_parent", "has_child"]
    )


def is_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a predicate for keys too frequent for one task. Eagerly scans the key columns."""
    return _estimate_salt_count(df, F.xxhash64(*keys)) > 1


def _key_hash(left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to the common type of both sides so matching keys hash equally."""
    common_schema = left_df.select(*keys).union(right_df.select(*keys)).schema
    return F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in common_schema)
    )


def _get_hashable_columns(df: DataFrame) -> list[Column]:
    dtypes = [dtype for _, dtype in df.dtypes]
    return [
        df[i]
        for i, dtype in enumerate(dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]


def _estimate_salt_count(df: DataFrame, key: Column) -> Column:
    """Estimate the number of salts for each row's key from an approximate top-k sketch."""
    n_rows, top_keys = df.agg(
        F.count("*"), F.call_function("approx_top_k", key, F.lit(_MAX_SALTED_KEYS))
    ).first()
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = {
        item: math.ceil(_SALTS_PER_TASK * n_tasks * n / n_rows) for item, n in top_keys
    }
    hot_keys_sql = ", ".join(
        f"{item}L, {n}" for item, n in salt_counts.items() if n > 1
    )
    return (
        F.coalesce(F.expr(f"map({hot_keys_sql})")[key], F.lit(1))
        if hot_keys_sql
        else F.lit(1)
    )
