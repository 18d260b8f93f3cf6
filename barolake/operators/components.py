"""Connected components by graph contraction.

Each iteration links every node to its smallest neighbour, contracts the resulting trees to their
roots and relabels the edges. Any two iterations at least halve the number of nodes with an edge.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barolake.operators.joins import lookup_join, union_by_name
from barolake.scratch import Stored, store

_HOPS_PER_BROADCAST = 7
# Approximate size of a two-id row in a join's hash table, as a multiple of its raw size.
_HASH_TABLE_FACTOR = 4


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest node id in the connected component of each row's ``node``.

    ``edges`` has two columns of node ids and is treated as undirected. An isolated node is its own
    component.
    """
    return replace_with_parents(
        rows.withColumn("component", F.col(node)), "component", find_roots(edges)
    )


def find_roots(edges: DataFrame) -> Stored:
    """Return each non-root ``node`` with the smallest node of its component as ``parent``."""
    current_edges = store(_orient_edges(edges))
    forests: list[Stored] = []
    while not current_edges.rows.isEmpty():
        forest = _compress_paths(
            current_edges.rows.groupBy("node").agg(F.min("parent").alias("parent"))
        )
        forests.append(forest)
        contracted_edges = store(
            _orient_edges(
                replace_with_parents(
                    replace_with_parents(current_edges.rows, "node", forest),
                    "parent",
                    forest,
                )
            )
        )
        current_edges.free()
        current_edges = contracted_edges
    if not forests:
        return current_edges
    current_edges.free()
    if len(forests) == 1:
        return forests[0]
    roots = _compress_paths(union_by_name(forest.rows for forest in forests))
    for forest in forests:
        forest.free()
    return roots


def replace_with_parents(rows: DataFrame, column: str, forest: Stored) -> DataFrame:
    """Replace each node in ``column`` with its parent, leaving roots unchanged."""
    joined_df = lookup_join(
        rows, forest.renamed({"node": column, "parent": "_above"}), [column]
    )
    return joined_df.withColumn(column, F.coalesce("_above", column)).drop("_above")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented_df = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    return oriented_df.filter(F.col("node") != F.col("parent")).distinct()


def _compress_paths(parents: DataFrame) -> Stored:
    """Point every node at its root by pointer jumping. Each iteration divides the tree height."""
    stored = store(parents)
    hash_table_size = _HASH_TABLE_FACTOR * stored.measure()
    forest = replace(stored, measure=lambda: hash_table_size)
    # Each hop joins against the whole forest, and all hops of an iteration run in the same tasks.
    n_hops = max(1, min(_HOPS_PER_BROADCAST, forest.broadcasts_per_task))
    while True:
        ancestors_df = forest.rows
        for _ in range(n_hops):
            ancestors_df = replace_with_parents(
                ancestors_df.withColumn("previous", F.col("parent")), "parent", forest
            )
        result = store(ancestors_df)
        forest.free()
        # Pointer jumping does not change the table size, so reuse the initial estimate.
        forest = replace(
            result, rows=result.rows.drop("previous"), measure=forest.measure
        )
        if result.rows.filter(F.col("previous") != F.col("parent")).isEmpty():
            return forest
