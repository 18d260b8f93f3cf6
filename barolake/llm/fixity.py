"""Audit WARC file replicas using Merkle trees and locate mismatched records.

Each leaf is the SHA-256 of a record and its offset. Records starting in the same offset range are
hashed in order into a node, and adjacent nodes are hashed recursively up to one root per replica
and file. Node positions depend only on offsets, so a missing record affects only its own branch.
Only digests are shuffled, and every node has a bounded number of children.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barolake.scratch import Stored, store, temporary_tables


@dataclass(frozen=True)
class MerkleTreeShape:
    """The byte range covered by each lowest internal node, and the fan-out of higher levels."""

    range_bytes: int = 2**18
    fan_out: int = 16

    def __post_init__(self) -> None:
        if self.range_bytes < 1 or self.fan_out < 2:
            raise ValueError("range_bytes must be at least 1 and fan_out at least 2")


def compute_merkle_roots(
    records: DataFrame, shape: MerkleTreeShape = MerkleTreeShape()
) -> DataFrame:
    """Compute the Merkle ``root`` per ``replica`` and ``file``, for use in later integrity checks.

    ``records`` is interpreted as in :func:`audit_replicas`. Each root depends only on its own file.
    """
    with temporary_tables() as materialize:
        _, roots = _levels(
            materialize(_build_leaves(records)).rows, shape, materialize
        )[-1]
        return store(
            roots.select("replica", "file", F.col("digest").alias("root"))
        ).rows


def audit_replicas(
    records: DataFrame,
    replicas: Sequence[str],
    shape: MerkleTreeShape = MerkleTreeShape(),
) -> DataFrame:
    """Return one row for each record and replica that differs from the majority of ``replicas``.

    ``records`` has the schema of :func:`barolake.llm.warc.read_records`. The result has ``file``,
    ``offset``, ``replica``, ``finding``, ``target_uri``, the ``sha256`` of the replica's record and
    the ``expected_sha256``. A finding is ``altered``, ``missing`` or ``unexpected``. If no version
    has a strict majority, as in a tie, every replica is reported as ``disputed``. Inserted or
    deleted bytes shift all later records, which are then reported as missing and unexpected.

    Null content is treated as empty, and records are hashed in full regardless of size. Rows with
    a null file or offset, or from an unlisted replica, are dropped. Duplicate rows count once; if a
    replica has two records at the same offset, the greater digest is reported. Other columns are
    ignored. Identical replicas or empty input produce no rows. A replica with no rows is treated
    as missing every record.
    """
    with temporary_tables() as materialize:
        leaves = materialize(
            _build_leaves(records.filter(F.col("replica").isin(*replicas)))
        ).rows
        (span, candidates), *lower_levels = reversed(
            _levels(leaves, shape, materialize)
        )
        for child_span, children in lower_levels:
            mismatched_parents = _find_mismatches(
                candidates, len(replicas)
            ).withColumnRenamed("offset", "parent")
            children_with_parent = children.withColumn("parent", _range_start(span))
            span, candidates = child_span, children_with_parent.join(
                mismatched_parents, ["file", "parent"], "left_semi"
            )
        return store(_compare_to_majority(candidates, replicas)).rows


def _build_leaves(records: DataFrame) -> DataFrame:
    sha256 = F.sha2(F.coalesce(F.col("content").cast("binary"), F.lit(b"")), 256)
    hashed = records.select(
        "replica", "file", "offset", "target_uri", sha256.alias("sha256")
    )
    digest = F.sha2(F.concat_ws(" ", F.lit("record"), "offset", "sha256"), 256)
    return hashed.dropna(subset=["replica", "file", "offset"]).withColumn(
        "digest", digest
    )


def _levels(
    leaves: DataFrame,
    shape: MerkleTreeShape,
    materialize: Callable[[DataFrame], Stored],
) -> list[tuple[int, DataFrame]]:
    """Build each tree level, leaves first, as (bytes per node, nodes keyed by start offset)."""
    max_offset = leaves.agg(F.max("offset")).first()[0] or 0
    spans = [shape.range_bytes]
    while spans[-1] <= max_offset:
        spans.append(spans[-1] * shape.fan_out)

    child_digests = F.sort_array(F.collect_set(F.struct("offset", "digest")))["digest"]
    # A node with one child reuses its digest, so roots do not depend on the tallest tree's height.
    combined = F.sha2(F.concat_ws(" ", F.lit("node"), child_digests), 256)
    digest = (
        F.when(F.size(child_digests) == 1, child_digests[0])
        .otherwise(combined)
        .alias("digest")
    )
    levels = [(1, leaves)]
    for span in spans:
        nodes = levels[-1][1].groupBy("replica", "file", _range_start(span)).agg(digest)
        levels.append(
            (span, materialize(nodes.toDF("replica", "file", "offset", "digest")).rows)
        )
    return levels


def _range_start(span: int) -> Column:
    return F.col("offset") - F.col("offset") % span


def _find_mismatches(nodes: DataFrame, n_replicas: int) -> DataFrame:
    replicas_agree = (F.count("*") == n_replicas) & (
        F.size(F.collect_set("digest")) == 1
    )
    compared = nodes.groupBy("file", "offset").agg(replicas_agree.alias("agree"))
    return compared.filter(~F.col("agree")).drop("agree")


def _compare_to_majority(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Compare each record across replicas by majority vote, counting absence as a version."""
    replica_hashes = [
        F.max(F.when(F.col("replica") == name, F.col("sha256"))) for name in replicas
    ]

    def has_majority(version: Column) -> Column:
        return 2 * F.size(F.filter("versions", version.eqNullSafe)) > len(replicas)

    actual = F.col("sha256")
    expected = F.get("majority", 0)
    finding = (
        F.when(F.size("majority") == 0, "disputed")
        .when(actual.eqNullSafe(expected), None)
        .when(actual.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
    )
    return (
        leaves.groupBy("file", "offset")
        .agg(
            F.array(*replica_hashes).alias("versions"),
            F.mode("target_uri", True).alias("target_uri"),
        )
        .withColumn("majority", F.filter("versions", has_majority))
        .select("*", F.posexplode("versions").alias("replica_no", "sha256"))
        .select(
            "file",
            "offset",
            F.lit(list(replicas))[F.col("replica_no")].alias("replica"),
            finding.alias("finding"),
            "target_uri",
            "sha256",
            expected.alias("expected_sha256"),
        )
        .filter(F.col("finding").isNotNull())
    )
