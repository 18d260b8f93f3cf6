"""Group near-duplicate documents with an exact Jaccard similarity join on parity sketches.

1. Deduplicate documents with identical shingle sets.
2. Prune sketches that have too many singleton blocks (found in no other sketch) to match anything.
   A single count over all blocks eliminates most of the corpus, and a second count over the
   remaining documents' shingles prunes further.
3. Apply prefix filtering: by the pigeonhole principle, two matching documents share one of their
   few rarest blocks. Documents that share such a block go into the same candidate group.
4. Split each group into chunks of bounded size. A task compares two chunks, first by the Hamming
   distance of the sketches, then by shingles. The group's largest clique, whose members are
   already connected or cannot match each other, is never compared with itself. This keeps the work
   linear for large clusters of near-duplicates or templated texts.

Results are exact except for 64-bit shingle hash collisions. Candidate pairs are never materialized.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.llm.batches import Columns, apply_text_udf, map_slices
from barolake.llm.corpus import select_document_texts
from barolake.llm.parity import BAND_MASK, JaccardSimilarity
from barolake.operators.components import replace_with_parents, find_roots
from barolake.operators.joins import lookup_join
from barolake.scratch import Stored, store, temporary_tables

PersistFunction = Callable[[DataFrame], Stored]

_SET_SUMMARY_SCHEMA = "n_shingles bigint, digest binary, bands array<struct<band bigint, max_difference bigint>>"
# Per-document overhead added to the shingle count; bounds the number of short texts in a chunk.
_MEMBER_WEIGHT = 200
_PROBE_GROWTH = 4


def group_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    chunk_shingles: int = 400_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each document.

    ``component_id`` is the smallest ID in the document's connected component, including its own.
    The Jaccard threshold is inclusive. ``chunk_shingles`` controls memory use per task and does not
    affect the result.

    Null or wordless texts have no shingles and form singleton components. Texts are never
    truncated. Rows with a null ID are dropped, and duplicate IDs resolve to the lexicographically
    greatest text. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = select_document_texts(docs)
    with temporary_tables() as keep:
        summarized = texts.select(
            "doc_id", _summarize_shingle_set(similarity).alias("set")
        )
        summaries = keep(summarized.select("doc_id", "set.*")).rows
        duplicates = keep(_copies(summaries, keep))

        def exclude_duplicates(rows: DataFrame) -> DataFrame:
            return lookup_join(
                rows, duplicates.renamed({"node": "doc_id"}), ["doc_id"], "left_anti"
            )

        candidate_sketches = keep(
            _find_candidate_sketches(
                exclude_duplicates(summaries), exclude_duplicates(texts), similarity
            )
        ).rows
        shingle_counts = keep(
            candidate_sketches.select("doc_id", "n_shingles").distinct()
        )
        candidate_texts = keep(
            lookup_join(texts, shingle_counts, ["doc_id"], "left_semi")
        ).rows
        candidate_docs = keep(
            _find_candidate_docs(shingle_counts.rows, candidate_texts, similarity)
        )

        sketches = lookup_join(
            candidate_sketches, candidate_docs, ["doc_id"], "left_semi"
        )
        groups = _build_candidate_groups(
            _select_prefix_blocks(
                sketches, _compute_sketch_blocks(candidate_texts, similarity), keep
            ),
            keep,
        )
        members = lookup_join(groups, candidate_docs, ["doc_id"], "inner")
        roots = _link_groups(members, candidate_texts, similarity, chunk_shingles, keep)

        initial_components = summaries.select(
            "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
        )
        result = store(
            replace_with_parents(
                replace_with_parents(initial_components, "component_id", duplicates),
                "component_id",
                roots,
            )
        )
        roots.free()
        return result.rows


def _summarize_shingle_set(similarity: JaccardSimilarity) -> Column:
    def summarize_batch(texts: pa.Array) -> Columns:
        shingle_sets = list(similarity.hashed_sets(texts))
        sizes = [len(hashes) for hashes in shingle_sets]
        return {
            "n_shingles": sizes,
            "digest": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
            "bands": [
                [
                    (band, similarity.max_difference(size, band))
                    for band in similarity.bands(size)
                ]
                for size in sizes
            ],
        }

    return apply_text_udf(summarize_batch, F.col("text"), _SET_SUMMARY_SCHEMA)


def _copies(summaries: DataFrame, keep: PersistFunction) -> DataFrame:
    """Map each duplicate (``node``) to the smallest ID with the same shingle set (``parent``)."""
    non_empty = summaries.filter("n_shingles > 0").select(
        F.col("doc_id").alias("node"), "digest"
    )
    digest_counts = non_empty.groupBy("digest").agg(
        F.min("node").alias("parent"), F.count("*").alias("n")
    )
    joined = lookup_join(
        non_empty, keep(digest_counts.filter("n > 1")), ["digest"], "inner"
    )
    return joined.filter("node != parent").select("node", "parent")


def _compute_sketch_blocks(
    texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = zip(
                batch["doc_id"].to_pylist(), similarity.hashed_sets(batch["text"])
            )
            sketches = [
                (doc_id, similarity.blocks(hashes, band))
                for doc_id, hashes in shingle_sets
                for band in similarity.bands(len(hashes))
            ]
            if sketches:
                doc_ids, blocks = zip(*sketches)
                sizes = [len(sketch_blocks) for sketch_blocks in blocks]
                yield {
                    "doc_id": np.repeat(doc_ids, sizes),
                    "block": np.concatenate(blocks),
                }

    return map_slices(texts, sketch_texts, "doc_id bigint, block bigint")


def _extract_band() -> Column:
    return F.col("block").bitwiseAND(BAND_MASK).alias("band")


def _find_singleton_keys(rows: DataFrame, key: str) -> DataFrame:
    key_counts = rows.groupBy(key).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n")
    )
    return key_counts.filter("n = 1")


def _find_candidate_sketches(
    summaries: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the (document, band) pairs with few enough singleton blocks to allow a match."""
    singleton_blocks = _find_singleton_keys(
        _compute_sketch_blocks(texts, similarity), "block"
    )
    return (
        summaries.select("doc_id", "n_shingles", F.inline("bands"))
        .join(
            singleton_blocks.groupBy("doc_id", _extract_band()).count(),
            ["doc_id", "band"],
            "left",
        )
        .filter(F.coalesce("count", F.lit(0)) <= F.col("max_difference"))
        .drop("count")
    )


def _find_candidate_docs(
    shingle_counts: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the documents with few enough singleton shingles (``n_own``) to allow a match.

    ``is_distant`` flags documents whose singletons use more than half of the allowed difference.
    Two such documents cannot match each other.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shingle_sets = list(similarity.hashed_sets(batch["text"]))
            yield {
                "doc_id": np.repeat(
                    batch["doc_id"].to_numpy(), [len(hashes) for hashes in shingle_sets]
                ),
                "shingle": np.concatenate(shingle_sets).view(np.int64),
            }

    singleton_shingles = _find_singleton_keys(
        map_slices(texts, explode_shingles, "doc_id bigint, shingle bigint"), "shingle"
    )
    numerator, denominator = similarity.min_jaccard.as_integer_ratio()
    n_singletons = F.coalesce("count", F.lit(0))
    scaled_difference = numerator * n_singletons
    scaled_limit = (denominator - numerator) * (F.col("n_shingles") - n_singletons)
    return (
        shingle_counts.join(
            singleton_shingles.groupBy("doc_id").count(), "doc_id", "left"
        )
        .filter(scaled_difference <= scaled_limit)
        .select(
            "doc_id",
            (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
            n_singletons.alias("n_own"),
            (2 * scaled_difference > scaled_limit).alias("is_distant"),
        )
    )


def _select_prefix_blocks(
    sketches: DataFrame, blocks: DataFrame, keep: PersistFunction
) -> DataFrame:
    """Take the ``max_difference + 1`` rarest blocks of each sketch, then drop the singletons."""
    candidates = keep(
        blocks.select("*", _extract_band()).join(sketches, ["doc_id", "band"])
    ).rows
    block_counts = candidates.groupBy("block").count()
    frequency_window = Window.partitionBy("doc_id", "band").orderBy(
        F.asc_nulls_first("count"), "block"
    )
    return keep(
        candidates.join(keep(block_counts.filter("count > 1")).rows, "block", "left")
        .withColumn("rank", F.row_number().over(frequency_window))
        .filter("rank <= max_difference + 1 AND count > 1")
        .select("block", "doc_id")
    ).rows


def _build_candidate_groups(prefixes: DataFrame, keep: PersistFunction) -> DataFrame:
    """Return (``group``, ``doc_id``) rows such that all documents sharing a block share a group.

    Near-duplicates share hundreds of blocks. Labeling each block with the smallest document ID
    within two hops puts them into one or a few groups without chaining the whole corpus together.
    """
    labeled = prefixes.withColumn("group", F.col("doc_id"))
    for key in ("block", "doc_id", "block"):
        min_labels = keep(labeled.groupBy(key).agg(F.min("group").alias("group"))).rows
        labeled = prefixes.join(min_labels, key)
    return labeled.select("group", "doc_id").distinct()


def _link_groups(
    members: DataFrame,
    texts: DataFrame,
    similarity: JaccardSimilarity,
    chunk_shingles: int,
    keep: PersistFunction,
) -> Stored:
    """Match documents within each group and return the roots of the connected components.

    In each pass, probe chunks from outside a group's largest clique are compared with all its other
    chunks and then removed from the group. They always include the group's ``centre``, the member
    with the fewest singleton shingles, which is the most likely to match the rest. A group is
    finished when only one clique remains.
    """

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        old_labels = tile["component"].to_numpy()
        new_labels = similarity.connect(tile["text"].combine_chunks(), old_labels)
        return pa.table(
            {
                "node": old_labels[old_labels != new_labels],
                "parent": new_labels[old_labels != new_labels],
            }
        )

    members = members.withColumn("component", F.col("doc_id"))
    roots = store(members.selectExpr("doc_id AS node", "doc_id AS parent").limit(0))
    for pass_no in count():
        members = keep(replace_with_parents(members, "component", roots)).rows
        plans = keep(_plan_chunks(members, chunk_shingles, _PROBE_GROWTH**pass_no))
        if plans.rows.isEmpty():
            return roots
        chunked = lookup_join(members, plans, ["group"], "inner").withColumn(
            "chunk", _assign_chunk(pass_no)
        )
        tiles = _into_tiles(chunked.join(texts, "doc_id")).groupBy(
            "group", "low", "high"
        )
        edges = tiles.applyInArrow(find_tile_edges, "node bigint, parent bigint")
        previous_roots = roots
        roots = find_roots(roots.rows.union(edges))
        previous_roots.free()
        members = chunked.filter("chunk >= n_probing").select(*members.columns)


def _clique_id() -> Column:
    """Return a member's component ID, or null if it is distant and still its own root."""
    return F.expr("if(is_distant AND component = doc_id, NULL, component)")


def _plan_chunks(
    members: DataFrame, chunk_shingles: int, max_probe_chunks: int
) -> DataFrame:
    """Return each multi-clique group's largest clique and the chunk counts in and outside it."""
    max_weight = F.max("weight")
    total_weight = F.sum("weight")
    return (
        members.groupBy("group", _clique_id().alias("clique"))
        .agg(
            total_weight.alias("weight"),
            F.min(F.struct("n_own", "doc_id")).alias("centre"),
        )
        .groupBy("group")
        .agg(
            F.max_by("clique", "weight").alias("leader"),
            F.min("centre")["doc_id"].alias("centre"),
            F.ceil(max_weight / chunk_shingles).alias("n_inside"),
            F.ceil((total_weight - max_weight) / chunk_shingles).alias("n_outside"),
        )
        .filter("n_outside > 0")
        .withColumn("n_probing", F.least("n_outside", F.lit(max_probe_chunks)))
    )


def _assign_chunk(seed: int) -> Column:
    doc_hash = F.xxhash64("doc_id", F.lit(seed))
    return (
        F.when(F.col("doc_id") == F.col("centre"), 0)
        .when(
            _clique_id().eqNullSafe(F.col("leader")),
            F.col("n_outside") + F.pmod(doc_hash, "n_inside"),
        )
        .otherwise(F.pmod(doc_hash, "n_outside"))
    )


def _into_tiles(chunked: DataFrame) -> DataFrame:
    """Replicate each member to every tile (chunk pair) that includes its chunk and a probe chunk."""
    n_partners = F.expr("if(chunk < n_probing, n_outside + n_inside, n_probing)")
    return (
        chunked.withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .filter("partner != chunk")
        .withColumns(
            {"low": F.least("chunk", "partner"), "high": F.greatest("chunk", "partner")}
        )
        .select("group", "low", "high", "component", "text")
    )
