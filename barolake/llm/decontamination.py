"""Detect benchmark contamination in documents using a prefix-filtered set similarity join.

Both sides of the join are word windows, each represented as a set of shingles:

1. A single corpus scan uses a fixed-size bitmap to select passages with enough benchmark shingles
   to contain a matching window. Identical passages are deduplicated.
2. Each window's shingles are sorted by ascending frequency. Two windows that meet the overlap
   threshold must share a shingle in their prefixes, so only the prefixes are joined.
3. Candidate pairs must have equal lengths, and enough shingles after their last shared prefix
   shingle to reach the required overlap. The remaining pairs are verified against the actual words.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barolake.llm.batches import (
    Columns,
    apply_text_udf,
    counts_to_offsets,
    broadcast,
    map_slices,
)
from barolake.llm.corpus import select_document_texts
from barolake.llm.words import NOT_ALPHANUMERIC, Words, build_window_mask
from barolake.operators.joins import lookup_join
from barolake.scratch import Stored, store, temporary_tables

# Fixed at 16 MB. A larger benchmark only increases the false positives that reach the join.
_BITMAP_WORDS = 2**21
_PASSAGES_SCHEMA = (
    "n_words bigint, passages array<struct<start bigint, passage string>>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for flagging a document as contaminated by a benchmark.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A ``min_containment`` of 1 requires an exact match. Below 1, any span of the same length matches
    if it contains that fraction of the window's shingles, using multiset intersection. A document
    is contaminated if matches cover at least one word and at least ``min_hit_share`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 4
    min_containment: Fraction = Fraction(1)
    min_hit_share: Fraction = Fraction(1, 20)

    def __post_init__(self) -> None:
        if not 0 < self.min_containment <= 1:
            raise ValueError("min_containment must be above 0 and at most 1")

    def n_shingles(self, length: int) -> int:
        """Return the number of shingles in a window of ``length`` words."""
        return max(1, length - self.shingle_words + 1)

    def n_needed(self, length: int) -> int:
        """Return the minimum shingle overlap required to match a window of ``length`` words."""
        return math.ceil(self.min_containment * self.n_shingles(length))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find benchmark matches in each document and flag contaminated documents.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids``, ``hits`` and ``contaminated``.

    ``benchmark`` must have ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. ``hits`` lists the word spans (zero-based ``start``,
    exclusive ``end``) covered by matching windows, and ``n_hit`` is their total word count.
    ``item_ids`` holds the ids of the matched items as sorted strings.

    Null text in either input is treated as empty, and texts are never truncated. Duplicate items
    count once; items with a null id still match but are omitted from ``item_ids``. Documents with
    a null id are dropped, and duplicate ids resolve to the lexicographically greatest text. Other
    columns are ignored. An empty benchmark produces no matches, and an empty corpus no rows.
    """
    with temporary_tables() as materialize:
        normalized_text = apply_text_udf(_plain_words, F.col("text"), "string").alias(
            "text"
        )
        items = materialize(
            benchmark.select(F.col("item_id").cast("string"), normalized_text)
        ).rows
        item_windows = materialize(
            _build_item_windows(items.filter("text != ''"), rule)
        ).rows
        lengths = [
            row[0]
            for row in item_windows.select(_length("window")).distinct().collect()
        ]

        candidates = _find_candidate_passages(
            _build_shingle_bitmap(items, rule), lengths, rule
        ).alias("sifted")
        scanned = materialize(
            select_document_texts(docs)
            .select("doc_id", candidates)
            .select("doc_id", "sifted.*")
        ).rows
        occurrences = scanned.select("doc_id", F.inline("passages"))
        occurrences = occurrences.withColumn(
            "passage_id", F.unhex(F.sha2("passage", 256))
        )
        passages = occurrences.select("passage_id", "passage").distinct()
        passage_windows = materialize(_build_passage_windows(passages, lengths)).rows

        pairs = materialize(
            _containment_join(
                passage_windows.select("stretch"), item_windows, rule, materialize
            )
        )
        window_matches = lookup_join(passage_windows, pairs, ["stretch"], "inner")
        passage_matches = lookup_join(
            occurrences,
            materialize(_aggregate_by_passage(window_matches, item_windows)),
            ["passage_id"],
            "inner",
        )
        return store(
            _aggregate_by_document(scanned.drop("passages"), passage_matches, rule)
        ).rows


def _plain_words(texts: pa.Array) -> pa.Array:
    words = Words.split(texts, NOT_ALPHANUMERIC)
    return _join_words(words.distinct.take(words.ids), words.bounds)


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    space = pa.scalar(b" ", words.type)
    word_lists = pa.LargeListArray.from_arrays(offsets, words)
    return pc.binary_join(word_lists, space).view(pa.large_string())


def _length(text_col: str) -> Column:
    return F.size(F.split(text_col, " "))


def _explode_ngrams(
    df: DataFrame, text_col: str, lengths: Column, output_col: str
) -> DataFrame:
    """Explode ``text_col`` into n-grams of the given ``lengths``, with start index ``first``."""
    words, length = F.col("words"), F.col("length")
    return (
        df.withColumn("words", F.split(text_col, " "))
        .withColumn("length", F.explode(lengths))
        .filter(F.size(words) >= length)
        .withColumn("first", F.explode(F.sequence(F.lit(0), F.size(words) - length)))
        .withColumn(
            output_col, F.array_join(F.slice(words, F.col("first") + 1, length), " ")
        )
    )


def _build_item_windows(items: DataFrame, rule: ContaminationRule) -> DataFrame:
    length = F.least(F.size("words"), F.lit(rule.window_words))
    return (
        _explode_ngrams(items, "text", F.array(length), "window")
        .select("item_id", "window")
        .distinct()
    )


def _build_passage_windows(passages: DataFrame, lengths: Sequence[int]) -> DataFrame:
    windows = _explode_ngrams(
        passages, "passage", F.lit(lengths).cast("array<int>"), "stretch"
    )
    return windows.select("passage_id", "first", "length", "stretch")


def _get_bit_positions(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return ((hashes >> 6) & (_BITMAP_WORDS - 1)).view(np.int64), np.uint64(1) << (
        hashes & 63
    )


def _build_shingle_bitmap(items: DataFrame, rule: ContaminationRule) -> Broadcast:
    """Build and broadcast a bitmap with a bit set for each benchmark shingle hash."""

    def compute_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        width = min(rule.shingle_words, rule.window_words)
        for batch in batches:
            words = Words.split(batch["text"])
            is_shingle = (
                words.remaining() >= np.minimum(width, words.counts())[words.owners()]
            )
            indices, masks = _get_bit_positions(words.shingle_hashes(width)[is_shingle])
            yield {"place": indices, "bit": masks.view(np.int64)}

    bits = map_slices(
        items.select("text"), compute_bit_masks, "place bigint, bit bigint"
    )
    bitmap_indices, values = (
        bits.groupBy("place").agg(F.bit_or("bit")).toArrow().columns
    )
    bitmap = np.zeros(_BITMAP_WORDS, np.int64)
    bitmap[bitmap_indices.to_numpy()] = values.to_numpy()
    return broadcast(items.sparkSession, bitmap.view(np.uint64))


def _find_candidate_passages(
    bitmap: Broadcast, lengths: Sequence[int], rule: ContaminationRule
) -> Column:
    """Return each text's word count and candidate passages, which cover all possible matches."""
    widths = {length: min(length, rule.shingle_words) for length in lengths}

    def prefilter_passages(texts: pa.Array) -> Columns:
        words = Words.split(texts, NOT_ALPHANUMERIC)
        remaining = words.remaining()
        is_candidate = np.zeros(len(words.ids), bool)
        hit_prefix_sums = {}
        for width in set(widths.values()):
            indices, masks = _get_bit_positions(words.shingle_hashes(width))
            in_bitmap = bitmap.value[indices] & masks != 0
            hit_prefix_sums[width] = counts_to_offsets(
                np.pad(in_bitmap, (0, rule.window_words))
            )
        for length, width in widths.items():
            sums = hit_prefix_sums[width]
            n_shingles = rule.n_shingles(length)
            meets_threshold = (sums[n_shingles:] - sums[:-n_shingles])[
                : len(is_candidate)
            ] >= rule.n_needed(length)
            is_candidate |= build_window_mask(
                meets_threshold & (remaining >= length), length
            )
        return {
            "n_words": words.counts(),
            "passages": _extract_marked_runs(words, is_candidate, remaining),
        }

    return apply_text_udf(prefilter_passages, F.col("text"), _PASSAGES_SCHEMA)


def _extract_marked_runs(
    words: Words, mask: np.ndarray, remaining: np.ndarray
) -> pa.Array:
    """Return, per text, the ``start`` and words of each contiguous run selected by ``mask``."""
    positions = np.flatnonzero(mask)
    run_offsets = np.flatnonzero(
        (np.diff(positions, prepend=-2) > 1) | (remaining[positions - 1] == 1)
    )
    starts_in_batch = positions[run_offsets]
    starts_in_text = (
        starts_in_batch
        - words.bounds[np.searchsorted(words.bounds, starts_in_batch, "right") - 1]
    )
    texts = _join_words(
        words.distinct.take(words.ids[positions]),
        np.append(run_offsets, len(positions)),
    )
    runs = pa.StructArray.from_arrays(
        [pa.array(starts_in_text), texts], ["start", "passage"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts_in_batch, words.bounds), runs
    )


def _build_shingle_set(window: Column, rule: ContaminationRule) -> Column:
    """Return a window's shingles, each suffixed with its occurrence index to preserve repeats."""
    pattern = rf"(?<![^ ])(?=((?:[^ ]++ ){{{rule.shingle_words - 1}}}[^ ]++))"
    raw_shingles = F.regexp_extract_all(window, F.lit(pattern))

    def index_shingles(shingles: Column) -> Column:
        def append_occurrence_index(shingle: Column, i: Column) -> Column:
            occurrence_index = i - F.size(
                F.array_remove(F.slice(shingles, 1, i), shingle)
            )
            return F.concat_ws("#", shingle, occurrence_index)

        return F.when(
            F.size(shingles) > 0, F.transform(shingles, append_occurrence_index)
        )

    return F.coalesce(
        F.transform(F.array(raw_shingles), index_shingles)[0], F.array(window)
    )


def _containment_join(
    passage_windows: DataFrame,
    item_windows: DataFrame,
    rule: ContaminationRule,
    materialize: Callable[..., Stored],
) -> DataFrame:
    """Join each passage window (``stretch``) to the item windows it matches by containment."""
    all_lengths = range(rule.window_words + 1)
    n_shingles = F.lit([rule.n_shingles(length) for length in all_lengths])[
        F.col("length")
    ]
    min_overlap = F.lit([rule.n_needed(length) for length in all_lengths])[
        F.col("length")
    ]

    all_windows = item_windows.select("window", F.lit(True).alias("of_item"))
    all_windows = all_windows.union(
        passage_windows.select("stretch", F.lit(False))
    ).distinct()
    shingle = F.explode(_build_shingle_set(F.col("window"), rule))
    shingles = materialize(all_windows.withColumn("shingle", shingle)).rows
    by_frequency = Window.partitionBy("window", "of_item").orderBy("count", "shingle")
    prefixes = materialize(
        shingles.join(materialize(shingles.groupBy("shingle").count()).rows, "shingle")
        .withColumns(
            {"rank": F.row_number().over(by_frequency), "length": _length("window")}
        )
        .filter(F.col("rank") <= n_shingles - min_overlap + 1)
    ).rows

    passage_prefixes = prefixes.filter(~F.col("of_item")).select(
        "shingle",
        "length",
        F.col("window").alias("stretch"),
        F.col("rank").alias("stretch_rank"),
    )
    last_shared_rank = F.max(F.greatest("rank", "stretch_rank"))
    candidates = (
        prefixes.filter("of_item")
        .join(passage_prefixes, ["shingle", "length"])
        .groupBy("window", "stretch", "length")
        .agg(F.count("*").alias("n_shared"), last_shared_rank.alias("last"))
        .filter(F.col("n_shared") + n_shingles - F.col("last") >= min_overlap)
    )
    shingle_sets = [
        _build_shingle_set(F.col(side), rule) for side in ("window", "stretch")
    ]
    verified = candidates.filter(
        F.size(F.array_intersect(*shingle_sets)) >= min_overlap
    )
    if rule.min_containment == 1:
        # Rotations of a periodic word sequence can have identical shingles, so compare the text.
        verified = verified.filter(F.col("window") == F.col("stretch"))
    return verified.select("stretch", "window")


def _aggregate_by_passage(
    window_matches: DataFrame, item_windows: DataFrame
) -> DataFrame:
    """Return the merged ``hits`` intervals and the ``item_ids`` for each matched passage."""
    by_position = Window.partitionBy("passage_id").orderBy("first", "end")
    prev_max_end = F.max("end").over(
        by_position.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        window_matches.select(
            "passage_id", "first", (F.col("first") + F.col("length")).alias("end")
        )
        .distinct()
        .withColumn(
            "opens", F.coalesce(F.col("first") > prev_max_end, F.lit(True)).cast("int")
        )
        .withColumn("hit_no", F.sum("opens").over(by_position))
        .groupBy("passage_id", "hit_no")
        .agg(
            F.struct(F.min("first").alias("start"), F.max("end").alias("end")).alias(
                "hit"
            )
        )
        .groupBy("passage_id")
        .agg(F.collect_list("hit").alias("hits"))
    )
    items_by_passage = window_matches.join(item_windows, "window").groupBy("passage_id")
    return hits.join(
        items_by_passage.agg(F.collect_set("item_id").alias("item_ids")), "passage_id"
    )


def _aggregate_by_document(
    docs: DataFrame, passage_matches: DataFrame, rule: ContaminationRule
) -> DataFrame:
    def to_document_offsets(hit: Column) -> Column:
        return F.struct(
            *((F.col("start") + hit[field]).alias(field) for field in ("start", "end"))
        )

    def collect_sorted_distinct(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(arrays))))

    doc_matches = passage_matches.groupBy("doc_id").agg(
        collect_sorted_distinct(F.col("item_ids")).alias("item_ids"),
        F.sort_array(
            F.flatten(F.collect_list(F.transform("hits", to_document_offsets)))
        ).alias("hits"),
    )
    hits = F.coalesce("hits", F.array())
    threshold = rule.min_hit_share
    n_hit = F.aggregate(
        hits, F.lit(0).cast("bigint"), lambda acc, hit: acc + hit["end"] - hit["start"]
    )
    meets_threshold = threshold.denominator * n_hit >= threshold.numerator * F.col(
        "n_words"
    )
    return docs.join(doc_matches, "doc_id", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        hits.alias("hits"),
        ((n_hit > 0) & meets_threshold).alias("contaminated"),
    )
