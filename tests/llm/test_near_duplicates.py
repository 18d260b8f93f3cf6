from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from barolake.llm import near_duplicates
from barolake.llm.jobs import near_duplicate_groups
from barolake.llm.near_duplicates import group_near_duplicates
from barolake.llm.parity import JaccardSimilarity, compute_bit_sketches
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    distinct_words,
    documents,
    lower_words,
    dedupe_texts_by_id,
    prose,
    run_reference_sql,
)


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), Random(seed)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = rng.choices(
            ["x", f"y{seed}"], k=1
        )
    return " ".join(words)


def reference_clusters(rows, shingle_size=5, threshold=Fraction(4, 5)):
    shingle_sets = {}
    for doc_id, text in dedupe_texts_by_id(rows).items():
        words = lower_words(text)
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + shingle_size]) for start in starts
        }
    components = {doc_id: doc_id for doc_id in shingle_sets}
    for (left_id, left_set), (right_id, right_set) in combinations(
        shingle_sets.items(), 2
    ):
        n_common = len(left_set & right_set)
        if n_common and n_common >= threshold * (
            len(left_set) + len(right_set) - n_common
        ):
            min_id, max_id = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: min_id if c == max_id else c for doc_id, c in components.items()
            }
    return [
        (doc_id, len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    ]


def make_near_threshold_rows():
    """Generate groups of texts with Jaccard similarities above and below the threshold."""
    texts = [apply_random_edits(prose(1, 130), seed, seed % 6) for seed in range(120)]
    texts += [
        apply_random_edits(prose(n, n), k, 1 + n // 60)
        for n in range(6, 300, 13)
        for k in range(4)
    ]
    texts += [f"{prose(2, 60)} {prose(seed, seed % 20)}" for seed in range(100, 160)]
    Random(0).shuffle(texts)
    return list(enumerate(texts, start=100))


def test_groups_match_all_pairs_comparison(spark):
    chain_words = distinct_words("c", 200)
    rows = [
        *((n, " ".join(chain_words[10 * n : 10 * n + 104])) for n in range(8)),
        (10, " ".join(distinct_words("a", 64))),
        (11, "\n".join(distinct_words("A", 79))),
        (12, " ".join(distinct_words("b", 64))),
        (13, " ".join(distinct_words("b", 80))),
        (14, "few Words"),
        (15, " FEW words "),
        (16, "few words more"),
        (17, f"another start {LONG_TEXT}"),
        *make_near_threshold_rows(),
        *EDGE_CASE_ROWS,
    ]
    actual = group_near_duplicates(documents(spark, rows)).collect()
    assert_same_rows(actual, reference_clusters(rows))
    components = {row.doc_id: row.component_id for row in actual}
    expected_components = {7: 0, 11: 10, 13: 13, 15: 14, 16: 16, 17: -7, -1: -1, -2: -2}
    assert expected_components.items() <= components.items()


def test_groups_spanning_multiple_chunks_stay_connected(spark):
    rows = make_near_threshold_rows()
    similarity = JaccardSimilarity(3, Fraction(9, 10))
    groups_df = group_near_duplicates(
        documents(spark, rows), similarity, chunk_shingles=3000
    )
    assert_same_rows(groups_df, reference_clusters(rows, 3, Fraction(9, 10)))


def test_star_cluster_and_templated_documents_resolve_in_one_pass(spark):
    original = distinct_words("s", 104)
    template = distinct_words("t", 104)
    texts = [template + distinct_words(f"own{n}x", 13 + n % 20) for n in range(300)]
    for first_pos in range(4, 34):
        for second_pos in range(50, 100, 5):
            edits = {
                first_pos: f"a{first_pos}x{second_pos}",
                second_pos: f"b{first_pos}x{second_pos}",
            }
            texts.append([edits.get(i, word) for i, word in enumerate(original)])
    rows = list(enumerate(map(" ".join, [*texts, original])))

    with patch.object(
        near_duplicates, "_into_tiles", wraps=near_duplicates._into_tiles
    ) as tiling_spy:
        groups_df = group_near_duplicates(documents(spark, rows), chunk_shingles=3000)
    assert tiling_spy.call_count == 1
    assert_same_rows(groups_df.drop("n_shingles"), [(n, min(n, 300)) for n, _ in rows])


@pytest.mark.parametrize("spread", [2**64, 2**40], ids=["even", "all in one block"])
def test_sets_at_threshold_share_prefix_block(spread):
    similarity = JaccardSimilarity()
    rng = np.random.default_rng(0)
    for size in range(1, 400):
        superset = rng.integers(spread, size=size + size // 4, dtype=np.uint64)
        band, prefixes = size.bit_length(), []
        assert band in similarity.bands(len(superset))
        for hashes in (np.sort(superset[:size]), np.sort(superset)):
            blocks = np.sort(similarity.blocks(hashes, band))
            prefixes.append(
                set(blocks[: similarity.max_difference(len(hashes), band) + 1])
            )
        assert prefixes[0] & prefixes[1]


def test_hamming_distance_is_tight_lower_bound_on_symmetric_difference():
    for shift in range(0, 200, 10):
        left_sketch, right_sketch = compute_bit_sketches(
            [np.arange(1000), np.arange(1000) + shift]
        )
        assert (
            1.7 * shift
            <= np.bitwise_count(left_sketch ^ right_sketch).sum()
            <= 2 * shift
        )


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, near_duplicate_groups)
    assert_same_table(near_duplicate_groups(spark, medium_dir), expected)
