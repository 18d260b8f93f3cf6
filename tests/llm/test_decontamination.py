from collections import Counter
from fractions import Fraction

import pytest

from barolake.llm.decontamination import ContaminationRule, find_contamination
from barolake.llm.jobs import benchmark_contamination
from tests.comparison import assert_same_table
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

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
QUESTION = distinct_words("q", 30)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[10:25])),
    (3, "Ñandú, 42!"),
    (4, "solo"),
    (5, "tick tock " * 6 + "tick"),
    (6, "one two three four five six"),
    (7, None),
    (8, "?!"),
    (None, "an item without id"),
]
ROWS = [
    (1, "-".join(QUESTION).upper()),
    (2, " ".join(QUESTION[:12] + ["gap"] + QUESTION[12:22])),
    (3, " ".join(QUESTION[:13] + distinct_words("x", 247))),
    (4, " ".join(QUESTION[:13] + distinct_words("x", 248))),
    (5, "solo Ñandú 42 and ñandú 42 and solos, solo"),
    (6, "tock tick " * 6 + "tock"),
    (7, "tick tock " * 40),
    (8, "one two three"),
    (9, "four five six"),
    (10, "here is an item without id"),
    (11, f"{LONG_TEXT} one two three four five six"),
    *((100 + n, " ".join(["copy", *QUESTION[5:20]])) for n in range(30)),
    *EDGE_CASE_ROWS,
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def reference_matches(rows, items, is_match=None):
    ngram_index = {}
    for item_id, text in items:
        words = lower_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 12, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    expected = {}
    for doc_id, text in dedupe_texts_by_id(rows).items():
        words = lower_words(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - length + 1):
                window = tuple(words[start : start + length])
                candidates = (
                    [ngram for ngram in ngram_index if is_match(window, ngram)]
                    if is_match
                    else [window]
                )
                for ngram in ngram_index.keys() & candidates:
                    hit_positions.update(range(start, start + length))
                    item_ids |= ngram_index[ngram] - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        expected[doc_id] = (
            len(words),
            sorted(hit_positions),
            sorted(map(str, item_ids)),
            is_contaminated,
        )
    return expected


def collect_matches(result_df):
    matches = {}
    for row in result_df.collect():
        hit_positions = [
            position for start, end in row.hits for position in range(start, end)
        ]
        assert row.n_hit == len(hit_positions) and row.doc_id not in matches
        matches[row.doc_id] = (
            row.n_words,
            hit_positions,
            row.item_ids,
            row.contaminated,
        )
    return matches


@pytest.fixture(scope="module")
def found(spark):
    return collect_matches(
        find_contamination(documents(spark, ROWS), benchmark(spark, BENCHMARK_ITEMS))
    )


def test_hits_match_brute_force_search(found):
    assert found == reference_matches(ROWS, BENCHMARK_ITEMS)


def test_contamination_rule_edge_cases(found):
    assert found[1] == (30, list(range(30)), ["10", "2"], True)
    assert [found[doc_id][3] for doc_id in (2, 3, 4)] == [False, True, False]
    assert found[5][1:3] == ([0, 1, 2, 8], ["3", "4"])
    assert found[6][1] == found[8][1] == found[9][1] == []
    assert found[10][1:] == ([2, 3, 4, 5], [], True)


def test_lower_containment_threshold_detects_edited_quotes(spark):
    def count_shingles(words):
        return Counter(zip(words, words[1:])) or Counter([words])

    def meets_containment(window, ngram):
        n_shared = (count_shingles(window) & count_shingles(ngram)).total()
        return (
            len(window) == len(ngram)
            and 3 * n_shared >= 2 * count_shingles(ngram).total()
        )

    items = [*BENCHMARK_ITEMS, (20, prose(1, 20))]
    rows = [*ROWS[:10], (20, prose(1, 9) + " and " + prose(2, 30))]
    rule = ContaminationRule(shingle_words=2, min_containment=Fraction(2, 3))
    actual = collect_matches(
        find_contamination(documents(spark, rows), benchmark(spark, items), rule)
    )
    assert actual == reference_matches(rows, items, meets_containment)
    assert actual[2][3] and actual[20][3]


def test_empty_corpus_or_benchmark_has_no_matches(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    unmatched_df = find_contamination(documents(spark, ROWS[:1]), benchmark(spark, []))
    assert collect_matches(unmatched_df) == {1: (30, [], [], False)}


def test_job_matches_reference_sql(spark, medium_dir):
    expected = run_reference_sql(medium_dir, benchmark_contamination)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, medium_dir), expected)
