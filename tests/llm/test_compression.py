import base64
import re
from collections import Counter
from random import Random

import pytest

from barolake.llm.compression import QualityRules, apply_quality_rules
from barolake.llm.jobs import compression_rules
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    distinct_words,
    documents,
    prose,
    read_stored_rows,
)

# Synthetic low-quality text: base64-encoded random bytes, and entries that differ only by a number.
NOISE = " ".join(base64.b64encode(Random(n).randbytes(30)).decode() for n in range(200))
REPETITIVE_TEXT = " ".join(
    f"item_number_{n}_is_not_available_today" for n in range(200)
)
ROWS = [
    *((n, prose(n, n)) for n in (49, 50, 200, 3000)),
    (1, NOISE),
    (2, REPETITIVE_TEXT),
    (3, f"{NOISE} {REPETITIVE_TEXT}"),
    (4, "a <b> #1\n\n \na <b> #1\r\nA <b> #1\na <b> #1\n \n"),
    (5, "x x x"),
    (6, "x x x x"),
    (7, " ".join(distinct_words("a", 15) * 2 + distinct_words("b", 30))),
    (8, " ".join(distinct_words("a", 15) * 2 + distinct_words("b", 29))),
    *EDGE_CASE_ROWS,
]
COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_quality_metrics(doc_id, text):
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeated = len({start + k for start in repeat_starts for k in range(3)})
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


@pytest.fixture(scope="module")
def judged(spark):
    return apply_quality_rules(documents(spark, ROWS)).collect()


def test_metrics_match_brute_force_reference(judged):
    metrics = [[row[name] for name in COLUMNS] for row in judged]
    assert_same_rows(metrics, [reference_quality_metrics(*row) for row in ROWS])


def test_keeps_prose_meeting_min_length_and_rejects_junk(judged):
    by_id = {row.doc_id: row for row in judged}
    assert all(by_id[doc_id].kept for doc_id in (50, 200, 3000, -7))
    assert not any(by_id[doc_id].kept for doc_id in (49, 1, 2, 3, -1, -2))
    assert not any(by_id[doc_id].base_failed for doc_id in (1, 2, 3))
    assert [by_id[doc_id].band for doc_id in (1, 2, -1)] == [
        "incompressible",
        "repetitive",
        None,
    ]


def test_chunk_ratios_detect_mixed_junk_when_overall_ratio_passes(judged):
    (mixed_row,) = (row for row in judged if row.doc_id == 3)
    min_ratio, max_ratio = QualityRules().limits(len(NOISE + REPETITIVE_TEXT))
    assert min_ratio < mixed_row.ratio < max_ratio
    assert min(mixed_row.n_repetitive_chunks, mixed_row.n_incompressible_chunks) >= 3


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []


def test_job_keeps_high_quality_documents_that_pass_base_rules(spark, medium_dir):
    quality_by_id = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    rows = compression_rules(spark, medium_dir).collect()
    assert all(
        row.kept
        for row in rows
        if quality_by_id.get(row.doc_id) and not row.base_failed
    )
    texts = read_stored_rows(medium_dir, "documents", "doc_id", "text")
    assert_same_rows(
        [row[:7] for row in rows], [reference_quality_metrics(*row) for row in texts]
    )
