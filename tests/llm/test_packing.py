import math
import zlib
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from barolake.llm.encoding import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path
from barolake.llm.jobs import packed_sequences
from barolake.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from barolake.llm.patterns import find_best_patterns, plan_patterns, solve_relaxation
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    dedupe_texts_by_id,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


def expected_pieces(tokenizer_path, texts, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    for doc_id, encoding in zip(texts, encodings):
        token_ids = np.array([*encoding.ids, 2], TOKEN_ID_DTYPE)
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            yield doc_id, piece_index, start, end - start, token_ids[
                start:end
            ].tobytes()


def check_and_count_sequences(packed_rows, capacity):
    sorted_rows = sorted(packed_rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = [
        list(rows) for _, rows in groupby(sorted_rows, lambda row: row.sequence_id)
    ]
    for rows in sequences:
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= capacity
    return len(sequences)


def test_knapsack_finds_highest_value_pattern_per_length():
    patterns = find_best_patterns(
        np.array([3, 4, 5]), np.array([0.3, 0.41, 0.62]), capacity=10
    )
    assert patterns == [(4, 3, 3), (5, 4), (5, 5)]


def test_relaxation_approximates_known_optimum_with_unused_capacity():
    assert solve_relaxation({60: 1000, 35: 3000}, 100).total() == pytest.approx(
        2000, rel=0.01
    )


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12000}
    assert plan_patterns(histogram, 100).total() == 9000


@pytest.mark.parametrize("scale", [1, 30, 10**9])
@pytest.mark.parametrize("seed", range(4))
def test_planned_piece_counts_match_histogram(seed, scale):
    rng = Random(seed)
    histogram = {
        rng.randint(1, 64): rng.randint(1, scale) for _ in range(1 + 20 * seed)
    }
    planned_counts = Counter()
    for pattern, n_sequences in plan_patterns(histogram, 64).items():
        assert 0 < sum(pattern) <= 64 and n_sequences > 0
        for length in pattern:
            planned_counts[length] += n_sequences
    assert planned_counts == histogram


def test_sequences_preserve_all_document_tokens(spark, vocabulary):
    rows = [
        *enumerate([" a" * n for n in range(140)] + ["copy"] * 300),
        *EDGE_CASE_ROWS,
    ]
    pieces_df = split_into_pieces(
        documents(spark, rows), Encoder(vocabulary, 2), capacity=64
    )
    packed_df = pack_pieces(pieces_df, capacity=64)
    packed_rows = packed_df.collect()
    expected = expected_pieces(vocabulary, dedupe_texts_by_id(rows), 64)
    assert sorted(row[:5] for row in packed_rows) == list(expected)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(sequences) == list(range(check_and_count_sequences(packed_rows, 64)))
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert (row.doc_id, row.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_handles_duplicate_pieces_and_column_name_collisions(spark):
    schema = "doc_id bigint, piece int, length bigint, row string, rank string, offset string"
    pieces_df = spark.createDataFrame([(None, None, 5, "r", "k", "o")] * 4, schema)
    packed_df = pack_pieces(pieces_df, capacity=10).drop("doc_id", "piece", "length")
    assert_same_rows(
        packed_df, [("r", "k", n, offset) for n in (0, 1) for offset in (0, 5)]
    )
    with pytest.raises(ValueError, match="4 pieces"):
        pack_pieces(pieces_df, capacity=4)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_pieces(
        split_into_pieces(documents(spark, []), Encoder(vocabulary, 2))
    ).isEmpty()


def test_job_packs_within_one_percent_of_lower_bound(spark, small_dir, vocabulary):
    packed_rows = packed_sequences(spark, small_dir).collect()
    texts = dedupe_texts_by_id(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    expected = [
        (*row[:4], zlib.crc32(row[4]))
        for row in expected_pieces(vocabulary, texts, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == expected
    lower_bound = math.ceil(sum(row.length for row in packed_rows) / 1024)
    assert check_and_count_sequences(packed_rows, 1024) <= 1.01 * lower_bound
