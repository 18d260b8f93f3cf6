import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from barolake.llm.classifier import fit_knn_classifier, count_terms, compute_vote_weight
from barolake.llm.jobs import quality_score, quality_scores
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose, read_stored_rows


def make_junk_text(seed):
    """Generate synthetic low-quality text."""
    return prose(seed, 80).upper().replace(" ", "!! ")


ROWS = [(n, prose(n, 80) if n % 3 else make_junk_text(n)) for n in range(90)]
LABELS = [(n, int(n % 3 > 0)) for n in range(60)]


def labels(spark, rows, label_col="label"):
    return spark.createDataFrame(rows, f"doc_id bigint, {label_col} int")


def collect_scores(spark, model, rows):
    return (
        documents(spark, rows)
        .select("doc_id", model.score(spark, F.col("text")))
        .collect()
    )


def reference_score(model, text):
    (vector,) = model.embed(count_terms(pa.array([text or ""])))
    cosines = np.array([np.dot(vector, example) for example in model.examples])
    is_neighbour = (cosines >= sorted(cosines)[-model.n_neighbours] - 1e-9) & (
        cosines > 0
    )
    weights = compute_vote_weight(cosines[is_neighbour])
    return (
        float(weights @ model.labels[is_neighbour] / weights.sum())
        if is_neighbour.any()
        else 0.0
    )


def test_scores_match_brute_force_knn(spark):
    edge_case_labels = [(0, 0), (61, None), (None, 1), (62, 7), (1000, 0), (-1, 1)]
    mixed_row = (99, f"{prose(1, 50)} {make_junk_text(2)[:250]}")
    rows = [*ROWS, mixed_row, *EDGE_CASE_ROWS]
    model = fit_knn_classifier(
        documents(spark, rows), labels(spark, LABELS + edge_case_labels)
    )
    assert len(model.examples) == len(LABELS) + 1

    actual = collect_scores(spark, model, rows)
    assert_same_rows(
        actual, [(doc_id, reference_score(model, text)) for doc_id, text in rows]
    )
    scores_by_id = dict(actual)
    assert [scores_by_id[n] >= 0.7 for n in range(60, 90)] == [
        n % 3 > 0 for n in range(60, 90)
    ]
    assert scores_by_id[-1] == scores_by_id[-2] == scores_by_id[-3] == 0


def test_examples_are_capped_and_all_tied_neighbours_vote(spark):
    docs_df = documents(spark, [(n, "the same text") for n in range(10)])
    model = fit_knn_classifier(
        docs_df, labels(spark, [(n, n % 2) for n in range(10)]), 8, n_neighbours=1
    )
    assert len(model.examples) == 8
    assert model.vote(pa.array(["the same text"])) == pytest.approx(
        [model.labels.mean()]
    )


def test_empty_training_set_rejects_only_empty_texts(spark):
    model = fit_knn_classifier(documents(spark, []), labels(spark, []))
    assert_same_rows(
        collect_scores(spark, model, [(1, "text"), (2, None)]), [(1, 1.0), (2, 0.0)]
    )
    assert collect_scores(spark, model, []) == []


def test_held_out_labels_are_excluded_from_training(spark):
    docs_df = documents(spark, ROWS)
    held_out_labels = [(n, 0) for n, _ in ROWS if zlib.crc32(str(n).encode()) % 4 == 2]
    score = quality_score(docs_df, labels(spark, held_out_labels, "quality"))
    assert docs_df.select(score).distinct().collect() == [(1.0,)]


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "quality"))
    held_out = quality_scores(spark, medium_dir).filter("held_out").collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in held_out
            if true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) >= 0.9
