import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barolake.llm.jobs import language_model_scores
from barolake.llm.language_model import ModelConfig, score_documents
from barolake.llm.log_bilinear import END, LogBilinear
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    lower_words,
    dedupe_texts_by_id,
    prose,
)

UNIGRAM = np.array([0.1, 0.3, 0.2, 0.2, 0.2])


@pytest.fixture(scope="module")
def trained():
    model = LogBilinear.untrained(UNIGRAM, n_context=2, n_dimensions=6)
    model.learn(np.tile([1, 2, 1, 3, 4] * 4 + [END], 6000), np.random.default_rng(0))
    return model


def test_model_learns_pattern_requiring_two_symbol_context(trained):
    seen_log_prob, unseen_log_prob = (
        trained.log_probabilities(np.array([1, 2, 1, n, END]))[3] for n in (3, 2)
    )
    assert np.exp(seen_log_prob) > 0.9 and np.exp(unseen_log_prob) < 0.05


def test_probabilities_sum_to_one_and_context_resets_between_documents(trained):
    log_probs = [
        trained.log_probabilities(np.array([4, 1, n, END]))[2]
        for n in range(len(UNIGRAM))
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)
    batch_log_probs = trained.log_probabilities(np.array([3, 4, END, 1, 2, END]))
    assert batch_log_probs[3:] == pytest.approx(
        trained.log_probabilities(np.array([1, 2, END])), abs=1e-5
    )


def test_contrastive_gradient_matches_finite_differences():
    rng, n = np.random.default_rng(1), len(UNIGRAM)
    parameters = rng.normal(0, 0.5, (2 * n + 2 * 3, 3))
    contexts, symbols, noise = (
        rng.integers(n, size=shape) for shape in [(6, 2), 6, (2, 4)]
    )

    def objective(weights):
        total = 0.0
        for i, symbol in enumerate(symbols):
            predicted = [*(weights[contexts[i]].ravel() @ weights[2 * n :])[:-1], 1]
            odds = np.exp(weights[n : 2 * n] @ predicted) / (4 * UNIGRAM)
            total += (
                np.log(odds[symbol] / (1 + odds[symbol]))
                - np.log1p(odds[noise[i // 3]]).sum()
            )
        return total

    steps = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (objective(parameters + s) - objective(parameters - s)) / 2e-6 for s in steps
    ]
    gradient = LogBilinear(parameters, UNIGRAM).gradient(contexts, symbols, noise)
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-4)


def reference_unigram_metrics(texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*lower_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for i, tokens in tokens_by_doc.items()
        if not is_held_out(i)
        for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for doc_id, tokens in tokens_by_doc.items():
        score = math.fsum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ), n_known, counts.total(), pytest.approx(score)


@pytest.mark.parametrize("n_broadcast_words", [20, 10_000])
def test_counts_are_exact_whether_broadcast_or_joined(spark, n_broadcast_words):
    rows = [*((n, prose(n, 60) + f" Own{n}") for n in range(30)), *EDGE_CASE_ROWS]
    config = ModelConfig(n_words=16, n_classes=8, n_broadcast_words=n_broadcast_words)
    actual = sorted(
        score_documents(documents(spark, rows), F.col("doc_id") > 24, config).collect()
    )
    expected = reference_unigram_metrics(
        dedupe_texts_by_id(rows), lambda doc_id: doc_id > 24
    )
    assert [row[:6] for row in actual] == list(expected)
    assert all(-math.inf < row.score < 0 for row in actual)


def test_untrained_model_matches_unigram_baseline(spark):
    config = ModelConfig(n_words=4, n_classes=1, n_epochs=0)
    docs_df = documents(spark, [(n, prose(n, 40)) for n in range(9)])
    for row in score_documents(docs_df, F.col("doc_id") == 0, config).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


def test_handles_empty_training_set(spark):
    (row,) = score_documents(documents(spark, [(1, "a b")]), F.lit(True)).collect()
    assert row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and row.score < 0
    assert score_documents(documents(spark, []), F.lit(False)).isEmpty()


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out_df = language_model_scores(spark, medium_dir).filter("held_out")
    gain = held_out_df.agg(
        F.sum(F.col("score") - F.col("base_score")) / F.sum("n_tokens")
    ).first()[0]
    assert gain > 0.1
