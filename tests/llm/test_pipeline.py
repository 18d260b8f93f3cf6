"""All documents, labels and addresses in this module are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from barolake.llm.encoding import TOKEN_ID_DTYPE, resolve_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, prose

QUESTION = prose(1000, 30)
CLEAN = {n: prose(n, 120) for n in range(20)}
ROWS = [
    *CLEAN.items(),
    *((n, prose(n, 120).upper().replace(" ", "!! ")) for n in range(20, 32)),
    (40, CLEAN[1]),
    (41, CLEAN[2] + " ba"),
    (42, f"{prose(42, 90)} {QUESTION}"),
    (43, f"{prose(43, 120)} jo@mail.invalid"),
    (3, CLEAN[3]),
    (44, None),
    (45, ""),
    (None, prose(46, 120)),
]


def write_corpus(spark, tables_dir, rows):
    labels = [(n, int(n < 20)) for n in range(30)]
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        ),
        "labels": spark.createDataFrame(labels, "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tables_dir}/{name}.parquet")
    return str(tables_dir)


@pytest.fixture
def handed_on(monkeypatch):
    """Capture each pipeline stage's input as an Arrow table, keyed by stage name."""
    stage_inputs = {}

    def wrap_stage(name, stage):
        def run_stage(spark, docs_df, tables_dir):
            stage_inputs[name] = docs_df.toArrow()
            return stage(spark, docs_df, tables_dir)

        return name, run_stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return stage_inputs


def test_each_stage_processes_previous_stage_output(spark, tmp_path, handed_on):
    packed_rows = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, ROWS)
    ).collect()
    raw, filtered, deduplicated, decontaminated, redacted = handed_on.values()
    assert all(
        table.schema == raw.schema
        for table in (filtered, deduplicated, decontaminated, redacted)
    )
    assert set(filtered["doc_id"].to_pylist()) == {*CLEAN, 40, 41, 42, 43, None}
    assert sorted(deduplicated["doc_id"].to_pylist()) == [*CLEAN, 42, 43]
    assert sorted(decontaminated["doc_id"].to_pylist()) == [*CLEAN, 43]
    assert all(row["n_chars"] == len(row["text"]) for row in redacted.to_pylist())
    assert set(redacted["redacted"].to_pylist() + redacted["row"].to_pylist()) == {
        "extra"
    }

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, TOKEN_ID_DTYPE)[:-1])
        for row in packed_rows
    }
    assert texts == CLEAN | {43: f"{prose(43, 120)} [EMAIL]"}


def test_redaction_preserves_null_and_duplicate_rows(spark):
    rows = [(None, "a@b.c"), (1, None), (1, None)]
    redacted_df = corpus_pipeline.redact_personal_data(
        spark, documents(spark, rows), "unused"
    )
    assert_same_rows(
        redacted_df.select("doc_id", "text"), [(None, "[EMAIL]"), *rows[1:]]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
