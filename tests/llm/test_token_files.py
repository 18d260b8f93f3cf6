import io
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from barolake.llm.encoding import TOKEN_ID_DTYPE, Encoder, resolve_tokenizer_path
from barolake.llm.frames import CorruptFileError, FrameReader, FrameWriter
from barolake.llm.jobs import export_token_files
from barolake.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    dedupe_texts_by_id,
    prose,
    read_stored_rows,
)

FRAMES = {-3: [70_000, 2], 5: [2], 9: [*range(40), 2]}


@pytest.fixture(scope="module")
def encoder():
    return Encoder(resolve_tokenizer_path("word_bpe_49k.json"), end_id=2)


def expected_documents(rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    start = 0
    for doc_id, text in dedupe_texts_by_id(rows).items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], TOKEN_ID_DTYPE
        )
        yield doc_id, start, len(token_ids), token_ids.tobytes()
        start += len(token_ids)


def make_token_file_bytes():
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, id_bytes=4, level=3)
    for doc_id, token_ids in FRAMES.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return sink.getvalue().to_pybytes()


def read_frames(content):
    reader = FrameReader(pa.BufferReader(content), "the file")
    return {
        doc_id: reader.read(i).tolist()
        for i, doc_id in enumerate(reader.doc_ids.tolist())
    }


def test_standard_zstd_reader_returns_raw_token_ids():
    decompressor = zstandard.ZstdDecompressor()
    stream = decompressor.stream_reader(
        io.BytesIO(make_token_file_bytes()), read_across_frames=True
    )
    assert np.frombuffer(stream.read(), "<u4").tolist() == sum(FRAMES.values(), [])
    assert read_frames(make_token_file_bytes()) == FRAMES


def test_corruption_or_truncation_never_returns_wrong_token_ids():
    content = make_token_file_bytes()
    for offset in range(len(content)):
        with pytest.raises(CorruptFileError):
            read_frames(content[:offset])
        # Simulate a bit flip. It is harmless in the few framing bytes around the tables.
        corrupted = (
            content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]
        )
        try:
            assert read_frames(corrupted) == FRAMES
        except CorruptFileError:
            continue


def test_round_trip_across_multiple_files(spark, tmp_path, encoder):
    rows = [*((7 * n, prose(n, n)) for n in range(60)), *EDGE_CASE_ROWS]
    output_dir = tmp_path / "a 100% new"
    write_token_files(
        documents(spark, rows), str(output_dir), encoder, tokens_per_file=500
    )
    assert len(list(output_dir.glob("*.zst"))) > 5
    (output_dir / "00000-left-by-a-lost-task.zst").write_bytes(make_token_file_bytes())
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == list(
        expected_documents(rows)
    )


def test_only_requested_frames_are_decompressed(spark, tmp_path, encoder):
    rows = [(n, prose(n, 30)) for n in range(0, 40, 2)]
    write_token_files(
        documents(spark, rows), str(tmp_path), encoder, tokens_per_file=300
    )
    # Simulate corruption in the first document's frame.
    first_entry = (
        spark.read.parquet(str(tmp_path / "manifest"))
        .filter("first_doc_id = 0")
        .first()
    )
    with Path(tmp_path, first_entry.file).open("r+b") as file:
        file.write(b"damaged")

    requested_ids_df = spark.createDataFrame(
        zip([2, 2, 3, 38, -5, 99, None]), "doc_id int"
    )
    expected = [row for row in expected_documents(rows) if row[0] in (2, 38)]
    assert (
        sorted(read_token_files(spark, str(tmp_path), requested_ids_df).collect())
        == expected
    )
    with pytest.raises(PySparkException, match="document 0 fails its checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_rows(spark, tmp_path, encoder):
    write_token_files(documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        read_token_files(spark, str(tmp_path), documents(spark, [(1, "")])).collect()
        == []
    )


def test_job_output_matches_tokenizer(spark, small_dir):
    expected = expected_documents(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    actual = sorted(export_token_files(spark, small_dir).collect())
    assert actual == [(*row[:3], zlib.crc32(row[3])) for row in expected]
