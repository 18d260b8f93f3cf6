"""All pages in this module are synthetic, and the archive corruption is simulated."""

import gzip
import hashlib
import shutil
from datetime import datetime
from itertools import groupby

import pytest

from barolake.llm.fixity import MerkleTreeShape, audit_replicas, compute_merkle_roots
from barolake.llm.warc import read_records, write_warc
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose

SHAPE = MerkleTreeShape(range_bytes=1000, fan_out=4)
PAGE_COLUMNS = "page_id bigint, url string, html string, text string"
RECORD_COLUMNS = (
    "replica string, file string, offset bigint, content binary, digest string"
)
FETCHED = datetime(2025, 3, 9)


def archive(spark, archive_dir, pages, **options):
    df = spark.createDataFrame(
        [(*page, "extra") for page in pages], PAGE_COLUMNS
    ).coalesce(1)
    assert write_warc(df, str(archive_dir), FETCHED, **options) == len(pages)
    return sorted(archive_dir.glob("*.warc.gz"))


def make_records_df(spark, rows):
    df = spark.createDataFrame([(*row, "extra") for row in rows], RECORD_COLUMNS)
    return df.selectExpr("*", "string(NULL) AS target_uri")


@pytest.mark.parametrize("block_bytes", [700, 2**24])
def test_records_cover_every_byte_of_gzipped_and_uncompressed_files(
    spark, tmp_path, block_bytes
):
    pages = [(n, f"https://site.invalid/{n}", prose(n, 40 * n)) for n in range(20)]
    pages += [(None, None, None), (20, "https://site.invalid/a b\r\n", "é"), pages[1]]
    archive_dir = tmp_path / "100% new"
    first_file, *other_files = archive(spark, archive_dir, pages, file_bytes=9000)
    uncompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in [first_file, *other_files]
    )
    assert other_files and "Content-Length: 2\r\n\r\né\r\n\r\n".encode() in uncompressed
    (archive_dir / "plain.warc").write_bytes(b"junk" + uncompressed)

    records = sorted(
        read_records(spark, {"only": str(archive_dir)}, block_bytes).collect()
    )
    for name, rows in groupby(records, lambda row: row.file):
        content = b""
        for row in rows:
            assert row.offset == len(content) and len(row.content) <= 2 * block_bytes
            content += row.content
        assert content == (archive_dir / name).read_bytes()
    expected_uris = [url for _, url, _ in pages[:20]]
    expected_uris += ["", "https://site.invalid/a%20b%0D%0A", pages[1][1]]
    assert [
        row.target_uri for row in records if row.target_uri is not None
    ] == expected_uris * 2


def test_audit_locates_corruption_on_disk(spark, tmp_path):
    pages = [(n, f"https://site.invalid/{n}", prose(n, 100)) for n in range(30)]
    first_file, last_file = archive(spark, tmp_path / "a", pages, file_bytes=12_000)
    replicas = {name: str(tmp_path / name) for name in "abc"}
    originals = sorted(read_records(spark, {"a": replicas["a"]}).collect())
    for name in "bc":
        shutil.copytree(tmp_path / "a", tmp_path / name)
    with (tmp_path / "b" / first_file.name).open("r+b") as file:
        file.seek(originals[7].offset + 300)
        file.write(b"rot")
    (tmp_path / "c" / last_file.name).write_bytes(b"")

    findings_df = audit_replicas(read_records(spark, replicas), list(replicas), SHAPE)
    expected_missing = [
        (*row[1:4], "c", "missing") for row in originals if row.file == last_file.name
    ]
    assert_same_rows(
        findings_df.select("file", "offset", "target_uri", "replica", "finding"),
        [(*originals[7][1:4], "b", "altered"), *expected_missing],
    )


def test_majority_vote_handles_ties_and_edge_case_rows(spark):
    consistent_rows = [
        (name, "f", 300 * n, b"same") for name in "abc" for n in range(100)
    ]
    edge_case_rows = [
        consistent_rows[0],
        *[("a", "f", 1, None), ("b", "f", 1, b""), ("c", "f", 1, b"")],
        *[("a", "f", 7001, b"x"), ("b", "f", 7001, b"y")],
        *[("c", "g", 0, b"x" * 3_000_000)],
        *[
            ("a", None, 5, b"x"),
            ("a", "f", None, b"x"),
            (None, "f", 5, b"x"),
            ("z", "f", 5, b"x"),
        ],
    ]
    findings_df = audit_replicas(
        make_records_df(spark, consistent_rows + edge_case_rows), ["a", "b", "c"], SHAPE
    )
    assert_same_rows(
        findings_df.select("file", "offset", "replica", "finding"),
        [
            *(("f", 7001, name, "disputed") for name in "abc"),
            ("g", 0, "c", "unexpected"),
        ],
    )


def test_merkle_root_hashes_records_in_offset_order_per_replica(spark):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def compute_root(*three_records):
        leaves = [
            sha256(f"record {offset} {sha256(content)}")
            for offset, content in three_records
        ]
        return sha256(f"node {sha256(f'node {leaves[0]} {leaves[1]}')} {leaves[2]}")

    by_replica = {
        "a": [(0, "x"), (9, "y"), (2500, "z")],
        "b": [(0, "y"), (9, "x"), (90_000, "z")],
    }
    rows = [
        (name, "f", offset, text.encode())
        for name, records in by_replica.items()
        for offset, text in records
    ]
    expected = [
        (name, "f", compute_root(*records)) for name, records in by_replica.items()
    ]
    assert_same_rows(
        compute_merkle_roots(make_records_df(spark, rows), SHAPE), expected
    )


def test_empty_archive_has_no_findings(spark, tmp_path):
    assert archive(spark, tmp_path / "a", []) == []
    assert audit_replicas(
        read_records(spark, {"a": str(tmp_path / "a")}), ["a", "b"]
    ).isEmpty()
