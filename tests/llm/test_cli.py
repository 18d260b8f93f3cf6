"""All pages and addresses in this module are synthetic."""

import shutil
from datetime import datetime

import pytest

from barolake.llm.cli import JOBS, main, run_as_command
from barolake.llm.jobs import personal_data_spans
from barolake.llm.token_files import read_token_files
from barolake.llm.warc import write_warc
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents


@pytest.fixture
def tables(spark, tmp_path):
    docs_df = documents(spark, [(1, "write to jo@mail.invalid"), (2, None)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("job", JOBS)
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([job.__name__, "--help"])
    assert exc_info.value.code == 0 and "--output" in capsys.readouterr().out


def test_token_files_are_written_to_specified_directory(spark, tables):
    output_args = ["--token-files", f"{tables}/tokens", "--output", f"{tables}/out"]
    main(["export_token_files", "--tables", tables, *output_args])
    stored_rows = read_token_files(spark, f"{tables}/tokens").drop("ids").collect()
    assert sorted(row.doc_id for row in stored_rows) == [1, 2]
    assert_same_rows(spark.read.parquet(f"{tables}/out").drop("ids_crc32"), stored_rows)


def test_run_as_command_runs_single_job(spark, tables):
    run_as_command(
        personal_data_spans, ["--tables", tables, "--output", f"{tables}/out"]
    )
    output_df = spark.read.parquet(f"{tables}/out")
    assert_same_rows(output_df.select("doc_id", "n_email"), [(1, 1), (2, 0)])


def test_audit_reports_replica_with_missing_file(spark, tmp_path):
    page = (1, "https://site.invalid/", "<p>text</p>")
    pages_df = spark.createDataFrame([page], "page_id bigint, url string, html string")
    replica_a, replica_b, replica_c = (str(tmp_path / name) for name in "abc")
    write_warc(pages_df.coalesce(1), replica_a, datetime(2025, 1, 1))
    shutil.copytree(replica_a, replica_b)
    shutil.copytree(replica_a, replica_c, ignore=shutil.ignore_patterns("*.warc*"))
    main(
        [
            "audit_archives",
            "--replicas",
            replica_a,
            replica_b,
            replica_c,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    findings_df = (
        spark.read.parquet(f"{tmp_path}/out").select("replica", "finding").distinct()
    )
    assert_same_rows(findings_df, [(replica_c, "missing")])


def test_audit_requires_two_distinct_replicas(spark, tmp_path):
    with pytest.raises(ValueError, match="two different replicas"):
        main(
            [
                "audit_archives",
                "--replicas",
                "same",
                "same",
                "--output",
                f"{tmp_path}/out",
            ]
        )
