from datetime import timedelta
from pathlib import Path

import pytest

from barolake.cli import discover_jobs, main
from barolake.plans.reports.daily import hottest_locations_by_day
from barolake.plans.silver.latest import build_silver_history
from barolake.settings import read_settings
from barolake.weather.tables import read_table

# The credentials are dummy values.
SETTINGS = """
[lake]
root = {root}
n_buckets = 2

[service]
base_url = https://weather.invalid/v1
token = 100%made-up
calls_per_second = 2.5

[source]
url = jdbc:postgresql://db.invalid/weather
password = made-up

[schedule]
utc_offset = 90
"""


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "barolake.ini"
    path.write_text(SETTINGS.format(root=tmp_path / "lake"))
    return path


def test_read_settings_parses_types_and_applies_defaults(settings_file):
    settings = read_settings(settings_file)
    assert (settings.service.token, settings.service.calls_per_second) == (
        "100%made-up",
        2.5,
    )
    assert settings.schedule.utc_offset == timedelta(minutes=90)
    assert settings.schedule.lag == timedelta(minutes=5)
    assert settings.warehouse is None
    assert "made-up" not in repr(settings)


@pytest.mark.parametrize("text", ["[lakes]", "[lake]\nrot = x"])
def test_read_settings_rejects_unknown_sections_and_keys(settings_file, text):
    settings_file.write_text(text)
    with pytest.raises(ValueError, match="unknown"):
        read_settings(settings_file)


def test_read_settings_rejects_service_without_token(settings_file):
    settings_file.write_text("[service]\nbase_url = https://weather.invalid")
    with pytest.raises(ValueError, match="missing keys in .service.: token"):
        read_settings(settings_file)


def test_list_prints_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []


def test_run_writes_to_configured_lake(spark, small_dir, tmp_path, settings_file):
    options = {
        "--tables": small_dir,
        "--settings": settings_file,
        "--output": tmp_path / "result",
    }
    main(
        [
            "run",
            "build_silver_current",
            *(f"{name}={value}" for name, value in options.items()),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
    assert (tmp_path / "lake/silver/current/bucket_of_2=0").is_dir()


def test_silver_and_report_jobs_run_directly_after_ingestion(
    spark, small_dir, settings_file
):
    main(
        [
            "run",
            "ingest_history_to_bronze",
            "--tables",
            small_dir,
            f"--settings={settings_file}",
        ]
    )
    lake_tables_dir = read_settings(settings_file).workspace(spark).tables_dir
    assert build_silver_history(spark, lake_tables_dir).count() > 0
    assert hottest_locations_by_day(spark, lake_tables_dir).count() > 0


def test_warehouse_target_is_configurable_and_validated(spark, settings_file):
    settings_file.write_text("[targets]\nwarehouse_history = mart.readings")
    workspace = read_settings(settings_file).workspace(spark)
    assert workspace.warehouse_table("warehouse_history").name == "mart.readings"
    settings_file.write_text("[targets]\nwarehouse_history = x; DROP TABLE y")
    with pytest.raises(ValueError, match="schema.table"):
        read_settings(settings_file)


def test_live_job_requires_service_settings(capsys):
    with pytest.raises(SystemExit):
        main(["run", "weather_run_live", "--tables", "unused"])
    assert "[service]" in capsys.readouterr().err


def test_describe_prints_parameters_as_set_options(capsys):
    main(["describe", "scan_bronze_time_range"])
    assert "--set start=2025-02-28T22:00:00" in capsys.readouterr().out


def test_run_passes_typed_parameters_to_job(spark, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(
        [
            "run",
            "seeded_sample",
            "--tables",
            small_dir,
            "--set",
            "fraction=1",
            "--output",
            output_path,
        ]
    )
    landing_ids_df = (
        read_table(spark, small_dir, "bronze_history").select("landing_id").distinct()
    )
    assert spark.read.parquet(output_path).count() == landing_ids_df.count()


@pytest.mark.parametrize(
    ("assignment", "complaint"),
    [("rehearse=true", "no parameter"), ("rehearse_restart=maybe", "true or false")],
)
def test_run_rejects_invalid_parameter_before_job_starts(capsys, assignment, complaint):
    with pytest.raises(SystemExit):
        main(["run", "load_missing_history", "--tables", "unused", "--set", assignment])
    assert complaint in capsys.readouterr().err
