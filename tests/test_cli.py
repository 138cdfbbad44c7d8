import shlex
import subprocess
import sys
from collections.abc import Callable
from pathlib import Path

import pytest

from tests.odd_tables import HEADER
from tests.support import write_lines
from tierhouse.cli import CHARTS, REPORTS, main

JOB_YAML = """
source: staff
data_sources:
  staff: {type: csv, path: landing, options: {header: true}}
  rises: {type: json, path: rises}
  typed: {type: csv, path: landing, options: {header: true}, schema: "a int, b string, c string, d tinyint, e date"}
  hires: {type: rows, rows: [[1, 2025-01-06, 2025-01-05 10:00:00, 3, Cy, Legal, 90000, "2025-01-05"]]}
target: {bronze_path: bronze, silver_path: silver, gold_path: gold}
data_quality: {keep_rejects: true}
logging: {level: WARNING}
"""


@pytest.fixture
def command(spark, tmp_path, capsys) -> Callable[..., str]:
    """Provide a CLI runner that checks the exit status and returns the output with table padding removed."""
    (tmp_path / "job.yaml").write_text(JOB_YAML)
    write_lines(
        tmp_path / "landing" / "staff.csv",
        HEADER,
        "1,Ann,Sales,50000,2023-01-15",
        "2,Bo,Sales,0,",
    )
    write_lines(tmp_path / "rises" / "rises.json", '{"id":1,"rise":1000}')

    def run_cli(command_line: str, status: int = 0) -> str:
        assert (
            main(
                [*shlex.split(command_line), "--config", str(tmp_path / "job.yaml")],
                spark,
            )
            == status
        )
        return " ".join("".join(capsys.readouterr()).replace("|", " ").split())

    return run_cli


def test_daily_run_and_table_maintenance_end_to_end(command):
    assert "missing or empty" in command("verify", status=1)
    assert "verified silver/employees: 1 rows in version 0" in command(
        "daily --clock 2025-01-01"
    )
    assert "Sales 1 50000.0" in command("read gold/department_stats")
    assert "Bo Sales 0 NULL zero_salary" in command("read silver/employees_rejected")

    output = command(
        "merge silver/employees rises --on target.id=source.id --set salary=salary+rise --insert id=id"
    )
    assert "rows_updated 1" in output
    assert "51000" in command(
        "sql 'SELECT sum(salary) FROM staff' --view staff=silver/employees"
    )
    assert "50000" in command("read silver/employees --version 0")
    assert "VersionNotFound" in command(
        "read silver/employees --as-of 2000-01-01", status=1
    )

    assert "version 2 (restore)" in command("restore silver/employees 0")
    assert "version 3 (cluster)" in command(
        "optimize silver/employees --z-order-by salary"
    )
    assert "nothing to do" in command("optimize silver/employees")
    assert "cluster" in command("history silver/employees --rows 1")
    assert "force" in command("vacuum silver/employees --retention-hours 1", status=1)
    assert "silver/employees: removed" in command(
        "vacuum silver/employees --clock 2999-01-01"
    )
    assert "VersionExpired" in command("read silver/employees --version 0", status=1)


def test_vacuum_reports_nothing_freed_for_data_from_other_runs(command, monkeypatch):
    for _ in range(2):
        command("ingest rises")
    monkeypatch.setattr("tierhouse.storage._made_in_this_run", set())
    output = command("vacuum --clock 2999-01-01")
    assert (
        "bronze/rises/data/_load=0-" in output
        and "bronze/rises: freed nothing; 1 paths" in output
    )


def test_infer_ingest_and_profile_commands(command):
    assert "rise bigint" in command("infer rises")
    assert "bronze/rises: 1 rows" in command("ingest rises")
    assert "rise 1 0 1" in command("profile bronze/rises")
    assert "ConfigError" in command("ingest unlisted", status=1)


def test_new_files_are_processed_incrementally(command, tmp_path):
    write_lines(tmp_path / "landing" / "cut.csv", HEADER, "3,Cy")
    command("incremental")
    assert "cut.csv 3,Cy" in command("read bronze/employees_rejected")
    command("stream department-stats")
    assert "verified gold/department_stats: 1 rows" in command("verify")
    assert "read 0 bronze rows" in command("catch-up")


def test_ingest_quarantines_lines_that_violate_declared_schema(command):
    assert "bronze/typed: 1 rows" in command("ingest typed")
    assert "staff.csv 1,Ann,Sales,50000,2023-01-15" in command(
        "read bronze/typed_rejected"
    )


@pytest.mark.parametrize(
    "line, message",
    [
        ("stream messages", "needs topics"),
        ("incremental --source hires", "needs files"),
        ("ingest hires", "need a schema"),
        ("refresh receipts --source rises", "receipt_id"),
        ("daily --source hires", "do not fit their schema"),
    ],
)
def test_incompatible_source_fails_with_descriptive_error(command, line, message):
    assert message in command(line, status=1)


def test_applied_changes_appear_in_every_report_and_chart(command):
    command("daily --clock 2025-01-01")
    assert "rows_inserted 1" in command("apply-changes hires")
    assert "3 CY Legal 90000" in command("diff silver/employees 0")
    for name in REPORTS:
        assert "Legal" in command(f"report {name}")
    for name in CHARTS:
        assert ("High 1 50.0" if name == "band-share" else "Legal") in command(
            f"chart {name}"
        )
    assert "rows_written 2" in command("chart departments --save-as gold/departments")
    assert "2025-01-01 1 50000.0 1.96" in command("backfill")


def test_quickstart_config_runs_end_to_end(command, tmp_path):
    quickstart_path = Path(__file__).parents[1] / "config" / "quickstart.yaml"
    (tmp_path / "job.yaml").write_text(
        quickstart_path.read_text().replace("../lake", "lake")
    )
    assert "verified silver/employees: 4 rows" in command("daily")
    assert "Research 2 75500.0 82000 1" in command("report department-ranking")


def test_process_cleans_up_only_its_own_scratch_data(tmp_path):
    scratch_dir = tmp_path / "scratch"
    write_lines(scratch_dir / "tierhouse-of-another-run" / "rows.txt", "kept")
    write_lines(tmp_path / "rises" / "rises.json", '{"rise":1000}')
    (tmp_path / "job.yaml").write_text(
        f"{JOB_YAML}spark: {{master: local, config: {{spark.checkpoint.dir: '{scratch_dir}'}}}}"
    )
    args = [
        sys.executable,
        "-m",
        "tierhouse",
        "infer",
        "rises",
        "--config",
        tmp_path / "job.yaml",
    ]
    result = subprocess.run(
        args,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
        check=True,
    )
    assert "bigint" in result.stdout
    assert [path.name for path in scratch_dir.rglob("*") if path.is_file()] == [
        "rows.txt"
    ]
