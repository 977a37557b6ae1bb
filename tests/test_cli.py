import json

import pyarrow.parquet as pq
import pytest

from dueline.cli import main
from dueline.sources.schemas import ISSUE_UPDATES
from tests import small_export
from tests.builders import make_arrow_table, number_records, record, update

pytestmark = pytest.mark.usefixtures("spark")


def run(*args):
    main([str(arg) for arg in args])


def read_published_reports(lake_dir):
    return {
        path.parent.name: path.read_text() for path in lake_dir.glob("reports/*/*.csv")
    }


@pytest.fixture
def raw_files(tmp_path):
    export_path = tmp_path / "issues.json"
    holidays_path = tmp_path / "holidays.json"
    export_path.write_text(small_export.BODIES["envelope"])
    holidays_path.write_text(json.dumps(small_export.HOLIDAY_PAYLOAD, indent=2))
    return export_path, holidays_path


def test_merge_applies_policy_file(tables, tmp_path, capsys):
    updates = [update(1, "T-2", "2026-07-01")]
    data_dir = tables(issues=number_records(record("T-1")), issue_updates=updates)
    policy_path = tmp_path / "policy.json"
    policy_path.write_text('{"target_hours": {"High": 777}}')
    run(
        "merge",
        "silver",
        "--store",
        tmp_path / "store",
        "--tables",
        data_dir,
        "--policy",
        policy_path,
    )
    assert capsys.readouterr().out.count(" 777|") == 2


def test_stream_reads_updates_from_inbox(tables, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    updates = make_arrow_table(ISSUE_UPDATES, [update(1, "T-1", "2026-07-01")])
    pq.write_table(updates, inbox / "1.parquet")
    run(
        "stream",
        "compliance",
        "--inbox",
        inbox,
        "--store",
        tmp_path / "job",
        "--tables",
        tables(),
    )
    assert "|High|1|1|0|100.0|" in capsys.readouterr().out.replace(" ", "")


def test_superseded_lists_fact_batches_from_earlier_star_loads(
    tables, tmp_path, capsys
):
    data_dir = tables(issues=number_records(record("T-1")))
    for _ in range(3):
        run("star", "--store", tmp_path, "--tables", data_dir)
    capsys.readouterr()
    run("superseded", "--store", tmp_path)
    assert capsys.readouterr().out == f"{tmp_path}/facts/batches-0-0\n"


def test_query_writes_result_to_output_path(tables, tmp_path):
    data_dir = tables(issues=number_records(record("T-1"), record("T-1")))
    run(
        "query",
        "repeated_issue_ids",
        "--tables",
        data_dir,
        "--output",
        tmp_path / "out",
    )
    assert pq.read_table(tmp_path / "out")["record_count"].to_pylist() == [2]


def test_quarantine_overwrites_previous_output(tables, tmp_path):
    for issue_id in ("T-1", "T-2"):
        data_dir = tables(
            issues=number_records(record(issue_id, status="Open"), record("T-3"))
        )
        run("quarantine", "rows", "--lake", tmp_path, "--tables", data_dir)
    assert pq.read_table(tmp_path / "quarantine" / "dropped_rows")[
        "id"
    ].to_pylist() == ["T-2"]


def test_job_without_input_exits_with_error(tmp_path):
    with pytest.raises(SystemExit, match="needs its input"):
        run("bronze", "--lake", tmp_path)
