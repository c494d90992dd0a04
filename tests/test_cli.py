from decimal import Decimal

import pyarrow.parquet
import pytest

from tallyhouse.catalog import discover_batch_jobs, discover_stream_jobs
from tallyhouse.cli import build_parser, main
from tallyhouse.sources import Store
from tests.company import COMPANY_TABLES, change
from tests.lines import EXPENSE_LINES
from tests.support import arrow_table, assert_rows, values, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a CLI command on the company test data and reads its output."""
    updates = [change(1, 1, "update", 2, cost_center=50)]
    source = write_tables(
        tmp_path, **COMPANY_TABLES, load_rows=EXPENSE_LINES, employee_changes=updates
    )

    def run_command(command: str):
        output_dir = str(tmp_path / command.split()[0])
        main([*command.split(), "--source", source, "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


def test_help_lists_all_jobs():
    usage = build_parser().format_help()
    assert len(discover_stream_jobs()) == 8
    assert all(
        name in usage for name in [*discover_batch_jobs(), *discover_stream_jobs()]
    )


def test_deploy_and_report_writes_selected_report(run, target):
    report_df = run(
        f"deploy_and_report --target {target} --load-time 2024-06-10T12:00 "
        "--report employee_reimbursements --employee-id 1 --start 2024-06-08"
    )
    assert_rows(report_df, [(1, "1", Decimal("2.51"))])


def test_report_reads_committed_changes(run, target):
    run(f"guarded_employee_update --target {target}")
    assert values(run(f"spend_by_cost_center --store {target}"), "cost_center") == [
        20,
        30,
        50,
    ]


def test_report_from_store_requires_loaded_model(run, target):
    with pytest.raises(SystemExit):
        run(f"employee_directory --store {target}")
    run(f"load_expense_model --target {target}")
    assert values(run(f"employee_directory --store {target}"), "employee_id") == [1]


def test_strict_mode_failure_writes_no_output(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("reimbursements_declared_shape --strict")
    assert exc_info.value.code == 1
    assert "does not fit" in capsys.readouterr().err
    assert not (tmp_path / "reimbursements_declared_shape").exists()


def test_streaming_job_processes_all_input_files(spark, tmp_path, target):
    source = write_tables(tmp_path, **COMPANY_TABLES)
    inbox = tmp_path / "inbox"
    (inbox / "expenses").mkdir(parents=True)
    for file_index in (0, 1):
        table = arrow_table("expenses", COMPANY_TABLES["expenses"][file_index::2])
        pyarrow.parquet.write_table(table, inbox / "expenses" / f"{file_index}.parquet")
    options = f"--source {source} --inbox {inbox} --target {target} --max-files 1"
    main(["count_expense_types", *options.split()])
    store = Store(spark, target)
    assert store.version == 2
    assert values(store["frequent_categories"], "expense_type") == ["Hotel", "Meal"]
