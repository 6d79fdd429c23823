import pytest

from aeromart.catalog import SOURCE_WAREHOUSE_REPORTS, SOURCE_CHECKS, WAREHOUSE_REPORTS
from aeromart.cli import main
from tests.datasets import make_five_flight_dataset
from tests.support import collect_sorted_rows, write_tables


@pytest.fixture(scope="module")
def source_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("source"),
        {**make_five_flight_dataset(), "dump_line": [(1, "flight", "")]},
    )


@pytest.fixture(scope="module")
def warehouse_dir(source_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warehouse"))
    main(["rebuild", "--source", source_dir, "--warehouse", path])
    return path


@pytest.fixture
def aeromart(capsys):
    def run_cli(command):
        capsys.readouterr()
        main(command.split())
        return capsys.readouterr().out

    return run_cli


def test_warehouse_lifecycle_end_to_end(spark, aeromart, source_dir, tmp_path):
    common_args = f"--source {tmp_path}/landed --source-kind landed --warehouse {tmp_path}/warehouse"
    aeromart(f"land --source {source_dir} --to {tmp_path}/landed")
    assert "run 1 SUCCESS: Loaded through 2015-07-01" in aeromart(
        f"init {common_args} --months 1 --batch-days 5"
    )
    assert "passed: True" in aeromart(f"validate {common_args}")
    assert "run 2 SKIPPED" in aeromart(
        f"refresh {common_args} --as-of 2015-07-03T02:30"
    )
    assert "run 3 SUCCESS: Loaded through 2015-07-03" in aeromart(
        f"catch-up {common_args}"
    )
    assert "run 5 SUCCESS" in aeromart(
        f"backfill {common_args} --first 2015-07-02 --publish-to nightly"
    )
    assert spark.table("nightly.vw_etl_run_history").count() == 5
    assert "complete" in aeromart(f"repair {common_args}")
    with pytest.raises(SystemExit) as exc_info:
        aeromart(f"validate {common_args}")
    assert exc_info.value.code == 1


@pytest.mark.parametrize("name", [*WAREHOUSE_REPORTS, *SOURCE_WAREHOUSE_REPORTS])
def test_every_report_runs_on_persisted_warehouse(
    aeromart, source_dir, warehouse_dir, name
):
    assert "+--" in aeromart(
        f"report {name} --warehouse {warehouse_dir} --source {source_dir}"
    )


@pytest.mark.parametrize("check", SOURCE_CHECKS)
def test_every_source_check_runs_without_warehouse(aeromart, source_dir, check):
    assert "+--" in aeromart(f"inspect {check} --source {source_dir}")


def test_sql_command_queries_warehouse_tables_views_and_source_tables(
    capsys, source_dir, warehouse_dir
):
    query = """SELECT flightno, (SELECT last_status FROM vw_etl_current_status)
               FROM flight ANTI JOIN fact_flight USING (flight_id)"""
    main(["sql", query, "--warehouse", warehouse_dir, "--source", source_dir])
    assert "|F104    |SUCCESS" in capsys.readouterr().out


def test_report_and_export_write_parquet(spark, aeromart, warehouse_dir, tmp_path):
    aeromart(
        f"report top_airlines_by_revenue --warehouse {warehouse_dir} --output {tmp_path}/top"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top"), "airline_name"
    ) == [("North",), ("South",)]
    assert (
        spark.read.parquet(
            aeromart(f"export --warehouse {warehouse_dir} --to {tmp_path}").strip()
        ).count()
        == 4
    )


def test_auxiliary_commands_print_summaries(aeromart, source_dir, tmp_path):
    assert "rejected_flight: 1 rows" in aeromart(
        f"quarantine --source {source_dir} --to {tmp_path}"
    )
    assert "field_count" in aeromart(
        f"import-dump --source {source_dir} --to {tmp_path}"
    )
    stream_output = aeromart(
        f"stream --source {source_dir} --warehouse {tmp_path}/warehouse --state {tmp_path}/state"
    )
    assert "Loaded through 2015-07-02" in stream_output
    assert "no correction" in aeromart(
        f"correct --source {source_dir} --warehouse {tmp_path}/warehouse"
    )
    assert "no revision" in aeromart(
        f"restate --source {source_dir} --warehouse {tmp_path}/warehouse"
    )
    assert "etl_control/write=v1-" in aeromart(
        f"unused --warehouse {tmp_path}/warehouse"
    )


def test_exits_when_required_arguments_are_missing(aeromart, source_dir, warehouse_dir):
    with pytest.raises(SystemExit, match="--source"):
        aeromart(f"report route_summary --warehouse {warehouse_dir}")
    with pytest.raises(SystemExit, match="--first"):
        aeromart(f"backfill --source {source_dir} --warehouse {warehouse_dir}")


def test_exits_when_warehouse_is_not_initialized(aeromart, source_dir, tmp_path):
    with pytest.raises(SystemExit, match="no warehouse"):
        aeromart(f"report dashboard_kpis --warehouse {tmp_path}")
    with pytest.raises(SystemExit, match="initial load"):
        aeromart(f"refresh --source {source_dir} --warehouse {tmp_path}")
