"""End-to-end tests of the warehouse lifecycle through the CLI."""

import json

import pytest

from skyledger.cli import main
from skyledger.plans.gold import AIRPORT_PERFORMANCE
from skyledger.plans.silver import SILVER
from skyledger.plans.star import read_star
from skyledger.sources.warehouse import Warehouse
from tests.samples import airport, write_delivery, report, utc


@pytest.fixture
def run(spark, tmp_path):
    """Write sample inputs and return a CLI runner that expands @name to a path under tmp_path."""
    write_delivery(
        tmp_path / "landing/year=2021/month=01", "first", [report(1), report(2)]
    )
    correction = report(2, cancelled=1, landed_at=utc(2021, 3, 1))
    write_delivery(tmp_path / "next", "second", [correction, report(3)])
    (tmp_path / "old.json").write_text(json.dumps([airport("LAX")]))
    (tmp_path / "new.json").write_text(json.dumps([airport("ATL")]))
    return lambda cmd: main(
        [arg.replace("@", f"{tmp_path}/") for arg in cmd.split()], spark
    )


def test_load_merge_and_export(spark, tmp_path, run, capsys):
    run("load --warehouse @tables --flights @landing")
    run("rebuild --warehouse @tables --airports @old.json")
    run("merge --warehouse @tables --flights @next --airports @old.json --batch march")
    run("reenrich --warehouse @tables --airports @new.json")
    run("compact --warehouse @tables silver_flights")
    run("check --warehouse @tables")
    run("export --warehouse @tables --target @serving --name dashboard")

    [row] = (
        Warehouse(spark, str(tmp_path / "tables")).read(AIRPORT_PERFORMANCE).collect()
    )
    assert (row.total_departures, row.cancelled_departures, row.origin_lat) == (
        3,
        1,
        33.6,
    )
    assert spark.table("dashboard_reporting.vw_airport_performance_map").count() == 1
    stdout = capsys.readouterr().out
    assert "cancellation_rate_pct" in stdout and "cancel_code_matches" in stdout


def test_withdraw_repair_and_star_commands(spark, tmp_path, run, capsys):
    common_args = "--warehouse @tables --airports @old.json"
    run(f"refresh {common_args} --flights @next")
    assert "valid_flight_date" in capsys.readouterr().out
    run(f"withdraw {common_args} --file first.parquet --landed-at 2021-03-01T00:00")
    run(f"repair {common_args}")
    run(f"star {common_args} --flights @landing")
    warehouse = Warehouse(spark, str(tmp_path / "tables"))
    assert warehouse.read(SILVER).select("flight_number").collect() == [(3,)]
    assert read_star(warehouse).count() == 2


def test_stream(spark, tmp_path, run):
    with pytest.raises(SystemExit, match="--airports"):
        run("stream silver --warehouse @tables --flights @landing")
    run("stream silver --warehouse @tables --flights @landing --airports @old.json")
    assert Warehouse(spark, str(tmp_path / "tables")).read(SILVER).count() == 2


def test_query(spark, tmp_path, run, small_dir):
    run(f"query expectation_report --data {small_dir} --output @result")
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6


def test_rejects_empty_inputs(tmp_path, run):
    (tmp_path / "nothing").mkdir()
    # The JSON array is intentionally truncated.
    (tmp_path / "cut.json").write_text('[{"iata": "ATL", ')
    with pytest.raises(SystemExit, match="no flight report"):
        run("refresh --warehouse @tables --flights @nothing --airports @old.json")
    with pytest.raises(SystemExit, match="no usable airport"):
        run("refresh --warehouse @tables --flights @landing --airports @cut.json")
    assert not (tmp_path / "tables").exists()
