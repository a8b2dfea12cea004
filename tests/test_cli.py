"""End-to-end CLI tests, from store setup to reporting."""

import pyarrow.parquet as pq
import pytest

from shelfledger.cli import main
from tests import builders as build
from tests.builders import write_tables


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_setup_to_latest_prices(run, tmp_path):
    store_dir = tmp_path / "store"
    csv_dir = tmp_path / "csv"
    result_dir = tmp_path / "result"
    csv_dir.mkdir()
    lines = [
        "product_id,brand,product,category,url",
        "a,Zed,Gel,Soap,x-1000001",
        "b,Zed,Balm,Soap,",
    ]
    (csv_dir / "range.csv").write_text("\n".join(lines))
    data_dir = write_tables(
        tmp_path / "data",
        responses=[build.response("1000001", build.response_body("6"))],
    )
    response_args = [
        "--responses",
        f"{data_dir}/responses.parquet",
        "--currency",
        "EUR",
    ]

    with pytest.raises(SystemExit, match="not a store"):
        run("seed", store_dir, csv_dir)
    run("setup", store_dir)
    assert "no_products" in run("collect", store_dir, *response_args, "--dry-run")
    report = run(
        "nightly", store_dir, csv_dir, *response_args, "--output", tmp_path / "report"
    )
    assert "inserted" in report and "Balm" in report and "no_part_number" in report
    assert (
        "  ⚠ Balm: no part number in URL"
        in pq.read_table(tmp_path / "report")["line"].to_pylist()
    )

    run(
        "sql",
        store_dir,
        "SELECT product, price, currency FROM latest_prices",
        "--output",
        result_dir,
    )
    assert pq.read_table(result_dir).to_pylist() == [
        {"product": "Gel", "price": 6, "currency": "EUR"}
    ]
    assert "Gel" in run("query", "latest_prices", store_dir)


def test_runs_named_query(run, tmp_path):
    data_dir = write_tables(tmp_path, products=[build.product("a", url="x-01000001")])
    assert "01000001" in run("query", "part_numbers", data_dir)
