"""End-to-end CLI tests, from input files to exit code."""

import json

import pandas as pd
import pytest

from stockwright.cli import main
from tests.support import day, make_valid_rows, values, write_folder


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command and returns its exit code and the JSON records it printed."""

    def invoke_cli(*args, **options):
        exit_code = main(
            [*args, *(f"--{name}={value}" for name, value in options.items())]
        )
        return exit_code, [
            json.loads(line)
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("{")
        ]

    return invoke_cli


@pytest.fixture
def trainable():
    rows = make_valid_rows()
    rows["purchase_orders"] = [
        {
            "po_id": f"O{n}",
            "order_date": day(n),
            "actual_delivery_date": day(10 + n % 2),
        }
        for n in range(10)
    ]
    rows["inventory"] = [
        {"stock_date": day(n), "closing_stock": n * 5} for n in range(10)
    ]
    return rows


@pytest.fixture
def clean(tmp_path, trainable):
    return write_folder(tmp_path / "clean", trainable)


@pytest.fixture
def dirty(tmp_path, trainable):
    return write_folder(tmp_path / "dirty", trainable | {"sales_orders": [{}, {}]})


def test_list_prints_query_descriptions(capsys):
    assert main(["list"]) == 0
    assert "high_risk_suppliers: The ten suppliers" in capsys.readouterr().out


def test_query_writes_sorted_output(run, awkward_folder, tmp_path):
    run(
        "query",
        "supplier_performance",
        "--sorted",
        input=awkward_folder,
        output=tmp_path / "out",
        format="csv",
    )
    rates = pd.concat(
        map(pd.read_csv, sorted(tmp_path.glob("out/*.csv")))
    ).on_time_rate_pct
    assert rates.nunique() > 5 and rates.is_monotonic_decreasing


def test_query_parameters_are_validated_and_cast(run, awkward_folder, tmp_path):
    run(
        "query",
        "high_risk_suppliers",
        input=awkward_folder,
        param="count=3",
        output=tmp_path / "out",
    )
    assert list(pd.read_parquet(tmp_path / "out").list_rank) == [1, 2, 3]
    with pytest.raises(SystemExit, match="no parameter colour"):
        run("query", "high_risk_suppliers", input=awkward_folder, param="colour=red")


def test_bootstrap_rejects_loads_and_skips(
    spark, run, store, clean, dirty, tmp_path, few_trees
):
    def run_bootstrap(folder, *flags):
        exit_code, (record,) = run(
            "bootstrap", *flags, input=folder, store=store.root, output=tmp_path
        )
        return exit_code, record["action"], store.current().number

    assert run_bootstrap(dirty) == (1, "rejected", 0)
    assert run_bootstrap(clean, "--skip-models") == (0, "loaded", 1)
    assert run_bootstrap(dirty, "--force") == (1, "rejected", 1)
    assert not list(tmp_path.glob("*_metadata.json"))
    assert run_bootstrap(tmp_path / "not even read") == (0, "skipped", 1)
    assert len(list(tmp_path.glob("*_metadata.json"))) == 2
    assert values(spark.table("supplier_performance"), "total_orders") == [10]
