"""End-to-end CLI tests that run the jobs in sequence, as a scheduler would."""

import json
from datetime import timedelta
from functools import partial

import pytest
import yaml

from lakeferry.cli import main
from lakeferry.functions.clock import utc_now
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.http import HttpService
from lakeferry.sources.parquet_lake import ParquetLake
from tests.lake_files import write_lake_file, write_corrupt_file
from tests.support import NOW, assert_rows, write_parquet


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @ to `tmp_path` and returns the exit code and stdout."""

    def run_cli(command: str, *extra_args: str) -> tuple[int, str]:
        exit_code = main([*command.replace("@", str(tmp_path)).split(), *extra_args])
        return exit_code, capsys.readouterr().out

    return run_cli


def test_cdc_replication_and_warehouse_repair_end_to_end(spark, run, tmp_path):
    path_args = "--lake @/lake/shop --warehouse @/warehouse/shop"
    lake = ParquetLake(spark, f"{tmp_path}/lake/shop")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse/shop")
    write_parquet(tmp_path / "dump/shop/users.parquet", "id int", [(1,)])
    changes_path = tmp_path / "changes/shop/users/1.parquet"
    write_parquet(
        changes_path, "op string, updated timestamp_ntz, id int", [("I", NOW, 2)]
    )
    replicate_cmd = """replicate --lake @/lake --warehouse @/warehouse --dump @/dump --tables u%
        --changes @/changes --checkpoint @/replicated --keys users=id"""
    assert run(replicate_cmd) == (0, "shop/users: done\n")

    exit_code, output = run(f"sync {path_args}")
    assert (
        exit_code == 0
        and "table_name=USERS action=unchanged" in output
        and "status 200" in output
    )
    assert run(
        "publish --warehouse @/warehouse/shop --database shop --output @/raw.yml"
    ) == (0, "")
    assert run(f"compact {path_args}") == (0, "users: 1\n")
    write_lake_file(lake, "users/new", "id int", [(3,)], utc_now())
    assert run(f"refresh {path_args}") == (0, "USERS: done\n")
    assert run(f"watch {path_args} --checkpoint @/watched") == (0, "")
    assert run("consolidate --warehouse @/warehouse/shop --table USERS") == (0, "")
    assert_rows(
        warehouse.scan("USERS", ["op", "id"]), [(None, "1"), ("I", "2"), (None, "3")]
    )

    exit_code, output = run("freshness --warehouse @/warehouse/shop")
    assert exit_code == 0 and "freshness=pass" in output
    assert run("manifest --lake @/lake/shop --output @/sources.yml") == (0, "")
    assert yaml.safe_load((tmp_path / "sources.yml").read_text())["sources"][0][
        "tables"
    ]

    assert run("truncate --warehouse @/warehouse/shop --table USERS") == (0, "")
    assert run(f"backfill {path_args}") == (
        0,
        "USERS: LoadCounts(rows_before=0, rows_after=3)\n",
    )
    assert run("retype --warehouse @/warehouse/shop") == (0, "USERS: already_right\n")
    retype_cmd = (
        "retype --warehouse @/warehouse/shop --table USERS --column id --type bigint"
    )
    assert run(retype_cmd) == (0, "rebuilt\n")
    assert run("dedupe --warehouse @/warehouse/shop --table USERS") == (0, "")
    assert_rows(warehouse.scan("USERS", ["id", "copies"]), [(1, 1), (2, 1), (3, 1)])
    assert_rows(spark.sql("SELECT sum(id) FROM shop.users"), [(6,)])
    exit_code, output = run(f"replaced {path_args} --retention-days 0")
    assert exit_code == 0 and "store=lake table_name=USERS files=2" in output


def test_failed_or_stale_table_returns_exit_code_one(run, lake, warehouse):
    write_corrupt_file(lake, "users/1")
    warehouse.table("USERS").widen(["id"])
    exit_code, output = run("sync --lake @/lake --warehouse @/warehouse")
    assert exit_code == 1 and "status 500" in output
    assert run("freshness --warehouse @/warehouse")[0] == 1


def test_api_extraction_to_catalog_end_to_end(spark, run, tmp_path, monkeypatch):
    def fake_transport(_request, row):
        listing = {"totalResults": 2, "items": [{"id": "1"}, {"id": "2"}]}
        records = {"1": {"id": "1", "Total": 5}, "2": {"id": "2", "Total": "five"}}
        return 200, json.dumps(records.get(row.get("record_id"), listing))

    service_factory = partial(
        HttpService, transport=fake_transport, retry_pause=timedelta(0)
    )
    monkeypatch.setattr("lakeferry.cli.service.HttpService", service_factory)
    # Dummy credentials.
    tokens = {
        "consumer_key": "a",
        "consumer_secret": "b",
        "token": "c",
        "token_secret": "d",
    }
    (tmp_path / "tokens.json").write_text(json.dumps(tokens))
    columns = [
        ("invoice", "id", "string"),
        ("invoice", "total", "int"),
        ("vendor", "id", "string"),
    ]
    write_parquet(tmp_path / "columns.parquet", "entity_columns", columns)
    store_args = "--store @/store --schemas @/columns.parquet"

    exit_code, output = run(
        """extract invoice vendor --url https://erp.example --credentials @/tokens.json
        --output @/calls --period 0.01"""
    )
    assert (
        exit_code == 0 and output.count("fetched=2 unfetched=0 outcome=complete") == 2
    )
    assert run(
        f"deliver {store_args} --responses @/calls/fetched --checkpoint @/progress"
    ) == (0, "")
    assert run(f"repair {store_args}") == (
        0,
        "entity=invoice column_name=total count=1\n",
    )
    assert run("recrawl --store @/store --database from_cli")[0] == 0
    assert_rows(
        spark.table("from_cli.invoice").select("id", "total"), [("1", 5), ("2", None)]
    )
    assert spark.table("from_cli.vendor").count() == 2

    widen_cmd = f"widen {store_args} --responses @/calls/fetched --database from_cli --entity vendor"
    assert run(widen_cmd) == (0, "vendor: ['total']\n")
    exit_code, _ = run(
        f"""nightly {store_args} --entity vendor --after 2024-03-01 --database from_cli --period 0.01
        --url https://erp.example --credentials @/tokens.json --output @/calls"""
    )
    assert exit_code == 0
    assert_rows(spark.table("from_cli.vendor").select("total"), [("5",), ("five",)] * 2)
