"""Test scratch storage, thread-safe caching and the CLI."""

from __future__ import annotations

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tallyhouse import cli, runtime
from tallyhouse.catalog import JOBS


def fake_session(master, conf):
    """Return a minimal SparkSession stub for testing ``get_shared_folder``."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert runtime.get_shared_folder(session) == "hdfs:///shared"


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(runtime.get_shared_folder(fake_session("local[2]", {}))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            runtime.get_shared_folder(fake_session(master, {}))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def write_scratch_file():
        return Path(urlsplit(runtime.materialize(spark.range(3)).inputFiles()[0]).path)

    unscoped_file = write_scratch_file()
    with runtime.scratch_scope(spark):
        scoped_files = runtime.run_concurrently(
            spark, write_scratch_file, write_scratch_file
        )
        assert all(path.exists() for path in scoped_files)
    assert unscoped_file.exists() and not any(path.exists() for path in scoped_files)


def test_materialize_with_cleanup_keeps_result_and_deletes_intermediates(spark):
    intermediate_files = []

    def build():
        df = runtime.materialize(spark.range(3))
        intermediate_files.append(Path(urlsplit(df.inputFiles()[0]).path))
        return df.filter("id > 0")

    assert runtime.materialize_with_cleanup(spark, build).count() == 2
    assert not intermediate_files[0].exists()


def test_iteration_checkpoint_keeps_only_latest_iteration(spark):
    checkpoint = runtime.IterationCheckpoint()
    first_df = checkpoint.store(spark.range(3))
    first_file = Path(urlsplit(first_df.inputFiles()[0]).path)
    second_df = checkpoint.store(first_df.selectExpr("2 * id AS id"))
    assert not first_file.exists()
    assert sorted(row.id for row in second_df.collect()) == [0, 2, 4]


def test_thread_safe_cache_computes_each_result_once(spark):
    calls = []

    def slow_double(number):
        calls.append(number)
        time.sleep(0.1)
        return 2 * number

    cached_double = runtime.thread_safe_cache(slow_double)
    assert runtime.map_concurrently(spark, cached_double, [1, 2, 1, 1]) == [2, 4, 2, 2]
    assert sorted(calls) == [1, 2]


@pytest.fixture
def command(spark, monkeypatch, capsys):
    """Return a function that runs the CLI in the test session and captures stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_cli(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_cli_prints_and_writes_report_with_options(command, tiny_dir, tmp_path):
    stdout = command("top_products", tiny_dir, tmp_path, "--n", 1, "--format", "json")
    assert "Laptop" in stdout and "Chair" not in stdout
    [output_file] = tmp_path.glob("top_products.json/part-*")
    assert '"total_revenue":1800.00' in output_file.read_text()


def test_cli_passes_output_dir_and_list_option_to_job(command, tiny_dir, tmp_path):
    command(
        "export_report_bundle",
        tiny_dir,
        tmp_path,
        "--names",
        "mom_growth",
        "top_products",
    )
    assert {path.stem for path in tmp_path.glob("reports/*")} == {
        "mom_growth",
        "top_products",
    }


def test_demo_runs_without_input_data(command, tmp_path):
    assert "top_category" in command("demo", tmp_path, "--customers", 5, "--orders", 30)
    assert {path.name for path in tmp_path.iterdir()} == {
        "tables",
        "reports",
        "dashboard",
    }


def test_sql_file_writes_one_result_per_query(command, tiny_dir, tmp_path):
    script = tmp_path / "mine.sql"
    script.write_text(
        """CREATE OR REPLACE TEMP VIEW dropped AS SELECT * FROM orders WHERE status = 'Cancelled';
           SELECT order_id, strftime('%Y-%m', order_date) AS month FROM dropped;
           SELECT count(*) AS regions FROM regions"""
    )
    command("sql_file", script, tiny_dir, tmp_path / "out")
    outputs = {
        path.parent.stem: path.read_text() for path in tmp_path.glob("out/*/part-*")
    }
    assert outputs == {
        "statement_2": "order_id,month\n4,2024-04\n",
        "statement_3": "regions\n3\n",
    }


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)
