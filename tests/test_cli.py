"""End-to-end tests for the CLI commands."""

import inspect
import shutil

import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_matches_definition
from tests.rows import range_line, recharge, sale, values
from tillstream.cli.main import COMMANDS, main
from tillstream.jobs.facts import FactTable
from tillstream.jobs.outcomes import OutcomeTable
from tillstream.jobs.restatement import DailyFiguresTable
from tillstream.sinks.targets import (
    open_batch_sink,
    open_keyed_sink,
    open_snapshot_sink,
)
from tillstream.sources.tables import read_table, table_path


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def write(tmp_path):
    def write_lines(name: str, *lines: str) -> None:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")

    return write_lines


@pytest.mark.parametrize("name", COMMANDS)
def test_command_has_help_and_options_match_job_signature(name, capsys):
    command = COMMANDS[name]
    signature = inspect.signature(command.run)
    injected = {"spark", "settings"} & signature.parameters.keys()
    always_passed = [
        o for o in command.options if o.parsing.get("default", "required") is not None
    ]
    for options in (always_passed, command.options):
        signature.bind(**dict.fromkeys(injected | {option.name for option in options}))
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert command.options[0].flag in capsys.readouterr().out


def test_published_log_files_update_sales_counters(spark, run, write, database):
    write("orders.log", sale(10), sale(5, ip="9.9.9.9"), "junk")
    write("ranges.txt", "a header", range_line(10, 20, "甲"))
    for _ in range(2):
        run("publish --paths ~/orders.log --topic-name order-log --destination ~/topic")
        run(
            f"sales-monitor --topic ~/topic --ranges ~/ranges.txt --counters {database}#sales "
            "--rejects ~/rejects --checkpoint ~/checkpoint --drain --batch-cap 1"
        )
    counters_df = open_keyed_sink(spark, f"{database}#sales").read()
    expected = [("books", 30), ("total", 30), ("查找失败", 10), ("甲", 20)]
    assert values(counters_df, "field", "amount") == expected


def test_writes_and_compacts_selected_reports(spark, run, write, tmp_path, capsys):
    write("recharges.log", recharge(), recharge(fee="0"))
    write("provinces.txt", "100 甲")
    for _ in range(2):
        run(
            "publish --paths ~/recharges.log --topic-name recharge-log --destination ~/topic"
        )
    run(
        "recharge-reports --topic ~/topic --provinces ~/provinces.txt --rejects ~/rejects "
        "--tables hourly=~/hourly --counters console --counter-reports daily "
        "--checkpoint ~/checkpoint --drain --batch-cap 1"
    )
    output = capsys.readouterr().out
    assert "daily\t20240301\t4.00" in output and "overview" not in output
    run("compact-report --report ~/hourly")
    report_df = open_batch_sink(spark, str(tmp_path / "hourly")).read()
    assert values(report_df, "hour", "partial_rows", "orders", "amount") == [
        ("2024030112", 2, 4, 60)
    ]


def test_rebuilds_report_from_matching_archive_feed(spark, run, write, tmp_path):
    for feed, line in (("recharge", recharge()), ("order", sale())):
        write(f"{feed}.log", line, "junk")
        run(
            f"publish --paths ~/{feed}.log --topic-name {feed}-log --destination ~/{feed}"
        )
    topics = "recharge=~/recharge order=~/order"
    run(
        f"archive --topics {topics} --archive ~/archive --checkpoint ~/checkpoint --drain"
    )
    run("rebuild-report --messages ~/archive --report ~/hourly")
    run("quarantine --feeds recharge=~/archive order=~/archive --quarantine ~/bad")
    assert values(spark.read.parquet(f"{tmp_path}/hourly"), "orders", "amount") == [
        (1, 30)
    ]
    quarantined_df = open_snapshot_sink(spark, f"{tmp_path}/bad").read()
    assert values(quarantined_df, "feed", "payload") == [
        ("order", "junk"),
        ("recharge", "junk"),
    ]


def test_word_count_prints_complete_output_after_each_batch(run, write, capsys):
    for name, text, expected in (
        ("1", "a b a", ["a\t2", "b\t1"]),
        ("2", "b", ["a\t2", "b\t2"]),
    ):
        write(f"lines/{name}.txt", text)
        run(
            "word-count --source ~/lines --checkpoint ~/checkpoint --drain --state-partitions 2"
        )
        assert sorted(capsys.readouterr().out.splitlines()[2:]) == expected


def test_tap_prints_each_payload_once_from_executors(run, write, capsys, task_output):
    write("some.log", "first", "second")
    run("publish --paths ~/some.log --topic-name a-b-log --destination ~/topic")
    for _ in range(2):
        run(
            "tap --topic ~/topic --group tap --offsets ~/offsets --checkpoint ~/checkpoint --drain"
        )
    output = task_output("first", "second")
    assert (output.count("first"), output.count("second")) == (1, 1)
    assert "first" not in capsys.readouterr().out


def test_export_runs_user_query_on_catalog_table(spark, run, write, tmp_path):
    spark.range(5).write.saveAsTable("numbers", path=str(tmp_path / "numbers"))
    write(
        "queries.toml",
        "[large]",
        'sql = "SELECT id FROM numbers WHERE id > int(:bound)"',
    )
    run(
        "export --settings-file ~/queries.toml --name large --parameters bound=2 --target ~/out"
    )
    assert values(spark.read.parquet(str(tmp_path / "out")), "id") == [(3,), (4,)]


def test_recharge_table_jobs_match_sql_definitions(
    spark, run, write, tmp_path, small_dir
):
    shutil.copy(table_path(small_dir, "recharge_messages"), tmp_path / "stored.parquet")
    province_lines = values(read_table(spark, small_dir, "province_lines"))
    write("provinces.txt", *(line for _, line in province_lines))
    run(
        "build-facts --messages ~/stored.parquet --provinces ~/provinces.txt --table ~/facts"
    )
    run(
        "restate-days --messages ~/stored.parquet --provinces ~/provinces.txt --table ~/days"
    )
    run("merge-outcomes --messages ~/stored.parquet --table ~/outcomes")
    for result_df, name in (
        (FactTable(spark, f"{tmp_path}/facts").facts(), "recharge_facts"),
        (
            DailyFiguresTable(spark, f"{tmp_path}/days").read(),
            "recharge_day_restatement",
        ),
        (OutcomeTable(spark, f"{tmp_path}/outcomes").read(), "recharge_order_upsert"),
    ):
        assert_matches_definition(result_df, name, small_dir)


@pytest.mark.parametrize(
    ("train", "score", "table", "options"),
    [
        ("train-failure-model", "score-failures", "recharge_messages", ""),
        ("train-lapse-model", "score-lapses", "topup_messages", "--cutoff 2024-03-01"),
    ],
)
def test_saved_model_loads_for_scoring(
    spark, run, tmp_path, small_dir, train, score, table, options
):
    common_args = f"--messages {table_path(small_dir, table)} --model ~/model {options}"
    run(f"{train} {common_args}")
    run(f"{score} {common_args} --output ~/scores")
    probabilities = values(
        open_snapshot_sink(spark, str(tmp_path / "scores")).read(), "probability"
    )
    assert (0,) < probabilities[0] < probabilities[-1] < (1,)


def test_invalid_arguments_raise_errors(run, small_dir):
    with pytest.raises(ValueError, match="batch_cap must be at least 1"):
        run(
            "sales-ledger --topic ~ --ledger ~/ledger --checkpoint ~/checkpoint --batch-cap 0"
        )
    with pytest.raises(FileNotFoundError, match="misspelt"):
        run("compact-report --report ~/misspelt")
    with pytest.raises(AnalysisException, match="topic"):
        run(
            f"merge-outcomes --messages {table_path(small_dir, 'activity_log')} --table ~/outcomes"
        )


def test_prints_built_in_query_result(run, small_dir, capsys):
    run(f"query --name province_top_k --data-dir {small_dir}")
    output = capsys.readouterr().out.splitlines()
    assert output[0] == "position\tprovince\torders\tsuccess_rate" and len(output) == 11
