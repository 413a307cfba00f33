"""Tests for CLI options, exit codes and multi-command workflows. All customer data is synthetic."""

import json
import subprocess
import sys
from pathlib import Path

import pytest

import millrace
from millrace import cli
from millrace.sources.versioned import VersionedTable, read_table
from tests.support import NOW, to_multiset, customer, event, write_json_lines


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that uses the test Spark session and expands ``@name`` to a path under ``tmp_path``."""

    def run_command(command, *extra_args):
        args = [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
        return cli.run(spark, cli.parse([*args, *extra_args]))

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "",
        "nonsense",
        "compact --input a",
        "expire --table a --keep-days soon",
        "compact --input a --output b --conf c",
    ],
)
def test_invalid_arguments_exit_with_code_2(line):
    with pytest.raises(SystemExit, match="2"):
        cli.parse(line.split())


def test_rejected_input_exits_process_with_failure_code(tmp_path):
    input_path = write_json_lines(tmp_path / "customers.json", customer(None))
    options = [
        "--input",
        input_path,
        "--output",
        str(tmp_path / "out"),
        "--run-date",
        "2026-09-22",
    ]
    conf_args = ["--conf", "spark.master=local[1]", "spark.ui.enabled=false"]
    process = subprocess.run(
        [sys.executable, "-m", "millrace", "refine-customers", *options, *conf_args],
        cwd=Path(millrace.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert process.returncode == cli.REFUSED
    assert "Transformation produced zero records" in process.stderr
    assert not (tmp_path / "out").exists()


def test_exit_codes_distinguish_not_ready_refused_and_done(run, tmp_path, capsys):
    load_cmd = "load-events --landing @landing --refined @refined --staging @staging --curated @curated --run-date"
    write_json_lines(tmp_path / "landing/2026-09-22/events-0000.json", event("e1"))
    assert run(load_cmd, "2026-09-22") == cli.NOT_READY
    write_json_lines(tmp_path / "landing/2026-09-22/_SUCCESS")
    assert run(load_cmd, "2026-09-22", "--now", "2026-09-22T09:00:00") == cli.REFUSED
    assert (
        run(load_cmd, "2026-09-22", "--last", "2026-09-23", "--now", NOW.isoformat())
        == cli.REFUSED
    )
    report = json.loads(capsys.readouterr().out)
    assert (report["published"], list(report["held_back"])) == (
        ["2026-09-22"],
        ["2026-09-23"],
    )

    check_cmd = "check --tables events=@curated staged=@staging --statements"
    assert (
        run(check_cmd, "SELECT count(*) = 1 FROM events JOIN staged USING (event_id)")
        == cli.DONE
    )
    assert run("expire --table @curated --keep-days 1 --today 2026-09-30") == cli.DONE
    assert run(check_cmd, "SELECT count(*) FROM events") == cli.REFUSED


def test_exports_table_and_lists_unused_folders(spark, run, tmp_path, capsys):
    table = VersionedTable(spark, f"{tmp_path}/table")
    first_version = table.overwrite(spark.range(2))
    table.overwrite(spark.range(1, 5))
    assert (
        run(
            "sql --tables numbers=@table --output @export --statement",
            "SELECT * FROM numbers",
        )
        == cli.DONE
    )
    assert spark.read.parquet(f"{tmp_path}/export").count() == 4
    assert run("unused-folders --table @table --keep-versions 1") == cli.DONE
    assert capsys.readouterr().out.split() == [
        f"{tmp_path}/table/{folder}" for folder in first_version.folders.values()
    ]


def test_archives_and_audits_landing_files(spark, run, tmp_path):
    write_json_lines(
        tmp_path / "events/2026-09-22/events-0000.json", event("e1"), "{oops"
    )
    write_json_lines(
        tmp_path / "customers/2026-09-22/customers.json", {"customerId": " C1"}
    )
    landing_args = "--event-landing @events --customer-landing @customers"
    assert run(f"archive-lines {landing_args} --data-dir @data") == cli.DONE
    assert (
        run(f"list-landing {landing_args} --output @data/landing_files.parquet")
        == cli.DONE
    )
    assert run("query file_manifest --data-dir @data --output @manifest") == cli.DONE
    manifest_df = read_table(spark, f"{tmp_path}/manifest").select(
        "file_name", "line_count", "passed"
    )
    assert to_multiset(manifest_df) == to_multiset([("events-0000.json", 2, True)])

    quarantine_cmd = "quarantine-customers --landing @customers --output @routed"
    assert run(quarantine_cmd, "--aliases", "customerId=customer_id") == cli.DONE
    assert to_multiset(
        read_table(spark, f"{tmp_path}/routed").select("customer_id", "route")
    ) == to_multiset([("C1", "valid")])


def test_ingest_events_discovers_new_files_and_folders(spark, run, tmp_path):
    ingest_cmd = "ingest-events --landing @landing --curated @curated --output @routed --checkpoint @progress --now"
    for batch_date, event_id in (("2026-09-23", "e1"), ("2026-09-22", "e2")):
        write_json_lines(
            tmp_path / "landing" / batch_date / "events-0000.json",
            event(event_id),
            event("e0", event_type=batch_date),
        )
        assert run(ingest_cmd, NOW.isoformat()) == cli.DONE
    events_df = read_table(spark, f"{tmp_path}/curated").select(
        "event_id", "event_type"
    )
    assert to_multiset(events_df) == to_multiset(
        [("e0", "2026-09-23"), ("e1", "click"), ("e2", "click")]
    )


def test_load_with_quarantine_can_be_audited_replayed_and_unified(spark, run, tmp_path):
    aliased_event = event("e2", event_type=None, eventType="view")
    write_json_lines(
        tmp_path / "landing/2026-09-22/events-0000.json", event("e1"), aliased_event
    )
    write_json_lines(tmp_path / "landing/2026-09-22/_SUCCESS")
    path_args = "--landing @landing --refined @refined --staging @staging --curated @curated --quarantine @bad --log @log"
    load_cmd = f"load-events-with-quarantine {path_args} --run-date 2026-09-22 --now {NOW.isoformat()}"
    assert run(load_cmd) == cli.REFUSED
    assert run(load_cmd, "--max-bad-percent", "50") == cli.DONE
    assert run("run-log --log @log --output @runs") == cli.DONE
    assert to_multiset(
        read_table(spark, f"{tmp_path}/runs").select("status")
    ) == to_multiset([("published",)])

    replay_cmd = f"replay-events --input @bad/2026-09-22 --curated @curated --output @replayed --now {NOW.isoformat()}"
    assert (
        run(replay_cmd, "--aliases", "eventType=event_type")
        == run("compact-days --table @curated")
        == cli.DONE
    )
    assert to_multiset(
        read_table(spark, f"{tmp_path}/curated").select("event_type")
    ) == to_multiset([("click",), ("view",)])
    assert (
        run(
            "unify-batches --input @refined --output @unified --columns",
            "amount double",
        )
        == cli.DONE
    )
    assert to_multiset(
        read_table(spark, f"{tmp_path}/unified").select("event_id", "amount")
    ) == to_multiset([("e1", None)])


def test_query_accepts_parameters_as_cli_options(spark, run, awkward, tmp_path, capsys):
    assert (
        run(f"query heaviest_customers --data-dir {awkward} --top 3 --output @top")
        == cli.DONE
    )
    assert read_table(spark, f"{tmp_path}/top").count() == 3
    assert (
        run(f"query customers_as_of --data-dir {awkward} --days 2026-09-01 2026-09-02")
        == cli.DONE
    )
    assert "as_of_date" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line",
    [
        "refine-events --input @landing --output @out --execution-date 2026-09-22",
        "snapshot-customers --input @landing --output @out",
        "load-contacts --landing @landing --refined @refined --staging @staging --curated @out --run-date 2026-09-22",
        "load-customers --landing @landing --refined @refined --staging @staging --curated @out --run-date 2026-09-22",
        "quarantine-events --landing @landing --output @out --run-date 2026-09-22",
        "backfill-events --raw {raw_events} --listing {landing_files} --curated @out --last 2026-09-01 --now {now}",
        "backfill-customers --raw {raw_customers} --staging @staging --curated @out --first 2026-09-21",
        "load-customer-lines --lines {customer_lines} --curated @out --quarantine @quarantine",
        "trace-events --lines {event_lines} --listing {landing_files} --output @out",
        "catch-up-customers --raw {raw_customers} --curated @out",
        "restage-customers --raw {raw_customers} --staging @out --first 2026-09-01 --last 2026-09-02",
        "publish-customers --staging {staging_customers} --curated @out",
        "upsert-newer-customers --staging {staging_customers} --curated @out",
        "upsert-events --staging {staging_events} --curated @out",
        "refresh-events --staging {staging_events} --curated @out",
        "append-events --data-dir {folder} --output @out --checkpoint @progress",
        "track-quality --data-dir {folder} --output @out --checkpoint @progress",
        "track-customers --data-dir {folder} --output @out --checkpoint @progress",
        "track-orphans --data-dir {folder} --output @out --checkpoint @progress --grace-days 0",
        "adopt --input {curated_events} --table @out --by-event-day",
        "store-by-day --input {raw_customers} --output @out --time-column updated_at --day-column d --cluster-by seq",
        "store-by-key --input {raw_events} --output @out --key customer_id --slices 3",
        "compact --input {raw_events} --output @out --max-files 1",
    ],
    ids=lambda line: line.split()[0],
)
def test_commands_write_non_empty_table(spark, run, awkward, tmp_path, line):
    write_json_lines(
        tmp_path / "landing/2026-09-22/customers.json", event("e1") | customer("C1")
    )
    table_paths = {path.stem: path for path in Path(awkward).glob("*.parquet")}
    expected_exit_code = (
        cli.REFUSED if line.startswith("publish-customers") else cli.DONE
    )
    assert (
        run(line.format(folder=awkward, now=NOW.isoformat(), **table_paths))
        == expected_exit_code
    )
    assert not read_table(spark, f"{tmp_path}/out").isEmpty()


@pytest.mark.parametrize(
    ("line", "names"),
    [
        (
            "load-platform --raw-events {0}/raw_events.parquet --raw-customers {0}/raw_customers.parquet",
            ["customers"],
        ),
        ("track-counts --data-dir {0} --checkpoint @progress", ["counts"]),
    ],
    ids=["load-platform", "track-counts"],
)
def test_commands_write_multiple_tables_under_output_path(
    spark, run, awkward, tmp_path, line, names
):
    assert run(f"{line.format(awkward)} --output @out") == cli.DONE
    assert not any(
        read_table(spark, f"{tmp_path}/out/{name}").isEmpty()
        for name in ["events", *names]
    )
