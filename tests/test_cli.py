"""End-to-end CLI tests, from input files to stored reports."""

import json
import shlex
from pathlib import Path

import pytest

from footfall.cli import main
from footfall.plans import all_plans
from tests.awkward_data import HEADER
from tests.support import Inbox, checkin, message, collect_sorted_tuples


@pytest.fixture
def command(spark, capsys):
    """Return a helper that runs a CLI command and returns its stdout lines."""

    def run(command_line):
        main(shlex.split(command_line))
        return capsys.readouterr().out.splitlines()

    return run


@pytest.fixture
def export(tmp_path):
    record_template = "{},2024-01-05T10:00:00.000Z,1.5,2.5,pier,{}"
    records = [record_template.format(1, 9), record_template.format(2, 10)]
    path = tmp_path / "export.csv"
    path.write_text("\n".join([HEADER, *records]))
    return path


def values(json_lines, field_name):
    return sorted(json.loads(line)[field_name] for line in json_lines)


def test_builds_keyed_reports_from_files(command, export, tmp_path):
    publish_summary = command(
        f"publish --form headerless --files {export} --topic {tmp_path}/topic"
    )
    assert values(publish_summary, "messages") == [2]
    source_args = f"--topic {tmp_path}/topic --once"
    strict_args = "--stop-on-malformed --allowed-delay 60"
    command(f"keyed-reports {source_args} --output {tmp_path}/out {strict_args}")
    assert values(command(f"show {tmp_path}/out/mean"), "mean_time_spent") == [9.5]
    live_args = f"--output {tmp_path}/live --window-seconds 1"
    stdout_lines = command(
        f"wall-clock-reports {source_args} {live_args} --print-results"
    )
    assert values(stdout_lines, "row_key") == [
        "pier",
        "pier",
        "pier",
        "pier-1",
        "pier-2",
    ]


def test_builds_timeseries_points_and_archive_from_files(
    spark, command, export, tmp_path
):
    command(f"publish --form stamped --files {export} --topic {tmp_path}/topic")
    assert values(command(f"dump --topic {tmp_path}/topic"), "msg_offset") == [1, 2, 3]
    source_args = f"--topic {tmp_path}/topic --once"
    command(
        f"timeseries-reports {source_args} --output {tmp_path}/out --text-order-extremes"
    )
    assert values(command(f"show {tmp_path}/out/dist_users"), "distinct_users") == [2]
    command(f"archive {source_args} --output {tmp_path}/landed")
    assert spark.read.parquet(f"{tmp_path}/landed/archive").count() == 2
    command(f"copy {source_args} --output {tmp_path}/copied --max-per-trigger 1")
    assert values(command(f"show {tmp_path}/copied/messages"), "trigger_no") == [
        0,
        1,
        2,
    ]


def test_files_are_loaded_and_replayed(spark, command, export, tmp_path):
    command(f"load --files {export} --output {tmp_path}/loaded")
    command(f"show {tmp_path}/loaded/checkins --output {tmp_path}/plain")
    assert spark.read.parquet(f"{tmp_path}/plain").count() == 2
    command(f"replay --files {export} --output {tmp_path}/chain")
    assert values(command(f"show {tmp_path}/chain/totals"), "num_visits") == [2]


def test_follow_and_maintain_commands_process_checkins(command, tmp_path):
    inbox = Inbox(tmp_path).deliver([checkin("a")], [checkin("a", 5)])
    command(f"follow totals --checkins {inbox.folder} --output {tmp_path}/live --once")
    assert values(command(f"show {tmp_path}/live/totals"), "visits") == [2]
    command(f"maintain daily --checkins {inbox.folder} --output {tmp_path}/daily")
    assert values(command(f"show {tmp_path}/daily"), "visit_date") == ["2024-03-01"]


def test_checkin_jobs_read_from_archive(command, export, tmp_path):
    command(f"publish --form stamped --files {export} --topic {tmp_path}/topic")
    command(f"archive --topic {tmp_path}/topic --output {tmp_path}/landed --once")
    archive_path = tmp_path / "landed" / "archive"
    command(
        f"follow user-counts --checkins {archive_path} --output {tmp_path}/live --once"
    )
    counts = command(f"show {tmp_path}/live/location_user_counts")
    assert values(counts, "user_location") == ["pier-1", "pier-2"]
    command(
        f"maintain corrections --checkins {archive_path} --output {tmp_path}/merged"
    )
    assert (
        len(set(values(command(f"show {tmp_path}/merged/current"), "checkin_id"))) == 2
    )


def test_logs_batch_progress_and_warns_on_dropped_late_rows(command, tmp_path, caplog):
    seconds = [0, 200, 201, 1]
    inbox = Inbox(tmp_path).deliver(*[[checkin("a", second)] for second in seconds])
    source_args = f"--checkins {inbox.folder} --files-per-trigger 1 --once"
    window_args = "--set windows.seconds=60 --set windows.allowed_delay_seconds=30"
    command(f"follow visits {source_args} --output {tmp_path}/live {window_args}")
    assert "visits, batch 0: 1 rows" in caplog.text
    [warning] = [
        record.message for record in caplog.records if record.levelname == "WARNING"
    ]
    assert warning.endswith("batch 3: 1 groups got rows after their window had closed")
    window_ends = values(command(f"show {tmp_path}/live/visits"), "window_end")
    assert window_ends == ["2024-03-01T00:01:00.000Z", "2024-03-01T00:04:00.000Z"]


def test_reports_are_backfilled_and_summaries_rolled_up(spark, command, tmp_path):
    source_args = f"--checkins {Inbox(tmp_path).deliver([checkin('a')]).folder}"
    command(f"maintain window-report {source_args} --output {tmp_path}/report")
    command(f"backfill {source_args} --output {tmp_path}/report --repair-id 1")
    assert len(command(f"compact {tmp_path}/report")) == 2
    assert values(command(f"show {tmp_path}/report"), "visits") == [2]
    for load_id in (1, 2, 2):
        command(
            f"maintain dwell-partials {source_args} --output {tmp_path}/sums --set load_id={load_id}"
        )
    command(f"roll-up dwell {tmp_path}/sums --output {tmp_path}/coarse")
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/coarse"), "visits")
        == [(2,)] * 3
    )


def test_quarantined_messages_appear_in_reports_after_repair(command, tmp_path):
    # The user ID is intentionally padded so that the message is quarantined.
    topic_path = (
        Inbox(tmp_path, "plain_messages").deliver([message(" 7,t,1,1,pier,9")]).folder
    )
    reports_command = (
        f"keyed-reports --topic {topic_path} --output {tmp_path}/out --once"
    )
    command(reports_command)
    assert command(f"show {tmp_path}/out/mean") == []
    command(f"repair --quarantine {tmp_path}/out/quarantine --topic {topic_path}")
    command(reports_command)
    assert values(command(f"show {tmp_path}/out/mean"), "mean_time_spent") == [9.0]


@pytest.mark.parametrize(
    "setting, complaint",
    [("top_n=3", "has: seconds, slide_seconds"), ("seconds=ten", "'ten'")],
)
def test_invalid_parameter_exits_with_descriptive_error(command, setting, complaint):
    with pytest.raises(SystemExit, match=complaint):
        command(f"run sliding_dwell_stats --data tables --set {setting}")


def test_readme_documents_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, plan in all_plans().items():
        assert f"| `{name}` | {plan.__doc__} |" in readme


def test_rejects_incomplete_store_config(command, tmp_path):
    incomplete_store_args = "--store-url https://points.invalid"
    with pytest.raises(SystemExit, match="token file"):
        command(
            f"timeseries-reports --topic t --output {tmp_path} {incomplete_store_args}"
        )


def test_paced_replay_uses_configured_start_time_and_rate(command, export, tmp_path):
    clock_args = "--start 2024-03-01T01:00+01:00 --lines-per-second 0.1"
    command(f"paced-replay --files {export} --output {tmp_path}/out {clock_args}")
    send_times = values(command(f"show {tmp_path}/out/windows"), "first_sent")
    assert [timestamp[11:19] for timestamp in send_times] == ["00:00:10", "00:00:20"]


def test_rebuilding_non_empty_store_requires_confirmation(spark, command, tmp_path):
    archive_path = Inbox(tmp_path).deliver([checkin("pier")]).folder
    rebuild_command = (
        f"rebuild-store --checkins {archive_path} --store-folder {tmp_path}/store"
    )
    command(rebuild_command)
    with pytest.raises(ValueError, match="confirm"):
        command(rebuild_command)
    command(f"{rebuild_command} --discard-contents --output {tmp_path}/account")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/account"), "action"
    ) == 2 * [("unchanged",)]
