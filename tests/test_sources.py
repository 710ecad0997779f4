"""Tests for file sources, topics, replays and the shared workspace."""

import gzip
import json
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from footfall.jobs.publish import publish_lines
from footfall.session import default_settings, run_concurrently
from footfall.sources import replay
from footfall.sources.files import read_lines
from footfall.sources.tables import read_checkins
from footfall.sources.topics import FolderTopic, KafkaTopic, open_topic
from footfall.streaming.pacing import replay_in_order
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.workspace import pin, pinned, get_shared_folder, temporary_workspace
from tests.support import (
    Inbox,
    checkin,
    make_df,
    message,
    settings,
    collect_sorted_tuples,
)


def collect_batches(stream, folder):
    batches = []
    output = OutputConfig(str(folder / "output"))
    query = output.each_batch(
        stream,
        "seen",
        lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        "append",
    )
    query.awaitTermination()
    return batches


def test_read_lines_numbers_lines_across_file_splits(strained, tmp_path):
    files = {
        "large.csv": [f"{n},caf\u00e9" if n % 7 else "" for n in range(1, 3000)],
        "small.csv": ["a", "b"],
    }
    (tmp_path / "large.csv").write_text(
        "\n".join(files["large.csv"]) + "\n", encoding="utf-8"
    )
    (tmp_path / "small.csv.gz").write_bytes(gzip.compress(b"a\r\nb"))
    with settings(strained, {"spark.sql.files.maxPartitionBytes": "2000"}):
        actual = collect_sorted_tuples(read_lines(strained, str(tmp_path)))
    assert [(Path(name).name.removesuffix(".gz"), *line) for name, *line in actual] == [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def test_replay_delivers_each_row_once_across_batches(spark, awkward_dir, tmp_path):
    with replay.replay_table(
        spark, awkward_dir, "checkins", ["checkin_id"], batches=4
    ) as stream:
        batches = collect_batches(stream, tmp_path)
    assert len(batches) == 4
    assert sorted(sum(batches, [])) == collect_sorted_tuples(
        read_checkins(spark, awkward_dir), "checkin_id"
    )


def test_multi_file_table_is_streamed_in_place(spark, tmp_path):
    inbox = Inbox(tmp_path).deliver(*[[checkin("a")]] * 6)
    (tmp_path / "checkins.parquet").symlink_to(inbox.folder)
    with replay.replay_table(
        spark, str(tmp_path), "checkins", ["checkin_id"]
    ) as stream:
        batches = collect_batches(
            stream.selectExpr("checkin_id", "input_file_name()"), tmp_path
        )
    assert [[checkin_id for checkin_id, _ in batch] for batch in batches] == [
        [0, 1],
        [2, 3],
        [4, 5],
    ]
    assert all(str(tmp_path) in path for batch in batches for _, path in batch)


def test_large_backlog_is_split_into_batches(spark, tmp_path, monkeypatch):
    inbox = Inbox(tmp_path, "plain_messages").deliver(*[[message("text")]] * 3)
    monkeypatch.setattr(replay, "_BATCH_BYTES_PER_TASK", 1)
    stream = inbox.topic.stream(spark)
    assert collect_batches(stream.select("msg_offset"), tmp_path) == [
        [(0,)],
        [(1,)],
        [(2,)],
    ]


def test_ordered_replay_preserves_order_and_splits_ties(spark, tmp_path):
    df = spark.range(200_000).selectExpr("if(id % 2 = 0, 0, hash(id)) AS place")
    batches = []

    def start_job(stream, output):
        query = output.each_batch(
            stream,
            "seen",
            lambda batch_df, _: batches.append(collect_sorted_tuples(batch_df)),
        )
        return StreamJob([query], lambda: None)

    replay_in_order(df, "place", OutputConfig(str(tmp_path)), start_job)
    assert len(batches) == 3 and max(map(len, batches)) < 90_000
    assert sum(batches, []) == collect_sorted_tuples(df)


def test_split_by_arrival_includes_each_row_once(spark, awkward_dir):
    df = read_checkins(spark, awkward_dir).select("arrived_at", "checkin_id")
    loads = [
        collect_sorted_tuples(load_df) for load_df in replay.split_by_arrival(df, 3)
    ]
    assert all(loads) and sum(loads, []) == collect_sorted_tuples(df)


def test_replay_batches_respect_byte_limit(spark, tmp_path, monkeypatch):
    inbox = Inbox(tmp_path).deliver(*[[checkin("a")]] * 6)
    (tmp_path / "checkins.parquet").symlink_to(inbox.folder)
    monkeypatch.setattr(replay, "_BATCH_BYTES_PER_TASK", 1)
    with replay.replay_table(
        spark, str(tmp_path), "checkins", ["checkin_id"]
    ) as stream:
        assert collect_batches(stream, tmp_path) == [
            [(checkin_id,)] for checkin_id in range(6)
        ]


def test_open_topic_parses_uris():
    assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
    assert open_topic("kafka://a:1,b:2/in", {"x": "y"}) == KafkaTopic(
        "a:1,b:2", "in", {"x": "y"}
    )
    with pytest.raises(ValueError):
        open_topic("kafka://a:1")


def test_kafka_topic_maps_connector_options_and_columns(spark, tmp_path):
    class Echo(
        DataSource, DataSourceReader, SimpleDataSourceStreamReader, DataSourceWriter
    ):
        """Fake Kafka connector that returns its options as a single message."""

        def schema(self):
            return "value binary, partition int, offset bigint, timestamp timestamp"

        def reader(self, schema, overwrite=False):
            return self

        simpleStreamReader = writer = reader

        def initialOffset(self):
            return {"at": 0}

        def read(self, start):
            records = [(json.dumps(dict(self.options)).encode(), 3, 2**40, None)]
            is_stream = isinstance(start, dict)
            return (
                (iter(records[start["at"] :]), {"at": 1})
                if is_stream
                else iter(records)
            )

        def write(self, rows):
            sent = [[dict(self.options), bytes(row.value).decode()] for row in rows]
            (tmp_path / f"sent-{uuid4().hex}").write_text(json.dumps(sent))
            return WriterCommitMessage()

    spark.dataSource.register(Echo)
    topic = KafkaTopic(
        "broker.invalid:9092", "in", {"kafka.client.id": "me"}, connector="Echo"
    )
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.client.id": "me",
    }
    read_options = common_options | {"subscribe": "in", "startingoffsets": "earliest"}
    read_options["maxrecordsperpartition"] = "1000000"

    [(partition, offset, _, payload)] = collect_sorted_tuples(topic.read(spark))
    assert (partition, offset, json.loads(payload)) == (3, 2**40, read_options)
    [[(*_, payload)]] = collect_batches(
        topic.stream(spark, max_per_trigger=1), tmp_path
    )
    assert json.loads(payload) == read_options | {"maxoffsetspertrigger": "1"}

    lines_df = make_df(
        spark, "checkin_file_lines", [{"file_name": "f", "line_text": '"a,b",c'}]
    )
    assert collect_sorted_tuples(publish_lines(lines_df, topic)) == [("f", 1, "a,b,c")]
    sent = sum((json.loads(path.read_text()) for path in tmp_path.glob("sent-*")), [])
    assert sent == [[common_options | {"topic": "in", "kafka.acks": "all"}, "a,b,c"]]


def test_intermediate_results_are_stored_in_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(checkpoint_dir in path for path in pin(spark.range(3)).inputFiles())
    with pinned(spark, spark.range(3)) as df:
        result_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
        assert result_dir.exists()
    assert not result_dir.exists()


def test_temporary_workspace_cleans_up_only_its_own_results(spark):
    def create_result_dir():
        return Path(pin(spark.range(3)).inputFiles()[0].removeprefix("file://")).parent

    existing_dir = create_result_dir()
    with temporary_workspace(spark):
        temp_dirs = [create_result_dir(), *run_concurrently(spark, create_result_dir)]
        assert all(map(Path.exists, temp_dirs))
    assert not any(map(Path.exists, temp_dirs))
    assert existing_dir.exists() and create_result_dir().parent == existing_dir.parent


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    with settings(spark, {"spark.test.chosen": "user"}):
        with default_settings(
            spark, {"spark.test.chosen": "ours", "spark.test.open": "ours"}
        ):
            assert spark.conf.get("spark.test.chosen") == "user"
            assert spark.conf.get("spark.test.open") == "ours"
        assert spark.conf.get("spark.test.open", None) is None


def test_concurrent_actions_do_not_leak_threads(spark):
    get_thread_count = spark._jvm.java.lang.Thread.activeCount
    initial_count = get_thread_count()
    for _ in range(100):
        run_concurrently(spark, lambda: spark.version, lambda: spark.version)
    assert get_thread_count() < initial_count + 50


def test_concurrent_actions_all_finish_before_error_is_raised(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
