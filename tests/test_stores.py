"""Tests for external stores, with network calls stubbed. The URL and token are dummy values."""

import gzip
import io
import json
from dataclasses import replace
from urllib.error import HTTPError, URLError
from uuid import uuid4

import pytest

from footfall.filesystem import FileSystem
from footfall.sinks.console import print_rows
from footfall.sinks.stores import KeyedStore, PointFolder, PointStore
from footfall.sinks.tables import WriteVersion
from tests.support import collect_sorted_tuples

STORE = PointStore(
    "https://points.invalid/",
    "my org",
    "visits",
    "made-up-token",
    first_pause_seconds=0,
)


def points(spark, count):
    return spark.range(0, count, 1, 3).selectExpr("concat('m value=', id) AS point")


def test_executors_post_all_points_in_bounded_requests(spark, tmp_path):
    def fake_opener(request, timeout):
        lines = gzip.decompress(request.data).decode().split("\n")
        captured_request = [
            request.full_url,
            request.get_header("Authorization"),
            lines,
        ]
        (tmp_path / uuid4().hex).write_text(json.dumps(captured_request))
        return io.BytesIO()

    replace(STORE, lines_per_request=4, opener=fake_opener).write(points(spark, 30))
    urls, auth_headers, bodies = zip(
        *(json.loads(path.read_text()) for path in tmp_path.iterdir())
    )
    query = "org=my+org&bucket=visits&precision=ns"
    assert set(urls) == {f"https://points.invalid/api/v2/write?{query}"}
    assert set(auth_headers) == {"Token made-up-token"}
    assert max(map(len, bodies)) == 4
    assert sorted(sum(bodies, [])) == sorted(f"m value={n}" for n in range(30))


@pytest.mark.parametrize(
    "statuses, succeeds",
    [([503, 429, None, 204], True), ([400], False), ([503] * 4, False)],
)
def test_only_transient_failures_are_retried(statuses, succeeds):
    pending_statuses = list(statuses)

    def fake_opener(request, timeout):
        status = pending_statuses.pop(0)
        if status == 204:
            return io.BytesIO()
        if status is None:
            raise URLError("unreachable")
        raise HTTPError(request.full_url, status, "", {}, None)

    store = replace(STORE, opener=fake_opener)
    if succeeds:
        store.send(["m value=1"])
    else:
        with pytest.raises(HTTPError):
            store.send(["m value=1"])
    assert not pending_statuses


def test_store_repr_omits_secrets():
    assert "made-up" not in repr(STORE) + repr(
        KeyedStore("jdbc", {"password": "made-up"})
    )


def test_point_folder_writes_are_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        PointFolder(str(tmp_path)).write(
            points(spark, 5), WriteVersion("users", batch_id)
        )
    assert spark.read.text(f"{tmp_path}/users/*").count() == 10


def test_crash_after_staging_does_not_duplicate_points(spark, tmp_path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(FileSystem, "rename", lambda *_: 1 / 0)
        PointFolder(str(tmp_path)).write(points(spark, 5), WriteVersion("users", 0))
    PointFolder(str(tmp_path)).write(points(spark, 5), WriteVersion("users", 0))
    assert spark.read.text(f"{tmp_path}/users/*").count() == 5


def test_keyed_store_writes_through_connector(spark, tmp_path):
    KeyedStore("parquet", {"path": str(tmp_path)}).upsert("mean", spark.range(2))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [(0,), (1,)]
    KeyedStore("parquet", {"path": str(tmp_path)}).overwrite("mean", spark.range(5, 6))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [(5,)]


def test_every_row_is_printed(spark, capsys):
    print_rows(spark.range(50), "label")
    assert capsys.readouterr().out.splitlines() == [
        f'label {{"id":{n}}}' for n in range(50)
    ]
