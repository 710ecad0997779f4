"""Sinks for external stores. Executors write to them directly, and all writes are idempotent."""

from __future__ import annotations

import gzip
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import islice
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from footfall.filesystem import FileSystem
from footfall.sinks.tables import KeyedTable, Table, WriteVersion, open_table


@dataclass(frozen=True)
class KeyedStore:
    """A database that treats inserts as upserts by key, accessed through its Spark connector.

    For Cassandra: `KeyedStore("org.apache.spark.sql.cassandra", {"keyspace": "reports"})`.
    """

    connector: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table and cast it to `schema`. The table must exist."""
        df = (
            spark.read.format(self.connector)
            .options(**self.options, table=table)
            .load()
        )
        return _cast_to_schema(df, schema)

    def upsert(self, table: str, df: DataFrame) -> None:
        self._writer(table, df).mode("append").save()

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the table's contents with `df`. Cassandra also requires `confirm.truncate`."""
        self._writer(table, df).mode("overwrite").save()

    def _writer(self, table: str, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.connector).options(**self.options, table=table)


@dataclass(frozen=True)
class FolderStore:
    """A file-based alternative to `KeyedStore`. New tables are keyed by their first column."""

    path: str

    def read(self, spark: SparkSession, table: str, schema: StructType) -> DataFrame:
        """Read a table and cast it to `schema`. Return no rows if it has never been written."""
        return _cast_to_schema(self._table(spark, table, schema).read(), schema)

    def upsert(self, table: str, df: DataFrame) -> None:
        self._table(df.sparkSession, table, df.schema).upsert(df)

    def overwrite(self, table: str, df: DataFrame) -> None:
        self._table(df.sparkSession, table, df.schema).replace(df)

    def _table(self, spark: SparkSession, name: str, schema: StructType) -> Table:
        try:
            return open_table(spark, f"{self.path}/{name}")
        except FileNotFoundError:
            return KeyedTable(spark, f"{self.path}/{name}", schema, schema.names[:1])


def _cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[df[column.name].cast(column.dataType) for column in schema])


@dataclass(frozen=True)
class PointFolder:
    """A sink that writes text files, one point per line, to `<path>/<writer>/<write number>/`.

    Each write is staged in a hidden folder and then renamed, making it atomic and idempotent.
    """

    path: str

    def write(self, points: DataFrame, write_id: WriteVersion) -> None:
        output_path = f"{self.path}/{write_id.writer}/{write_id.number:012}"
        fs = FileSystem(points.sparkSession, output_path)
        if not fs.exists(output_path):
            staging_path = fs.new_folder(f"{self.path}/_drafts", write_id.writer).path
            points.select("point").write.mode("append").text(staging_path)
            fs.make_folder(f"{self.path}/{write_id.writer}")
            fs.rename(staging_path, output_path)


@dataclass(frozen=True)
class PointStore:
    """An InfluxDB-compatible time-series database that accepts line protocol at `/api/v2/write`.

    Points with the same series and timestamp are overwritten, so retries are safe.
    """

    url: str
    org: str
    bucket: str
    token: str = field(repr=False)
    lines_per_request: int = 5000
    attempts: int = 4
    first_pause_seconds: float = 1.0
    timeout_seconds: float = 30.0
    opener: Callable = field(default=urlopen, repr=False)

    def write(self, points: DataFrame, write_id: WriteVersion | None = None) -> None:
        points.select("point").foreachPartition(
            lambda rows: self.send(row[0] for row in rows)
        )

    def send(self, lines: Iterable[str]) -> None:
        """POST lines in gzip-compressed batches of at most `lines_per_request`."""
        query = urlencode({"org": self.org, "bucket": self.bucket, "precision": "ns"})
        endpoint = f"{self.url.rstrip('/')}/api/v2/write?{query}"
        headers = {
            "Authorization": f"Token {self.token}",
            "Content-Type": "text/plain; charset=utf-8",
            "Content-Encoding": "gzip",
        }
        lines = iter(lines)
        while batch := list(islice(lines, self.lines_per_request)):
            self._post(
                Request(endpoint, gzip.compress("\n".join(batch).encode()), headers)
            )

    def _post(self, request: Request) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                self.opener(request, timeout=self.timeout_seconds).close()
                return
            except OSError as error:
                non_retryable = (
                    isinstance(error, HTTPError)
                    and error.code < 500
                    and error.code != 429
                )
                if non_retryable or attempt == self.attempts:
                    raise
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))


PointSink = PointFolder | PointStore
