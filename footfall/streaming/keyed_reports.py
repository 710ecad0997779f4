"""Streaming job that upserts four arrival-window reports from the plain topic into keyed tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.parsing import parse_plain, get_rejected_plain
from footfall.operators.ranking import first_per_group
from footfall.operators.windows import BY_ARRIVAL, Windows
from footfall.reports.windowed import TOP_BY_ARRIVAL, location_statistics, pair_visits
from footfall.session import run_concurrently
from footfall.sinks.console import print_rows
from footfall.sinks.stores import KeyedStore
from footfall.sinks.tables import KeyedTable, WriteVersion
from footfall.sources.topics import Topic
from footfall.streaming.leaders import DISPLACED_RANK, LeaderBoard
from footfall.streaming.pacing import follow
from footfall.streaming.runner import OutputConfig, StreamJob
from footfall.workspace import pinned

# Report table schemas, key column first. Each table also stores the row's `window_start`.
REPORT_COLUMNS = {
    "min_max": "location_id string, max_time_spent int, min_time_spent int",
    "mean": "location_id string, mean_time_spent double",
    "location_user_counts": "user_location string, counts bigint",
    "top_n_locations": "location_id string, counts bigint",
}
# Maps report columns to their names in the external keyed store.
STORE_COLUMN_NAMES = {
    "max_time_spent": "max",
    "min_time_spent": "min",
    "mean_time_spent": "mean",
}

_PAIRS = "location_user_counts"
_LEADERS = "top_n_locations"


def union_reports(reports: dict[str, DataFrame]) -> DataFrame:
    """Union the four reports into `report`, `row_key`, `window_start` and all measure columns."""
    report_dfs = []
    for name, columns in REPORT_COLUMNS.items():
        key, *measures = [column.split()[0] for column in columns.split(",")]
        id_cols = [F.lit(name).alias("report"), F.col(key).alias("row_key")]
        report_dfs.append(reports[name].select(*id_cols, "window_start", *measures))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs)


def start_keyed_reports(
    spark: SparkSession,
    topic: Topic,
    output: OutputConfig,
    windows: Windows = BY_ARRIVAL,
    top_n: int = TOP_BY_ARRIVAL,
    max_per_trigger: int | None = None,
    stop_on_malformed: bool = False,
    print_results: bool = False,
    store: KeyedStore | None = None,
) -> StreamJob:
    """Start a job that maintains min/max and mean dwell time, visits per user and top locations.

    Each key holds its latest window. Open windows are also written and updated as messages arrive,
    so the tables are complete whenever the input ends and do not depend on micro-batch boundaries.
    Malformed messages go to the `quarantine` folder, or fail the job if `stop_on_malformed` is set.
    Changed rows are also upserted to `store`, if provided.

    Only per-location windows are kept in streaming state. Per-user counts accumulate in their
    table, where later windows supersede earlier ones, so it grows with keys rather than messages.
    """
    tables = ReportTables(spark, output, top_n, print_results, store)

    def write_locations(batch_df: DataFrame, write_id: WriteVersion) -> None:
        with pinned(spark, batch_df) as locations:
            tables.write_locations(locations, write_id)

    def write_pairs(batch_df: DataFrame, write_id: WriteVersion) -> None:
        tables.add_pair_counts(pair_visits(batch_df, windows), write_id)

    def start_queries(messages: DataFrame, config: OutputConfig) -> StreamJob:
        records = parse_plain(messages, stop_on_malformed)
        visits = records.select("location_id", "user_id", windows.clock)
        queries = [
            config.each_batch(
                location_statistics(records, windows), "locations", write_locations
            ),
            config.each_batch(visits, "pairs", write_pairs, "append"),
            *start_quarantine(messages, config, stop_on_malformed),
        ]
        return StreamJob(queries, tables.read)

    return follow(spark, topic, output, max_per_trigger, start_queries)


def start_quarantine(
    messages: DataFrame, output: OutputConfig, stop_on_malformed: bool
) -> list[StreamingQuery]:
    """Start the query that quarantines malformed messages, unless `stop_on_malformed` is set."""
    if stop_on_malformed:
        return []
    return list(output.append_files(get_rejected_plain(messages), "quarantine").queries)


class ReportTables:
    """Writes micro-batch aggregates to the four report tables and an optional external store."""

    def __init__(
        self,
        spark: SparkSession,
        output: OutputConfig,
        top_n: int,
        print_results: bool,
        store: KeyedStore | None,
    ):
        self._spark = spark
        self._print_results = print_results
        self._store = store
        self._board = LeaderBoard(spark, output.path("window_leaders"), "counts", top_n)
        self._tables = {
            name: KeyedTable(
                spark,
                output.path(name),
                f"{columns}, window_start timestamp",
                keys=columns.split()[:1],
                # A location leaving the top N reverts to an earlier window, so use last-write-wins.
                newest_by=[] if name == _LEADERS else ["window_start"],
                combine={"counts": "sum"} if name == _PAIRS else None,
            )
            for name, columns in REPORT_COLUMNS.items()
        }

    def read(self) -> DataFrame:
        return union_reports(
            {name: table.read() for name, table in self._tables.items()}
        )

    def write_locations(self, locations: DataFrame, write_id: WriteVersion) -> None:
        """Upsert the current `location_measures` per window. `locations` is read several times."""
        run_concurrently(
            self._spark,
            lambda: self._upsert("min_max", locations, write_id),
            lambda: self._upsert("mean", locations, write_id),
            lambda: self._upsert_leaders(locations, write_id),
        )

    def add_pair_counts(self, pairs: DataFrame, write_id: WriteVersion) -> None:
        """Add `counts` per window and `user_location`. They must be deltas, not running totals."""
        self._upsert(_PAIRS, pairs, write_id)

    def _upsert(self, name: str, updates_df: DataFrame, write_id: WriteVersion) -> None:
        table = self._tables[name]
        table.upsert(_get_latest_per_key(updates_df, table.keys), write_id)
        if self._store is None and not self._print_results:
            return
        # The store is last-write-wins, so send it the table's merged rows for the updated keys.
        written_df = table.last_written()
        min_window_start = written_df.agg(
            F.min(F.unix_seconds("window_start"))
        ).first()[0]
        if min_window_start is not None:
            since = F.timestamp_seconds(F.lit(min_window_start))
            self._pass_on(
                name, table.read(matching=written_df.select(*table.keys), since=since)
            )

    def _upsert_leaders(self, locations: DataFrame, write_id: WriteVersion) -> None:
        """Upsert the latest top-N window for each location that is or was in a changed top N.

        Only displaced locations need a history lookup. A location no longer in any window's top N
        is deleted; the store does not support deletes, so it receives a null count.
        """
        table = self._tables[_LEADERS]
        keys = ["location_id"]
        changes_df = self._board.update(locations, write_id)
        affected_df = changes_df.select(*keys).distinct()
        is_displaced = F.col("top_rank") == DISPLACED_RANK
        top_df = changes_df.filter(~is_displaced).select(*table.schema.names)
        if not table.is_new():
            displaced_df = changes_df.filter(is_displaced).select(*keys)
            top_df = top_df.union(
                table.read(matching=affected_df.subtract(displaced_df))
            )
            top_df = top_df.union(
                self._board.table.read(matching=displaced_df).select(*top_df.columns)
            )
        updates_df = affected_df.join(_get_latest_per_key(top_df, keys), keys, "left")
        table.upsert(updates_df, write_id, delete=F.col("window_start").isNull())
        self._pass_on(_LEADERS, table.last_written(with_deletions=True))

    def _pass_on(self, name: str, df: DataFrame) -> None:
        if self._store is not None:
            self._store.upsert(
                name, df.drop("window_start").withColumnsRenamed(STORE_COLUMN_NAMES)
            )
        if self._print_results:
            print_rows(df, name)


def _get_latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    return first_per_group(df, keys, [F.desc("window_start")])
