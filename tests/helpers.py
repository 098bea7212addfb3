"""Test helpers for building small DataFrames and comparing results."""

import uuid
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagcrate.schema import FLAT_SCHEMA, TABLE_SCHEMAS
from tagcrate.sources.tables import local_table
from tests.odd_tables import START

VALID_SONG = {
    "album": "Album",
    "artist": "Artist",
    "genre": "Rock",
    "title": "Title",
    "track": 1,
    "year": 2000,
    "length": 1_000,
    "filename": "/disk/folder/song.mp3",
}


def make_df(rows: Iterable[tuple | dict], schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    names = StructType.fromDDL(schema).names
    tuples = [
        tuple(map(row.get, names)) if isinstance(row, dict) else row for row in rows
    ]
    return local_table(SparkSession.active(), tuples, schema)


def make_song(**overrides) -> dict:
    """Build a flat row from valid defaults and `overrides`."""
    return VALID_SONG | overrides


def make_flat_df(*songs: dict) -> DataFrame:
    return make_df(songs, FLAT_SCHEMA)


def generate_songs(count: int) -> DataFrame:
    """Generate synthetic songs with four-word titles, 20 per album and 10 albums per artist."""
    words = ", ".join(f"hex(hash(pmod(hash(id, {n}), 500)))" for n in range(4))
    return (
        SparkSession.active()
        .range(count, numPartitions=2)
        .selectExpr(
            "md5(string(id div 20)) AS album",
            "concat('Artist ', id div 200) AS artist",
            "concat('Genre ', id div 200 % 3) AS genre",
            f"concat_ws(' ', {words}) AS title",
            "int(id % 20 + 1) AS track",
            "2000 AS year",
            "200000 + id AS length",
            "concat('/disk/', sha2(string(id), 256), '.mp3') AS filename",
        )
    )


def make_change(change_id: int, second: float, **overrides) -> dict:
    """Build a change record that is scanned and logged `second` seconds after `START`."""
    ts = START + timedelta(seconds=second)
    metadata = {
        "change_id": change_id,
        "scanner_id": 1,
        "scanned_at": ts,
        "logged_at": ts,
    }
    return make_song(**metadata, removed=False) | overrides


def make_changes_df(*rows: dict) -> DataFrame:
    return make_df(rows, TABLE_SCHEMAS["tag_changes"])


def collect_rows(result: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, preserving Spark's output order."""
    return [_to_hashable(row) for row in result.toArrow().to_pylist()]


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect the rows as a multiset for order-independent comparison."""
    arrow = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(map(_to_hashable, arrow.to_pylist()))


def _to_hashable(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_to_hashable, value.values() if isinstance(value, dict) else value)
        )
    return float(f"{value:.12g}") if isinstance(value, float) else value


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def final_plan(result: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def max_scanned_rows(result: DataFrame) -> int:
    """Run the query and return the largest output row count among its file scans."""
    result.collect()
    counts = []
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            counts.append(node.metrics().apply("numOutputRows").value())
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        nodes += (node.children().apply(n) for n in range(node.children().size()))
    return max(counts)


def count_scans(path: str, action: Callable[[], object]) -> int:
    """Count the scans of the table at `path` in the query plans executed by `action`."""
    spark = SparkSession.active()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    store = spark._jsparkSession.sharedState().statusStore()

    def get_last_execution_id() -> int:
        spark.range(0).collect()
        listener_bus.waitUntilEmpty()
        return store.executionsList().last().executionId()

    start_id = get_last_execution_id()
    action()
    graphs = (
        store.planGraph(n).allNodes() for n in range(start_id, get_last_execution_id())
    )
    nodes = (graph.apply(n) for graph in graphs for n in range(graph.size()))
    return sum(node.name().startswith("Scan") and path in node.desc() for node in nodes)


def measure_io_bytes(action: Callable[[], object]) -> int:
    """Return the total shuffle write, disk spill and output bytes of the stages `action` runs."""
    stages = _run_and_get_stages(action)
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def count_input_rows(action: Callable[[], object]) -> int:
    """Count the input rows of the stages `action` runs, including reads of staging tables."""
    return sum(stage.inputRecords() for stage in _run_and_get_stages(action))


def _run_and_get_stages(action: Callable[[], object]) -> list:
    context = SparkSession.active().sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    scala_context = context._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    store = scala_context.statusStore()
    tracker = context.statusTracker()
    stage_ids = set()
    for job_id in scala_context.statusTracker().getJobIdsForTag(tag):
        # Long sessions evict skipped stages first, regardless of age. Only those may be missing.
        retained = [
            n for n in tracker.getJobInfo(job_id).stageIds if tracker.getStageInfo(n)
        ]
        completed = sum(
            store.lastStageAttempt(n).status().name() == "COMPLETE" for n in retained
        )
        assert (
            completed == store.job(job_id).numCompletedStages()
        ), "Spark forgot a stage that ran"
        stage_ids.update(retained)
    return [store.lastStageAttempt(n) for n in stage_ids]


def data_files(folder: Path | str) -> list[Path]:
    """Recursively list the part files under a folder, sorted by path."""
    return sorted(Path(str(folder).removeprefix("file:")).rglob("part-*"))


def read_output_lines(folder: Path | str) -> list[str]:
    texts = (path.read_bytes().decode() for path in data_files(folder))
    return [
        line for text in texts for line in text.removesuffix("\n").split("\n") if text
    ]
