"""Read raw tags from audio files into `path`, `frames` and `audio_seconds` columns.

Paths are stored as bytes because file names on old disks are often not valid UTF-8.
"""

import io
import os
import sys
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.pandas.types import from_arrow_schema

from tagcrate.functions.paths import audio_extension, base_name
from tagcrate.functions.text import garbled
from tagcrate.plans.staging import materialize_with_metrics, repartition_for_compute
from tagcrate.sources import id3
from tagcrate.sources.tables import local_table

# A task defers its unvisited subdirectories to the next round after this many entries, or sooner
# when there are too few directories to keep all tasks busy.
_ENTRIES_PER_TASK = 100_000
_ENTRIES_PER_PENDING_FOLDER = 1_000

_PATHS_PER_TASK = 20_000
_ROWS_PER_BATCH = 2_000

_FRAMES_ARROW_TYPE = pa.list_(
    pa.struct({"frame_id": pa.string(), "texts": pa.list_(pa.string())})
)
_READ_SCHEMA = pa.schema(
    {"path": pa.binary(), "frames": _FRAMES_ARROW_TYPE, "audio_seconds": pa.float64()}
)
_ENTRY_SCHEMA = pa.schema({"path": pa.binary(), "is_dir": pa.bool_()})

# Serialize these modules with the task closure so executors do not need the package installed.
cloudpickle.register_pickle_by_value(id3)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_audio(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read tags from every audio file under `roots`, which are mounted directories or URIs."""
    if any("://" in root for root in roots):
        return read_audio_objects(spark, roots)
    return read_audio_folders(spark, [os.path.abspath(root) for root in roots])


def read_audio_folders(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read tags from every audio file under `roots`, which must be mounted on all executors.

    Unreadable files get null `frames`, and directories that cannot be listed are skipped.
    """
    files = _filter_audio_files(list_files(spark, roots))
    partitioned_df = repartition_for_compute(
        files, "path", files.count() // _PATHS_PER_TASK
    )
    return partitioned_df.mapInArrow(_read_files, from_arrow_schema(_READ_SCHEMA))


def read_audio_objects(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """Read tags from every audio file under `roots` in HDFS or an object store.

    Spark loads each file in full and skips names that start with `.` or `_`.
    """
    binary_df = spark.read.load(
        list(roots), format="binaryFile", recursiveFileLookup=True
    )
    files = _filter_audio_files(binary_df.select(col("path").cast("binary"), "content"))
    return files.mapInArrow(_decode_contents, from_arrow_schema(_READ_SCHEMA))


def list_files(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List the `path` of every file under `roots` in parallel on the executors.

    Each task traverses its directories until it reaches an entry limit. Unvisited subdirectories
    are repartitioned for the next round, so a large tree is spread across tasks.
    """
    folders = local_table(
        spark, [(os.fsencode(root),) for root in roots], "path binary"
    )
    files, num_pending = folders.limit(0), len(roots)
    while num_pending:
        budget = min(_ENTRIES_PER_TASK, _ENTRIES_PER_PENDING_FOLDER * num_pending)
        partitioned_df = repartition_for_compute(
            folders, "path", num_pending // _PATHS_PER_TASK
        )
        listing_df = partitioned_df.mapInArrow(
            partial(_list_folders, budget=budget), from_arrow_schema(_ENTRY_SCHEMA)
        )
        entries, metrics = materialize_with_metrics(
            listing_df, folders=count_if("is_dir")
        )
        files = files.union(entries.where("NOT is_dir").select("path"))
        folders = entries.where("is_dir").select("path")
        num_pending = metrics["folders"]
    return files


def _filter_audio_files(files: DataFrame) -> DataFrame:
    return files.where(audio_extension(base_name(garbled(col("path")))).isNotNull())


def _list_folders(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        _walk(_iter_column_values(batches, "path"), budget), _ENTRY_SCHEMA
    )


def _walk(folders: Iterable[bytes], budget: int) -> Iterator[tuple[bytes, bool]]:
    """Yield files under `folders`, plus any subdirectories unvisited after `budget` entries."""
    entry_count = 0
    for folder in folders:
        pending = deque([folder])
        while pending:
            for path, is_dir in _entries(pending.popleft()):
                entry_count += 1
                if is_dir and entry_count < budget:
                    pending.append(path)
                else:
                    yield path, is_dir
            while pending and entry_count >= budget:
                yield pending.pop(), True


def _entries(folder: bytes) -> Iterator[tuple[bytes, bool]]:
    """Yield a directory's files and subdirectories, skipping directory symlinks to avoid cycles."""
    try:
        with os.scandir(folder) as entries:
            for entry in entries:
                is_dir = entry.is_dir(follow_symlinks=False)
                if is_dir or entry.is_file():
                    yield entry.path, is_dir
    except OSError as error:
        print(f"skipping folder: {error}", file=sys.stderr)


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        map(_read_file, _iter_column_values(batches, "path")), _READ_SCHEMA
    )


def _read_file(path: bytes) -> tuple:
    try:
        with open(path, "rb") as file:
            return path, *id3.read_tags(file)
    except OSError as error:
        print(f"skipping file: {error}", file=sys.stderr)
        return path, None, None


def _decode_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    files = (pair for batch in batches for pair in zip(batch["path"], batch["content"]))
    rows = (
        (path.as_py(), *id3.read_tags(io.BytesIO(data.as_py()))) for path, data in files
    )
    return _to_record_batches(rows, _READ_SCHEMA)


def _iter_column_values(batches: Iterator[pa.RecordBatch], column: str) -> Iterator:
    return (value for batch in batches for value in batch[column].to_pylist())


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
