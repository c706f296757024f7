"""Distributed file listing and reading on the executors.

Spark's built-in readers list files in a single process, skip names starting with ``_`` or ``.``,
fail on names containing a colon, and only have millisecond timestamps. This module uses Arrow file
systems instead (local mounts, HDFS and object stores), with the executors' credentials.
"""

import hashlib
import io
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    greatest,
    lit,
    map_from_entries,
    regexp_extract,
    sequence,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from duebook.operators.spread import get_shuffle_partitions
from duebook.sources.scratch import materialize_and_count

RANGE_BYTES = 16 << 20
# Each task lists this many subdirectories and defers any others it finds to the next round.
FOLDERS_PER_TASK = 500

_COMPRESSED_SUFFIXES = (".gz", ".bz2", ".zst")
# Opening a file takes about as long as reading this many bytes.
_FILE_OPEN_COST_BYTES = 32 << 10
_LEAST_TASK_BYTES = 2 << 20
_MOST_TASK_BYTES = 128 << 20
# Cap the batch size: each line repeats its file's columns, which may be far larger than the line.
_BATCH_LINES = 10_000
_LISTING_SCHEMA = {
    "file_path": pa.string(),
    "last_modified": pa.timestamp("us"),
    "size_bytes": pa.int64(),
}
_RANGE_COLUMNS = ("root", "file_path", "size_bytes", "start")


def list_tree(spark: SparkSession, root: str) -> list[DataFrame]:
    """Recursively list the ``file_path``, ``last_modified`` and ``size_bytes`` of files in a folder.

    Returns one materialized DataFrame per round of tasks. Rows with a null size are directories
    that were deferred to the next round.
    """
    schema = "file_path string, last_modified timestamp_ntz, size_bytes bigint"
    is_directory = col("size_bytes").isNull()
    directories = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    listings = []
    while True:
        entries = directories.mapInArrow(partial(_walk_directories, root), schema)
        listing, pending_count = materialize_and_count(entries, is_directory)
        listings.append(listing)
        if not pending_count:
            return listings
        directories = listing.filter(is_directory).repartition(
            min(pending_count, get_shuffle_partitions(listing))
        )


def estimate_read_cost() -> Column:
    """Return an aggregate of the total read cost in bytes, including the cost of opening files."""
    return zeroifnull(F.sum(col("size_bytes") + _FILE_OPEN_COST_BYTES))


def split_into_byte_ranges(
    files: DataFrame, effort: int | None = None, *, whole: bool = False
) -> DataFrame:
    """Explode files into one row per byte range ``start`` offset, and repartition them evenly.

    Compressed files are never split, and no file is split if ``whole`` is set. ``effort`` is the
    total read cost in bytes, which is computed if omitted.
    """
    effort = files.agg(estimate_read_cost()).first()[0] if effort is None else effort
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        min(ceil(effort / _LEAST_TASK_BYTES), parallelism),
        ceil(effort / _MOST_TASK_BYTES),
        1,
    )
    extension = regexp_extract("file_path", r"\.\w+\z", 0)
    max_offset = when(lit(whole) | extension.isin(*_COMPRESSED_SUFFIXES), 0).otherwise(
        col("size_bytes") - 1
    )
    start_offsets = sequence(lit(0), greatest(max_offset, lit(0)), lit(RANGE_BYTES))
    return files.withColumn("start", explode(start_offsets)).repartition(num_partitions)


def read_lines(ranges: DataFrame, *, whole: bool = False) -> DataFrame:
    """Return one row per ``line`` of each byte range, with its ``line_no`` within the range.

    A line belongs to the range that contains the preceding line feed. If ``whole`` is set, each
    file is read as a single line. Fails if a multi-range file has changed size since it was listed.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stream, start, read_to_eof in _open_ranges(batches):
            blocks = (
                [pa.array([stream.read()])]
                if whole
                else _lines(stream, start, read_to_eof)
            )
            lines_read = 0
            for lines in _batch_lines(blocks):
                line_numbers = np.arange(1, len(lines) + 1, dtype=np.int32) + lines_read
                repeated_rows = row.take(np.zeros(len(lines), np.int32))
                yield repeated_rows.append_column(
                    "line_no", pa.array(line_numbers)
                ).append_column("line", lines.view(pa.string()))
                lines_read += len(lines)

    schema = (
        StructType([*ranges.schema]).add("line_no", "integer").add("line", "string")
    )
    return ranges.mapInArrow(read_partition, schema)


def read_numbered_lines(files: DataFrame) -> DataFrame:
    """Return one row per ``line`` of the listed files, with its ``line_no`` within the file.

    Multi-range files are read twice: the first pass counts the lines preceding each range.
    """
    large_files = (
        files.filter(col("size_bytes") > RANGE_BYTES)
        .select(*_RANGE_COLUMNS[:-1])
        .distinct()
    )
    read_cost, max_file_size = files.agg(
        estimate_read_cost(), zeroifnull(F.max("size_bytes"))
    ).first()
    if max_file_size <= RANGE_BYTES:
        return read_lines(split_into_byte_ranges(files, read_cost)).drop("start")
    file_window = Window.partitionBy("file_path").orderBy("start")
    line_offset = (
        F.sum("line_feeds").over(file_window.rowsBetween(Window.unboundedPreceding, -1))
        + 1
    )
    offsets = (
        add_range_stats(split_into_byte_ranges(large_files))
        .select("file_path", struct("start", line_offset).alias("offset"))
        .groupBy("file_path")
        .agg(map_from_entries(collect_list("offset")).alias("before"))
    )
    ranges = split_into_byte_ranges(files.join(offsets, "file_path", "left"), read_cost)
    lines = read_lines(
        ranges.withColumn("before", zeroifnull(col("before")[col("start")]))
    )
    line_no = (col("line_no") + col("before")).cast("int")
    return lines.withColumn("line_no", line_no).drop("start", "before")


def add_range_stats(ranges: DataFrame) -> DataFrame:
    """Add each byte range's ``line_feeds`` count and SHA-256 ``digest``."""

    def compute_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, stream, _, read_to_eof in _open_ranges(batches):
            line_feeds, digest = 0, hashlib.sha256()
            while data := stream.read(RANGE_BYTES):
                line_feeds += data.count(b"\n")
                digest.update(data)
                if not read_to_eof:
                    break
            yield row.append_column("line_feeds", pa.array([line_feeds])).append_column(
                "digest", pa.array([digest.hexdigest()])
            )

    schema = (
        StructType([*ranges.schema]).add("line_feeds", "long").add("digest", "string")
    )
    return ranges.mapInArrow(compute_stats, schema)


def open_file(system: FileSystem, path: str, size: int, start: int) -> pa.NativeFile:
    """Open a file and seek to ``start``. Compressed files are always opened at the beginning."""
    if path.endswith(_COMPRESSED_SUFFIXES):
        return system.open_input_stream(path)
    file = system.open_input_file(path)
    if file.size() != size and max(file.size(), size) > RANGE_BYTES:
        raise OSError(f"{path} has changed since it was listed")
    file.seek(start)
    return file


def _resolve_filesystem(root: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, _, location = root.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + location.strip("/")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return FileSystem.from_uri(f"{scheme}:{quote(location, safe='/:@')}")


def _walk_directories(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, base_path = _resolve_filesystem(root)
    pending_dirs = [
        directory for batch in batches for directory in batch["file_path"].to_pylist()
    ]
    remaining_listings = len(pending_dirs) + FOLDERS_PER_TASK
    schema = pa.schema(_LISTING_SCHEMA)
    while pending_dirs and remaining_listings:
        directory, remaining_listings = pending_dirs.pop(), remaining_listings - 1
        entries = filesystem.get_file_info(
            FileSelector(f"{base_path}/{directory}".rstrip("/"))
        )
        pending_dirs += [
            f"{directory}{entry.base_name}/"
            for entry in entries
            if entry.type == FileType.Directory
        ]
        files = [
            (directory + entry.base_name, entry.mtime_ns // 1000, entry.size)
            for entry in entries
            if entry.is_file
        ]
        if files:
            yield pa.record_batch(list(zip(*files)), schema=schema)
    yield pa.RecordBatch.from_pylist(
        [{"file_path": directory} for directory in pending_dirs], schema
    )


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, io.BufferedReader, int, bool]]:
    """Yield each range's row, open stream, start offset and whether to read until EOF."""
    filesystem_cache = {}
    for batch in batches:
        ranges = zip(*(batch[column].to_pylist() for column in _RANGE_COLUMNS))
        for index, (root, file_path, size, start) in enumerate(ranges):
            if root not in filesystem_cache:
                filesystem_cache[root] = _resolve_filesystem(root)
            filesystem, base_path = filesystem_cache[root]
            with io.BufferedReader(
                open_file(filesystem, f"{base_path}/{file_path}", size, start)
            ) as stream:
                yield batch.slice(index, 1), stream, start, file_path.endswith(
                    _COMPRESSED_SUFFIXES
                )


def _lines(
    stream: io.BufferedReader, start: int, to_the_end: bool
) -> Iterator[pa.Array]:
    has_more = True
    while has_more:
        data = stream.read(RANGE_BYTES)
        if start:
            _, line_feed, data = data.partition(b"\n")
            if not line_feed:
                return
        line_remainder = stream.readline()
        yield pc.split_pattern(
            pa.array([data + line_remainder.removesuffix(b"\n")]), b"\n"
        ).flatten()
        has_more = to_the_end and line_remainder.endswith(b"\n")


def _batch_lines(blocks: Iterable[pa.Array]) -> Iterator[pa.Array]:
    for lines in blocks:
        for offset in range(0, len(lines), _BATCH_LINES):
            yield lines.slice(offset, _BATCH_LINES)
