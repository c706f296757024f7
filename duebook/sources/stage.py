"""Readers for the stage, the storage folder to which all feeds deliver their files.

Staged data has two schemas. *Files* have ``file_path``, ``last_modified`` and ``size_bytes``, plus
either ``content``, when read from the ``stage_files`` table, or ``root``, when listed from a
folder. *Lines* have ``source_file``, ``source_modified`` and ``line``, and exclude blank
lines.
"""

from contextvars import Context
from functools import reduce
from threading import Lock
from typing import Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    left,
    length,
    lit,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from duebook.functions.text import is_blank, is_full_match
from duebook.operators.spread import ensure_parallelism
from duebook.sources import storage
from duebook.sources.feeds import Feed
from duebook.sources.folders import Folder
from duebook.sources.scratch import delete_materialized, materialize
from duebook.sources.tables import read_table

ALL_FILES_PATTERN = ".*"


class Stage:
    """A stage folder, including all files and subfolders regardless of name.

    The executors list the folder once, on first use, and the materialized listing is shared by all
    feeds in a run. When used as a context manager, the stage deletes the listing on exit. Only
    requested files are opened. Files hold one JSON value per line or, with ``whole_files``, one
    value per file.
    """

    def __init__(
        self, spark: SparkSession, path: str, *, whole_files: bool = False
    ) -> None:
        self._spark = spark
        self._root = Folder(spark, path).full_path()
        self._whole_files = whole_files
        self._listing: list[DataFrame] = []
        self._lock = Lock()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        delete_materialized(*self._listing)
        self._listing = []

    def files(self, pattern: str = ALL_FILES_PATTERN) -> DataFrame:
        """List the matching files without opening them."""
        with self._lock:
            if not self._listing:
                # Run in a fresh context so that the listing outlives the caller's scratch scope.
                self._listing = Context().run(
                    storage.list_tree, self._spark, self._root
                )
        return (
            reduce(DataFrame.unionByName, self._listing)
            .filter(
                col("size_bytes").isNotNull() & is_full_match(col("file_path"), pattern)
            )
            .withColumn("root", lit(self._root))
        )

    def lines(self, pattern: str = ALL_FILES_PATTERN) -> DataFrame:
        """Read the lines of the matching files."""
        return self.read(self.files(pattern))

    def lines_of(
        self, requested_files: DataFrame, pattern: str = ALL_FILES_PATTERN
    ) -> DataFrame:
        """Read the lines of the matching files listed in ``requested_files.source_file``.

        Raise ``FileNotFoundError`` if a requested file is no longer in the stage.
        """
        paths = requested_files.select(col("source_file").alias("file_path"))
        missing_path = when(col("size_bytes").isNull(), col("file_path"))
        observation = Observation()
        files = materialize(
            paths.join(self.files(pattern), "file_path", "left").observe(
                observation,
                count(missing_path).alias("missing"),
                F.min(missing_path).alias("example"),
                storage.estimate_read_cost().alias("effort"),
            )
        )
        if observation.get["missing"]:
            message = "{missing} listed files have left the stage, such as {example}"
            raise FileNotFoundError(message.format(**observation.get))
        return self.read(files, effort=observation.get["effort"])

    def read(
        self, files: DataFrame, *extra_cols: str, effort: int | None = None
    ) -> DataFrame:
        """Read the lines of ``files``, keeping ``extra_cols``. Large files are split across tasks."""
        ranges = storage.split_into_byte_ranges(files, effort, whole=self._whole_files)
        lines = storage.read_lines(ranges, whole=self._whole_files)
        return _select_nonblank_lines(
            lines.withColumn("line", _strip_carriage_return()), *extra_cols
        )


def read_stage_files(
    spark: SparkSession, source: str, stage_path: str | None = None
) -> DataFrame:
    """List the files under ``stage_path`` if given, or read the source's ``stage_files`` table."""
    if stage_path:
        return Stage(spark, stage_path).files()
    files = read_table(spark, source, "stage_files")
    return files.withColumn("size_bytes", octet_length("content").cast("bigint"))


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per ``line``, including blank ones, with a 1-based ``line_no``."""
    if "content" in files.columns:
        exploded = files.select(
            "*", posexplode(split("content", "\n")).alias("line_no", "line")
        )
        lines = ensure_parallelism(exploded.drop("content")).withColumn(
            "line_no", col("line_no") + 1
        )
    else:
        lines = storage.read_numbered_lines(files)
    return lines.withColumn("line", _strip_carriage_return())


def extract_feed_lines(files: DataFrame, feed: Feed) -> DataFrame:
    """Return the non-blank lines of the files that match the feed's pattern."""
    return _select_nonblank_lines(
        explode_numbered_lines(files.filter(feed.takes(col("file_path"))))
    )


def with_digests(files: DataFrame) -> DataFrame:
    """Add ``digest``, a content hash that two files share only if their contents are equal."""
    if "content" in files.columns:
        return files.withColumn("digest", sha2("content", 256))
    ordered_digests = sort_array(collect_list(struct("start", "digest")))["digest"]
    ranges = storage.add_range_stats(storage.split_into_byte_ranges(files))
    digest = sha2(concat_ws("", ordered_digests), 256)
    return ranges.groupBy(*files.columns).agg(digest.alias("digest"))


def _select_nonblank_lines(df: DataFrame, *extra_cols: str) -> DataFrame:
    return df.filter(~is_blank(col("line"))).select(
        col("file_path").alias("source_file"),
        col("last_modified").alias("source_modified"),
        "line",
        *extra_cols,
    )


def _strip_carriage_return() -> Column:
    line = col("line")
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
