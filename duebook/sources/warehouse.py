"""Parquet tables with atomic commits on any file system.

Spark writes to a hidden staging folder, which is moved to a numbered subfolder of the table and
then committed by creating an empty *marker* file. Readers rely on the markers, so an interrupted
write has no effect, and a restarted job can tell from the commit numbers what has already
completed. Like a streaming checkpoint, a table supports only one writer at a time.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from duebook.schemas import Columns, to_ddl
from duebook.sources import views
from duebook.sources.folders import Folder, OwnFolder
from duebook.sources.scratch import shared_folder
from duebook.sources.tables import create_df_from_rows

LOAD_ID = "load_id"
VERSION = "version"

# Rewritten rows keep their original load ID in this column; others derive it from their partition.
_FIRST_LOAD_ID = "first_load_id"
_LOAD_ID_SQL = f"coalesce({_FIRST_LOAD_ID}, bigint(substring_index({LOAD_ID}, '.', 1)))"


@contextmanager
def draft_in(parent: Folder) -> Iterator[Folder]:
    """Yield a staging folder hidden from readers of ``parent``, and delete any leftovers on exit."""
    staging_dir = OwnFolder(parent, "_draft")
    try:
        yield staging_dir
    except Exception:
        staging_dir.remove()
        raise
    staging_dir.remove()


@contextmanager
def split_draft(parent: Folder, rows: DataFrame, *by: str) -> Iterator[Folder]:
    """Stage rows for several tables in one partitioned write, so each can commit its partition."""
    with draft_in(parent) as staging_dir:
        rows.write.partitionBy(*by).parquet(staging_dir.path)
        yield staging_dir


class Commit(NamedTuple):
    """A completed write covering the loads or versions from ``first`` through ``number``."""

    number: int
    attempt: int
    first: int

    @property
    def label(self) -> str:
        """The partition value. Retries get a suffix to avoid files left by earlier attempts."""
        return f"{self.number}.{self.attempt}" if self.attempt else str(self.number)


class _Table:
    key: str

    def __init__(self, warehouse: "Warehouse", name: str) -> None:
        self.warehouse = warehouse
        self.folder = warehouse.folder / name
        self._markers = self.folder / f"_committed_{self.key}s"

    def _commits(self) -> list[Commit]:
        markers = (
            name for name in self._markers.child_names() if not name.startswith(".")
        )
        return sorted(Commit(*map(int, name.split("-"))) for name in markers)

    def _numbers(self) -> list[int]:
        return sorted({commit.number for commit in self._commits()})

    def _folder_of(self, commit: Commit) -> Folder:
        return self.folder / f"{self.key}={commit.label}"

    def _commit(
        self, staging_dir: Folder, number: int, replacing_from: int | None = None
    ) -> Folder:
        first = number if replacing_from is None else replacing_from
        prior_commits = {
            commit for commit in self._commits() if commit.number == number
        }
        last_attempt = max((commit.attempt for commit in prior_commits), default=-1)
        candidates = (
            Commit(number, attempt, first) for attempt in count(last_attempt + 1)
        )
        commit = next(
            candidate
            for candidate in candidates
            if not self._folder_of(candidate).exists()
        )
        target = OwnFolder.at(self._folder_of(commit))
        staging_dir.create()
        self.warehouse.move(staging_dir, target)
        current_commits = {other for other in self._commits() if other.number == number}
        if (
            current_commits
            if replacing_from is None
            else current_commits - prior_commits
        ):
            target.remove()
            raise FileExistsError(
                f"Another writer has committed {number} to {self.folder.path}"
            )
        (self._markers / "-".join(map(str, commit))).touch()
        self.warehouse.written[target.path] = target
        return target


class AppendTable(_Table):
    """A table that is appended to in numbered loads and tracks the load ID of each row."""

    key = LOAD_ID

    def __init__(self, warehouse: "Warehouse", name: str, columns: Columns) -> None:
        super().__init__(warehouse, name)
        self.columns = columns

    def loads(self) -> list[int]:
        """Return the committed load IDs in ascending order."""
        return self._numbers()

    def last_load(self) -> int:
        """Return the latest load ID, or 0 if there is none."""
        return max(self.loads(), default=0)

    def read(self) -> DataFrame:
        """Read all rows. Returns an empty DataFrame if the table has never been written."""
        return self.read_with_load_id().drop(LOAD_ID)

    def read_loads(self, after: int, through: int) -> DataFrame:
        """Read the loads in the range ``(after, through]``, pruning all other partitions."""
        df = self._read(self._holding(after + 1, through))
        return df.filter(col(LOAD_ID).between(after + 1, through)).drop(LOAD_ID)

    def read_with_load_id(self) -> DataFrame:
        """Read all rows, including the ``load_id`` column."""
        return self._read(self._live())

    def folders(self) -> dict[Commit, Folder]:
        """Map each active commit to its data folder, oldest first."""
        return {commit: self._folder_of(commit) for commit in self._live()}

    def superseded(self) -> list[Folder]:
        """List the folders of rewritten loads, and of failed writes up to the latest load ID."""
        active_labels = {commit.label for commit in self._live()}
        last_load_id = self.last_load()
        partitions = (name.partition("=") for name in sorted(self.folder.child_names()))
        unused_labels = (
            label
            for key, _, label in partitions
            if key == LOAD_ID and label not in active_labels
        )
        return [
            self.folder / f"{LOAD_ID}={label}"
            for label in unused_labels
            if int(label.split(".")[0]) <= last_load_id
        ]

    def append(self, rows: DataFrame, load_id: int | None = None) -> int:
        """Append rows as a single load and return the number of rows written.

        Pass ``load_id`` to make the call idempotent: that load is written only once, and is
        committed even if empty. Without it, empty input creates no commit.
        """
        if load_id is not None and load_id in self.loads():
            return 0
        observation = Observation()
        observed_df = rows.select(*self.columns).observe(
            observation, F.count("*").alias("rows")
        )
        with draft_in(self.folder) as staging_dir:
            observed_df.write.parquet(staging_dir.path)
            row_count = observation.get["rows"]
            if load_id is not None:
                self._commit(staging_dir, load_id)
            elif row_count:
                self._commit(staging_dir, self.last_load() + 1)
        return row_count

    def adopt(self, staging_dir: Folder, load_id: int) -> None:
        """Commit staged Parquet files as a load, replacing any existing load with that ID."""
        self._commit(staging_dir, load_id, replacing_from=load_id)

    def rewrite(
        self,
        first_load_id: int,
        last_load_id: int,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Atomically replace the partitions covering a range of loads with their transformed rows."""
        if commits := self._holding(first_load_id, last_load_id):
            df = transform(self._read(commits)).withColumnRenamed(
                LOAD_ID, _FIRST_LOAD_ID
            )
            with draft_in(self.folder) as staging_dir:
                df.select(*self.columns, _FIRST_LOAD_ID).write.parquet(staging_dir.path)
                self._commit(
                    staging_dir, commits[-1].number, replacing_from=commits[0].first
                )

    def expose_as(self, view: str, mode: views.ViewMode = views.ViewMode.ROWS) -> None:
        """Create a catalog view that this and any later writer refreshes on every commit."""
        (self.folder / "_views" / f"{mode.value}-{view}").touch()
        self._update_views()

    def _commit(
        self, staging_dir: Folder, number: int, replacing_from: int | None = None
    ) -> Folder:
        target = super()._commit(staging_dir, number, replacing_from)
        self._update_views()
        return target

    def _live(self) -> list[Commit]:
        """Return the active commits, excluding those superseded by a later commit."""
        active_commits = []
        for commit in reversed(self._commits()):
            if not active_commits or commit.number < active_commits[-1].first:
                active_commits.append(commit)
        return active_commits[::-1]

    def _holding(self, first_load_id: int, last_load_id: int) -> list[Commit]:
        return [
            commit
            for commit in self._live()
            if commit.first <= last_load_id and first_load_id <= commit.number
        ]

    def _stored_columns(self) -> Columns:
        return {**self.columns, _FIRST_LOAD_ID: "bigint", LOAD_ID: "string"}

    def _read(self, commits: list[Commit]) -> DataFrame:
        spark, path = self.folder.spark, self.folder.path
        if not commits:
            return create_df_from_rows(spark, {**self.columns, LOAD_ID: "bigint"})
        reader = spark.read.schema(to_ddl(self._stored_columns())).option(
            "basePath", path
        )
        df = reader.parquet(*(f"{path}/{LOAD_ID}={commit.label}" for commit in commits))
        return df.select(*self.columns, expr(_LOAD_ID_SQL).alias(LOAD_ID))

    def _update_views(self) -> None:
        for name in (self.folder / "_views").child_names():
            mode, _, view = name.partition("-")
            if mode == views.ViewMode.PROGRESS:
                query = f"SELECT {self.last_load()}L AS last_load"
            else:
                labels = [commit.label for commit in self._live()]
                from_clause = views.register_partitioned_table(
                    view, self.folder, self._stored_columns(), LOAD_ID, labels
                )
                load_id_exprs = [f"{_LOAD_ID_SQL} AS {LOAD_ID}"] * (
                    mode == views.ViewMode.LOADS
                )
                query = f"SELECT {', '.join([*map(views.quoted, self.columns), *load_id_exprs])} {from_clause}"
            views.create_or_replace_view(self.folder.spark, view, query)


class VersionedFolder(_Table):
    """A folder of numbered versions. Old versions are retained to protect concurrent readers."""

    key = VERSION

    def version(self) -> int:
        """Return the current version number, or 0 if there is none."""
        return max(self._numbers(), default=0)

    def current(self) -> Folder:
        """Return the folder of the current version."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"Nothing has been written to {self.folder.path}")
        return self._folder_of(commits[-1])

    def superseded(self, keep: int) -> list[Folder]:
        """List expired version folders, retaining the current version and ``keep`` previous ones."""
        expired_commits = self._commits()[: -1 - max(keep, 0)]
        existing_names = set(self.folder.child_names()) if expired_commits else ()
        return [
            self._folder_of(commit)
            for commit in expired_commits
            if f"{VERSION}={commit.label}" in existing_names
        ]

    def add(
        self, write_fn: Callable[[str], object], version: int | None = None
    ) -> Folder:
        """Call ``write_fn`` with a staging path and, on success, commit it as the next version.

        Pass ``version`` to make the call idempotent: that version is written only once.
        """
        commits_by_version = {commit.number: commit for commit in self._commits()}
        if version in commits_by_version:
            return self._folder_of(commits_by_version[version])
        with draft_in(self.folder) as staging_dir:
            write_fn(staging_dir.path)
            return self._commit(
                staging_dir, version or max(commits_by_version, default=0) + 1
            )


class SnapshotTable(VersionedFolder):
    """A table that is fully replaced on each write."""

    def __init__(
        self, warehouse: "Warehouse", name: str, columns: Columns | None = None
    ) -> None:
        super().__init__(warehouse, name)
        self.columns = columns

    def read(self) -> DataFrame:
        """Read the current version. An unwritten table with a declared schema reads as empty."""
        spark = self.folder.spark
        if not self.columns:
            return spark.read.parquet(self.current().path)
        if not self.version():
            return create_df_from_rows(spark, self.columns)
        return spark.read.schema(to_ddl(self.columns)).parquet(self.current().path)

    def replace(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Write a new version and read it back. ``rows`` may derive from the current version."""
        if self.columns:
            rows = rows.select(*self.columns)
        version_dir = self.add(rows.write.parquet, version)
        return self.folder.spark.read.schema(rows.schema).parquet(version_dir.path)

    def adopt(self, staging_dir: Folder) -> None:
        """Commit staged Parquet files as the next version."""
        self._commit(staging_dir, self.version() + 1)

    def expose_as(self, view: str) -> None:
        """Point a catalog view at the current version, for SQL users and dashboards."""
        path = views.quoted(self.current().full_path())
        views.create_or_replace_view(
            self.folder.spark, view, f"SELECT * FROM parquet.{path}"
        )


class Warehouse:
    """A job's output folder, with one subfolder per table.

    Defaults to a new, empty folder under the cluster's shared folder if no path is given.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            Folder(spark, path) if path else OwnFolder(shared_folder(spark), "duebook")
        )
        self.written: dict[str, OwnFolder] = {}

    def log(self, name: str, columns: Columns) -> AppendTable:
        """Open an append table."""
        return AppendTable(self, name, columns)

    def snapshot(self, name: str, columns: Columns | None = None) -> SnapshotTable:
        """Open a snapshot table."""
        return SnapshotTable(self, name, columns)

    def publish(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace the named snapshot table and return the written rows."""
        return self.snapshot(name).replace(rows)

    def move(self, staging_dir: Folder, target: Folder) -> None:
        """Move a staging folder to its final location. Object stores do this file by file."""
        staging_dir.rename_to(target)

    def superseded(self, keep: int) -> list[Folder]:
        """List the folders that no job will read again, retaining ``keep`` previous versions."""
        return [
            folder
            for name in sorted(self.folder.child_names())
            for folder in (
                *VersionedFolder(self, name).superseded(keep),
                *self.log(name, {}).superseded(),
            )
        ]

    def free(self, superseded: list[Folder]) -> list[Folder]:
        """Delete the superseded folders written by the current run, and return the rest."""
        remaining = [folder for folder in superseded if folder.path not in self.written]
        for folder in superseded:
            if folder.path in self.written:
                self.written.pop(folder.path).remove()
        return remaining
