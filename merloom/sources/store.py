"""Parquet tables that grow across runs through atomic commits, so failures cannot corrupt them.

A transaction writes each table to a new folder ``<root>/<table>/<commit>`` and then creates the
empty marker ``<root>/_commits/<commit>``. Only committed folders are read, so the transaction is
atomic across all tables. Nothing is overwritten. A store supports one writer at a time, which
deletes only folders that it wrote itself and that a compaction has superseded.
"""

import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from merloom import scratch
from merloom.functions import names
from merloom.operators.joins import Lookup
from merloom.operators.lines import check_k
from merloom.sources import filesystem
from merloom.sources.outputs import create_empty_table

TableWriter = Callable[[str, DataFrame], DataFrame]
"""Writes a DataFrame to the named table within a transaction and reads it back."""


class Commit(NamedTuple):
    """A parsed commit marker name. A commit of kind ``full`` supersedes all earlier commits."""

    number: str
    kind: str
    label: str
    token: str

    @property
    def name(self) -> str:
        return ".".join(self)


class Store:
    """A job's tables under ``root``. Subclasses declare table names and schemas in ``TABLES``.

    The first commit records ``settings``; reopening the store with different ones is an error.
    """

    TABLES: ClassVar[dict[str, str]]
    PARQUET_OPTIONS: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, root: str, **settings: int):
        self.spark = spark
        self.root = root
        self._settings = [f"{name}={value}" for name, value in settings.items()]
        self._own_commits: set[Commit] = set()
        if not self._recorded_settings() <= set(self._settings):
            raise ValueError(
                f"{root} was built with {sorted(self._recorded_settings())}"
            )

    def live_commits(self) -> list[Commit]:
        """Return the live commits, oldest first. Folders of superseded commits may be deleted."""
        commits = []
        for name in filesystem.list_names_descending(
            self.spark, f"{self.root}/_commits"
        ):
            commits.append(Commit(*name.split(".")))
            if commits[-1].kind == "full":
                break
        return commits[::-1]

    def commits_with(self, table: str, keys: Lookup) -> list[Commit]:
        """Return the live commits that added rows matching ``keys``. Intended for small tables."""
        if not self.live_commits():
            return []
        df = self.rows(table).withColumn("commit", names.input_folder_name())
        commit_rows = keys.attach(df, "left_semi").select("commit").distinct().collect()
        return [Commit(*name.split(".")) for (name,) in commit_rows]

    def rows(self, table: str, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read a table's committed rows, optionally only those added by ``commits``."""
        commits = self.live_commits() if commits is None else commits
        folders = [self._folder(table, commit) for commit in commits]
        if not folders:
            return create_empty_table(self.spark, self.TABLES[table])
        return self.spark.read.schema(self.TABLES[table]).parquet(*folders)

    @contextmanager
    def change(
        self, label: str = "", *, replace: bool = False
    ) -> Iterator[TableWriter]:
        """Open a transaction that commits on success. It must write every table or none.

        Rows are appended by default; with ``replace`` they supersede the tables' contents.
        """
        if not re.fullmatch("[A-Za-z0-9-]*", label):
            raise ValueError(
                f"a label holds only letters, digits and hyphens, got {label!r}"
            )
        kind = "full" if replace else "add"
        commit_number = max(
            (int(previous.number) + 1 for previous in self.live_commits()), default=0
        )
        commit = Commit(f"{commit_number:010d}", kind, label, uuid.uuid4().hex)
        written_tables = set()

        def write(table: str, df: DataFrame) -> DataFrame:
            schema = StructType.fromDDL(self.TABLES[table])
            folder = self._folder(table, commit)
            df.to(schema).write.options(**self.PARQUET_OPTIONS).parquet(folder)
            written_tables.add(table)
            return self.spark.read.schema(schema).parquet(folder)

        with scratch.scope(self.spark):
            yield write
        if not written_tables:
            return
        if missing_tables := self.TABLES.keys() - written_tables:
            raise RuntimeError(f"the change did not write {sorted(missing_tables)}")
        for setting in set(self._settings) - self._recorded_settings():
            filesystem.create_marker(self.spark, f"{self.root}/_settings/{setting}")
        filesystem.create_marker(self.spark, f"{self.root}/_commits/{commit.name}")
        self._own_commits.add(commit)

    def compact(self) -> None:
        """Rewrite the tables as a single commit, dropping superseded rows.

        Superseded folders are deleted one compaction later, giving readers time to finish.
        """
        for commit in self._own_commits - set(self.live_commits()):
            for table in self.TABLES:
                file_system, commit_path = filesystem.resolve_path(
                    self.spark, self._folder(table, commit)
                )
                file_system.delete(commit_path, True)
            self._own_commits.remove(commit)
        with self.change(replace=True) as write:
            compacted = self._condensed()
            for table in self.TABLES:
                write(
                    table, compacted[table] if table in compacted else self.rows(table)
                )

    def _condensed(self) -> dict[str, DataFrame]:
        """Return compacted DataFrames by table name. Omitted tables are rewritten unchanged."""
        return {}

    def _folder(self, table: str, commit: Commit) -> str:
        return f"{self.root}/{table}/{commit.name}"

    def _recorded_settings(self) -> set[str]:
        return set(
            filesystem.list_names_descending(self.spark, f"{self.root}/_settings")
        )


class KmerStore(Store):
    """A store whose tables contain k-mers of a fixed length ``k``."""

    def __init__(self, spark: SparkSession, root: str, k: int, **settings: int):
        check_k(k)
        super().__init__(spark, root, k=k, **settings)
        self.k = k


class IncrementalStore(Store, ABC):
    """A store that ingests batches from a scheduled job or a stream."""

    def update(self, batch_df: DataFrame, label: str = "") -> None:
        """Apply a batch in one transaction, skipping it if ``label`` is already committed."""
        if label and filesystem.has_glob_match(
            self.spark, f"{self.root}/_commits", f"*.*.{label}.*"
        ):
            return
        with self.change(label) as write:
            self._apply(batch_df, write)

    @abstractmethod
    def _apply(self, batch_df: DataFrame, write: TableWriter) -> None:
        """Write the rows that ``batch_df`` adds to each table."""


def sum_deltas(deltas_df: DataFrame, value_col: str) -> DataFrame:
    """Sum the signed ``value_col``, grouping by all other columns, and drop zero totals."""
    totals_df = deltas_df.groupBy(*deltas_df.drop(value_col).columns).agg(
        F.sum(value_col).alias(value_col)
    )
    return totals_df.filter(col(value_col) != 0)
