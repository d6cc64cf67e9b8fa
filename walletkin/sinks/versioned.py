"""Versioned file-based tables with atomic commits.

Spark's overwrite deletes the old files before it writes the new ones, so a failed run loses both.
Here every write goes to a new subfolder and becomes visible once a small commit file references it::

    <root>/write_id=<id>/[<partition>=<value>/]part-*
    <root>/_commits/<number>.json
    <root>/_tokens/<token>.json

Commit numbers are consecutive, and each idempotency token's file stores its commit number, so both
can be looked up by path without listing the commit log.

Files are never deleted, so in-flight reads keep working. ``unused_folders`` lists the folders that
can be cleaned up. Each table supports a single writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from walletkin.filesystem import FileSystem
from walletkin.sources.csv_files import CSV_VALIDATION_OPTIONS, CSV_DIALECT
from walletkin.workspace import ADDRESS_CODEC


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format and the options shared by its reader and writer."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet", {"compression": ADDRESS_CODEC})
JSON = FileFormat("json", {"mode": "FAILFAST"})
TEXT = FileFormat("text")
CSV = FileFormat(
    "csv",
    {**CSV_DIALECT, **CSV_VALIDATION_OPTIONS, "multiLine": "true", "lineSep": "\n"},
)

_VERSION_DIGITS = 10


@dataclass(frozen=True)
class Commit:
    """A commit log entry: all active ``folders``, those newly ``added``, and the writer's ``notes`` and ``token``."""

    number: int
    schema: dict
    folders: list[str]
    added: list[str]
    notes: dict
    token: str | None = None


class VersionedTable:
    """A versioned table under ``root``, optionally partitioned by a date, numeric or simple string column.

    Every write accepts an optional idempotency ``token``. A write whose token is already committed
    is skipped, which makes loads and micro-batches safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: FileFormat = PARQUET,
        partition_by: str | None = None,
    ):
        self._files = FileSystem(spark, root)
        self._format = file_format
        self._partition_by = partition_by
        self._last_seen = 0
        self.spark = spark
        self.root = self._files.qualified(root)

    def commit(self, token: str | None = None) -> Commit | None:
        """Return the commit for ``token`` if given, otherwise the latest commit. Return None if not found."""
        if token is not None and not re.fullmatch(r"[\w.-]+", token):
            raise ValueError(
                f"a token may hold only letters, digits, '_', '.' and '-', not {token!r}"
            )
        latest = (
            self._read_commit(version) if (version := self._latest_number()) else None
        )
        if latest is None or token in (None, latest.token):
            return latest
        token_path = self._token_path(token)
        return (
            self._read_commit(int(self._files.read_text(token_path)))
            if self._files.exists(token_path)
            else None
        )

    def exists(self) -> bool:
        return self._latest_number() > 0

    def has(self, token: str | None) -> bool:
        """Return whether a write with ``token`` has been committed."""
        return token is not None and self.commit(token) is not None

    def notes(self) -> dict:
        """Return the custom metadata recorded by writers, with the latest value for each key."""
        return self._required().notes

    def paths(self) -> list[str]:
        """Return the current version's data folder paths, for external readers."""
        return [f"{self.root}/{folder}" for folder in self._required().folders]

    def unused_folders(self) -> list[str]:
        """List folders left by superseded or failed writes. They can be deleted while no writer is running."""
        referenced = {folder.split("/")[0] for folder in self._required().folders}
        write_folders = [
            name
            for name in self._files.subfolders(self.root)
            if name.startswith("write_id=")
        ]
        return [
            f"{self.root}/{name}" for name in write_folders if name not in referenced
        ]

    def partitions(self, added_by: str | None = None) -> list[str]:
        """List the partition values of the whole table, or of the write whose token is ``added_by``."""
        commit = self._required(added_by)
        return sorted(
            {
                get_partition_value(folder)
                for folder in (commit.added if added_by else commit.folders)
            }
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``partitions``. Later writes do not affect the result."""
        commit = self._required()
        selected = None if partitions is None else {str(value) for value in partitions}
        return self._scan(
            commit,
            [
                name
                for name in commit.folders
                if selected is None or get_partition_value(name) in selected
            ],
        )

    def read_added(self, token: str) -> DataFrame:
        """Read the rows added by the write with ``token``."""
        commit = self._required(token)
        return self._scan(commit, commit.added)

    def replace(self, rows: DataFrame, token: str | None = None, **notes) -> None:
        self._write(rows, token, notes, lambda existing, added: [])

    def append(self, rows: DataFrame, token: str | None = None, **notes) -> None:
        self._write(rows, token, notes, lambda existing, added: existing)

    def replace_partitions(
        self, rows: DataFrame, token: str | None = None, emptied: Collection = ()
    ) -> None:
        """Overwrite the partitions present in ``rows`` or listed in ``emptied``, leaving the others unchanged."""

        def get_retained_folders(existing: list[str], added: list[str]) -> list[str]:
            overwritten = {get_partition_value(folder) for folder in added} | {
                str(value) for value in emptied
            }
            return [
                folder
                for folder in existing
                if get_partition_value(folder) not in overwritten
            ]

        self._write(rows, token, {}, get_retained_folders)

    def compact(self) -> None:
        """Compact small appended files into fewer, larger ones. Committed tokens are preserved."""
        self.replace(rebalance_by(self.read(), self._partition_by))

    def _write(
        self,
        rows: DataFrame,
        token: str | None,
        notes: dict,
        get_retained_folders: Callable,
    ) -> None:
        if self.has(token):
            return
        previous = self.commit() or Commit(0, {}, [], [], {})
        added = self._write_files(rows, f"write_id=w{uuid.uuid4().hex}")
        folders = get_retained_folders(previous.folders, added) + added
        if folders != added and _get_column_types(
            StructType.fromJson(previous.schema)
        ) != _get_column_types(rows.schema):
            raise ValueError(
                f"the rows in {self.root} have other columns than {rows.dtypes}"
            )
        commit = Commit(
            previous.number + 1,
            rows.schema.jsonValue(),
            folders,
            added,
            previous.notes | notes,
            token,
        )
        # Defer each token file until just before its commit is superseded, so committing stays one atomic step.
        if previous.token is not None and not self._files.exists(
            self._token_path(previous.token)
        ):
            self._publish(self._token_path(previous.token), previous.number)
        try:
            self._publish(self._commit_path(commit.number), asdict(commit))
        except FileExistsError as exc:
            raise RuntimeError(
                f"another writer changed {self.root} during this write"
            ) from exc

    def _publish(self, path: str, content: dict | int) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_path = f"{self.root}/_commits/{uuid.uuid4().hex}.pending"
        self._files.write_text(temp_path, json.dumps(content))
        self._files.rename(temp_path, path)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search from the cached one. Takes a single probe if unchanged."""

        def is_uncommitted(version: int) -> bool:
            return not self._files.exists(self._commit_path(version))

        low, step = self._last_seen, 1
        while not is_uncommitted(low + step):
            low, step = low + step, 2 * step
        self._last_seen = low + bisect_left(
            range(low + 1, low + step), True, key=is_uncommitted
        )
        return self._last_seen

    def _read_commit(self, version: int) -> Commit:
        return Commit(**json.loads(self._files.read_text(self._commit_path(version))))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:0{_VERSION_DIGITS}}.json"

    def _token_path(self, token: str) -> str:
        return f"{self.root}/_tokens/{token}.json"

    def _write_files(self, rows: DataFrame, folder: str) -> list[str]:
        writer = rows.write.format(self._format.name).options(**self._format.options)
        if self._partition_by is None:
            writer.save(f"{self.root}/{folder}")
            return [folder]
        writer.partitionBy(self._partition_by).save(f"{self.root}/{folder}")
        subfolders = self._files.subfolders(f"{self.root}/{folder}")
        return [
            f"{folder}/{name}"
            for name in subfolders
            if name.startswith(f"{self._partition_by}=")
        ]

    def _scan(self, commit: Commit, folders: list[str]) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        reader = (
            self.spark.read.format(self._format.name)
            .options(**self._format.options)
            .schema(schema)
        )
        if self._partition_by is not None:
            reader = reader.option("basePath", self.root)
        return reader.load([f"{self.root}/{folder}" for folder in folders]).select(
            *schema.names
        )

    def _required(self, token: str | None = None) -> Commit:
        commit = self.commit(token)
        if commit is None:
            raise FileNotFoundError(
                f"nothing was published to {self.root}"
                + (f" as {token}" if token else "")
            )
        return commit


def rebalance_by(rows: DataFrame, column: str | None) -> DataFrame:
    """Rebalance rows, by ``column`` if given, to avoid small output files. AQE splits skewed partitions."""
    return rows.hint("rebalance", col(column)) if column else rows.hint("rebalance")


def get_partition_value(folder: str) -> str:
    """Extract the partition value from a partition folder's path."""
    return folder.rsplit("=", 1)[1]


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}
