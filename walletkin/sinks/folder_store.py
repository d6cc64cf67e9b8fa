"""A file-backed document store for testing a job without a database server.

Implemented as a standard Spark data source. The ``store`` option is an existing folder mounted on
every node, and ``collection`` names a collection within it.
"""

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    DataSourceReader,
    InputPartition,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FolderStore(DataSource):
    """File-backed data source with overwrite-only writes. Register with ``spark.dataSource.register(FolderStore)``."""

    @classmethod
    def name(cls) -> str:
        return "folder_store"

    def schema(self) -> StructType:
        return StructType.fromJson(self._collection().contents()["schema"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return _FolderStoreReader(self._collection())

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if not overwrite:
            raise ValueError("a collection can only be overwritten")
        return _FolderStoreWriter(self._collection(), schema)

    def _collection(self) -> "_Collection":
        store_path = Path(self.options["store"])
        collection_name = self.options["collection"]
        if not store_path.is_dir():
            raise ConnectionError(f"the store {store_path} cannot be reached")
        if not collection_name.isidentifier():
            raise ValueError(
                f"{collection_name!r} is not a valid name for a collection"
            )
        return _Collection(store_path / collection_name)


@dataclass
class _Collection:
    """A folder of data files and versioned manifests. The latest manifest lists the current files."""

    folder: Path

    def lists(self) -> list[Path]:
        return sorted(self.folder.glob("contents-*.json"))

    def contents(self) -> dict:
        if not self.lists():
            raise FileNotFoundError(f"the store has no collection {self.folder.name}")
        return json.loads(self.lists()[-1].read_text())


@dataclass
class _FolderStoreReader(DataSourceReader):
    collection: _Collection

    def partitions(self) -> list[InputPartition]:
        return [
            InputPartition(filename) for filename in self.collection.contents()["files"]
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from pa.ipc.open_stream(str(self.collection.folder / partition.value))


@dataclass
class _FolderStoreCommitMessage(WriterCommitMessage):
    files: list[str]


@dataclass
class _FolderStoreWriter(DataSourceArrowWriter):
    collection: _Collection
    schema: StructType

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _FolderStoreCommitMessage:
        if (first_batch := next(iterator, None)) is None:
            return _FolderStoreCommitMessage([])
        self.collection.folder.mkdir(exist_ok=True)
        filename = f"{uuid.uuid4().hex}.arrow"
        with pa.ipc.new_stream(
            str(self.collection.folder / filename), first_batch.schema
        ) as stream_writer:
            stream_writer.write(first_batch)
            for batch in iterator:
                stream_writer.write(batch)
        return _FolderStoreCommitMessage([filename])

    def commit(self, messages: list[_FolderStoreCommitMessage]) -> None:
        manifest = {
            "schema": self.schema.jsonValue(),
            "files": [filename for message in messages for filename in message.files],
        }
        self.collection.folder.mkdir(exist_ok=True)
        pending_path = self.collection.folder / f"{uuid.uuid4().hex}.pending"
        pending_path.write_text(json.dumps(manifest))
        pending_path.rename(
            pending_path.with_name(f"contents-{len(self.collection.lists()):010}.json")
        )
