"""Sink that publishes results to a fixed path readable by external tools."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from walletkin.filesystem import FileSystem
from walletkin.sinks.versioned import PARQUET, FileFormat


class PublishedFolder:
    """A folder of plain data files containing only the latest successful write.

    Rows are written to a sibling staging folder that then replaces ``root``, so a failed write changes
    nothing. Previous output is never deleted: it is archived under ``<root>.replaced`` for manual
    cleanup. The swap is not atomic: ``root`` is briefly absent between two renames, and on an object
    store each rename copies the files. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: FileFormat = PARQUET,
        schema: str | None = None,
    ):
        self._spark = spark
        self._files = FileSystem(spark, root)
        self._format = file_format
        self._schema = schema
        self.root = self._files.qualified(root)
        self._archive = f"{self.root}.replaced"

    def replace(self, rows: DataFrame) -> None:
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex}"
        staging_path = f"{self.root}.staging-{write_id}"
        self._files.create_scratch(staging_path)
        try:
            rows.write.format(self._format.name).options(**self._format.options).save(
                f"{staging_path}/files"
            )
            self._swap_in(f"{staging_path}/files", f"{self._archive}/{write_id}")
        finally:
            self._files.discard_scratch()

    def _swap_in(self, staging_path: str, archive_path: str) -> None:
        if self._files.exists(self.root):
            self._files.rename(self.root, archive_path)
        try:
            self._files.rename(staging_path, self.root)
        finally:
            if self._files.exists(archive_path) and not self._files.exists(self.root):
                self._files.rename(archive_path, self.root)

    def read(self) -> DataFrame:
        """Read the current output. The DataFrame is valid until the next ``replace``."""
        return self._spark.read.load(
            self.root, self._format.name, self._schema, **self._format.options
        )

    def replaced_folders(self) -> list[str]:
        """Return the paths of archived outputs, oldest first."""
        names = (
            self._files.subfolders(self._archive)
            if self._files.exists(self._archive)
            else []
        )
        return [f"{self._archive}/{name}" for name in names]
