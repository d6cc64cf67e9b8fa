"""Read and write plain or gzipped WARC files on any supported filesystem using Spark's text data source."""

from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from walletkin.llm.warc.records import RECORD_END, get_content_length, parse_message

_RECORD_PREFIX = b"WARC/"
_RECORDS_PER_BATCH = 256


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files at ``path`` into one (``filename``, ``record``) row per record.

    Files are split on the record delimiter to avoid loading them fully into memory. If a content block
    contains the delimiter, its fragments are reassembled using Content-Length. Such a record remains
    truncated only if an uncompressed file is split across two tasks at that delimiter.
    """

    def reassemble_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns)
        )
        for (filename, _), fragments in groupby(rows, itemgetter(0, 1)):
            for records in batched(
                _reassemble_records(map(itemgetter(2), fragments)), _RECORDS_PER_BATCH
            ):
                yield pa.record_batch(
                    {"filename": [filename] * len(records), "record": records}
                )

    fragments = spark.read.text(
        path, lineSep=(RECORD_END + _RECORD_PREFIX).decode(), recursiveFileLookup=True
    )
    fragments = fragments.select(
        "_metadata.file_path", "_metadata.file_block_start", col("value").cast("binary")
    )
    return fragments.mapInArrow(reassemble_batches, "filename string, record binary")


def _reassemble_records(fragments: Iterator[bytes]) -> Iterator[bytes]:
    for fragment in fragments:
        buffer = [fragment.removeprefix(_RECORD_PREFIX)]
        # If the block starts with "WARC/", the split also consumed the blank line that ends the header.
        partial_record = parse_message(buffer[0] + RECORD_END)
        remaining_bytes = (
            (get_content_length(partial_record) or 0)
            + len(RECORD_END)
            - len(partial_record.body)
        )
        while (
            remaining_bytes > 0 and (next_fragment := next(fragments, None)) is not None
        ):
            buffer.append(next_fragment)
            remaining_bytes -= len(RECORD_END + _RECORD_PREFIX) + len(next_fragment)
        # Merge only if Content-Length ends on a fragment boundary, so an invalid length does not consume later records.
        if remaining_bytes in (0, -len(RECORD_END)):
            buffer = [(RECORD_END + _RECORD_PREFIX).join(buffer)]
        yield from (_RECORD_PREFIX + record for record in buffer)


def write_records(derivatives: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write each non-null ``record`` to WARC files in a new directory, partitioned by ``record_type``."""
    unterminated_record = expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    lines = derivatives.filter("record IS NOT NULL").select(
        "record_type", unterminated_record.alias("value")
    )
    lines.write.partitionBy("record_type").text(
        path, compression=compression, lineSep=RECORD_END.decode()
    )
