"""Generate metadata (WAT) and plain-text (WET) records from WARC response records.

Responses are converted within their input partition, so no shuffle is needed. Record IDs are
derived deterministically from the source, so task retries and reruns write identical bytes.
"""

import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from walletkin.llm.warc.html_pages import Page, decode_text, parse_page
from walletkin.llm.warc.records import (
    MalformedRecord,
    Message,
    verify_digest,
    compute_digest,
    decode_http_body,
    format_record,
    parse_message,
    parse_record,
)

_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "warc_date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_intact": pa.bool_(),
        "block_digest": pa.string(),
        "problem": pa.string(),
        "record": pa.binary(),
    }
)
_RECORDS_PER_BATCH = 256


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build WAT and WET records from rows containing a ``filename`` and a complete WARC ``record``.

    Each response produces a JSON ``metadata`` record with all WARC and HTTP headers in order, its
    digests, and any page title, links and meta tags. HTML and other text responses also produce a
    ``conversion`` record with the full plain text, even if empty. Both reference the response's ID
    and copy its target URI, date and digests. Missing digests are computed, and ``source_intact``
    indicates whether the declared digests match. Other record types are skipped.

    A null or malformed record produces one ``unreadable`` row with the error in ``problem`` and a
    null record. If the body cannot be decoded, only the metadata row is emitted, with ``problem`` set.
    Responses without an ID are referenced by a content-derived ID. Duplicate input rows produce
    identical duplicate output, and empty input returns an empty DataFrame.
    """

    def convert_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                sources = zip(
                    *batch.slice(start, _RECORDS_PER_BATCH).to_pydict().values()
                )
                rows = [
                    {"filename": name, **row}
                    for name, record in sources
                    for row in derive_records(record or b"")
                ]
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    return records.select("filename", "record").mapInArrow(
        convert_batches, from_arrow_schema(_SCHEMA)
    )


def derive_records(data: bytes) -> list[dict]:
    """Return the ``build_derivatives`` output rows for a single WARC record."""
    try:
        source = parse_record(data)
    except MalformedRecord as error:
        return [{"record_type": "unreadable", "problem": str(error)}]
    if (source.get("WARC-Type") or "").lower() != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = parse_message(source.body) if is_http else Message("", [], source.body)
    source_meta = _source_metadata(source, response, data)
    try:
        page = _parse_response_page(
            response, (response if is_http else source).get("Content-Type") or ""
        )
    except MalformedRecord as error:
        page, source_meta["problem"] = None, str(error)

    wet_records = (
        [
            _build_record(
                "conversion", "text/plain; charset=utf-8", page.text, source_meta
            )
        ]
        if page
        else []
    )
    wat_json = json.dumps(
        _build_envelope(source, response, page, source_meta),
        ensure_ascii=False,
        separators=(",", ":"),
    )
    wet_record_id = wet_records[0]["record_id"] if wet_records else None
    return [
        _build_record(
            "metadata", "application/json", wat_json, source_meta, wet_record_id
        ),
        *wet_records,
    ]


def _source_metadata(source: Message, response: Message, data: bytes) -> dict:
    block_digest = source.get("WARC-Block-Digest")
    payload_digest = source.get("WARC-Payload-Digest")
    checks = {
        verify_digest(block_digest, source.body),
        verify_digest(payload_digest, response.body),
    } - {None}
    return {
        "refers_to": source.get("WARC-Record-ID") or _record_id(compute_digest(data)),
        "target_uri": source.get("WARC-Target-URI"),
        "warc_date": source.get("WARC-Date"),
        "source_block_digest": block_digest or compute_digest(source.body),
        "source_payload_digest": payload_digest or compute_digest(response.body),
        "source_intact": all(checks) if checks else None,
    }


def _parse_response_page(response: Message, content_type: str) -> Page | None:
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type and not media_type.startswith(("text/", "application/xhtml")):
        return None
    text = decode_text(decode_http_body(response), content_type)
    if "html" in media_type or (not media_type and text.lstrip().startswith("<")):
        return parse_page(text)
    return Page(None, text, [], []) if media_type else None


def _build_envelope(
    source: Message, response: Message, page: Page | None, source_meta: dict
) -> dict:
    http_meta = {
        "Response-Message": dict(
            zip(("Version", "Status", "Reason"), response.first_line.split(None, 2))
        ),
        "Headers": response.fields,
        "Entity-Length": len(response.body),
        "Entity-Digest": source_meta["source_payload_digest"],
        "HTML-Metadata": page
        and {"Head": {"Title": page.title, "Metas": page.metas}, "Links": page.links},
    }
    payload_meta = {
        "Actual-Content-Length": len(source.body),
        "Block-Digest": source_meta["source_block_digest"],
        "HTTP-Response-Metadata": http_meta,
    }
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": source.fields,
        "Payload-Metadata": payload_meta,
    }
    return {"Envelope": envelope}


def _build_record(
    record_type: str,
    content_type: str,
    content: str,
    source_meta: dict,
    concurrent_to: str | None = None,
) -> dict:
    block = content.encode(errors="replace")
    digest = compute_digest(block)
    record_id = _record_id(f"{record_type} {source_meta['refers_to']} {digest}")
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": source_meta["warc_date"],
        "WARC-Target-URI": source_meta["target_uri"],
        "WARC-Refers-To": source_meta["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest,
        "WARC-Source-Block-Digest": source_meta["source_block_digest"],
        "WARC-Source-Payload-Digest": source_meta["source_payload_digest"],
        "Content-Type": content_type,
    }
    record = format_record(headers.items(), block)
    return {
        **source_meta,
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": digest,
        "record": record,
    }


def _record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
