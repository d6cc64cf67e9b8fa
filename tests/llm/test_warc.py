"""Tests for WARC processing. All records and pages, including the malformed ones, are synthetic."""

import gzip
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from walletkin.llm.warc.derivatives import build_derivatives, derive_records
from walletkin.llm.warc.files import read_records, write_records
from walletkin.llm.warc.html_pages import parse_page
from walletkin.llm.warc.records import (
    verify_digest,
    compute_digest,
    format_record,
    parse_record,
)

PAGE_HTML = (
    '<!DOCTYPE html><title>Caf&eacute;</title><meta name="a" content=\'b>c\'><script src=x.js>"</p>"</script>'
    '<!-- <p>no</p> --><P>one  <b>tw</b>o<br>1 < 2 &amp; <A HREF="/x?a=1&amp;b=2">three</a>'
)
RECORDS_SCHEMA = "filename string, record binary"
EXPECTED_TEXT = "Café\none two\n1 < 2 & three"


def response(body, headers="Content-Type: text/html", number=1, **overrides):
    block = f"HTTP/1.1 200 All fine\r\n{headers}\r\n\r\n".encode() + body
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": "https://example.org/é",
        "WARC-Block-Digest": compute_digest(block),
        "WARC-Payload-Digest": compute_digest(body),
    }
    return format_record((fields | overrides).items(), block)


def test_derivatives_preserve_source_identity_headers_and_digests():
    source = response(
        PAGE_HTML.encode(),
        "Content-Type: text/html\r\nX-Twice: 1\r\nX-Twice: 2\r\n folded",
    )
    original = parse_record(source)
    metadata, conversion = (
        parse_record(row["record"]) for row in derive_records(source)
    )
    for record_type, record in {"metadata": metadata, "conversion": conversion}.items():
        assert record.get("WARC-Type") == record_type
        assert record.get("WARC-Refers-To") == "<urn:test:1>"
        assert verify_digest(record.get("WARC-Block-Digest"), record.body)
        for name in ("Date", "Target-URI"):
            assert record.get(f"WARC-{name}") == original.get(f"WARC-{name}")
        for name in ("Block-Digest", "Payload-Digest"):
            assert record.get(f"WARC-Source-{name}") == original.get(f"WARC-{name}")
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == EXPECTED_TEXT

    envelope = json.loads(metadata.body)["Envelope"]
    http = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert envelope["WARC-Header-Metadata"] == [
        list(field) for field in original.fields
    ]
    assert http["Response-Message"] == {
        "Version": "HTTP/1.1",
        "Status": "200",
        "Reason": "All fine",
    }
    assert http["Headers"] == [
        ["Content-Type", "text/html"],
        ["X-Twice", "1"],
        ["X-Twice", "2 folded"],
    ]
    assert http["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "a", "content": "b>c"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "x.js"},
            {"path": "A@/href", "url": "/x?a=1&b=2"},
        ],
    }


def test_verifies_existing_digests_and_computes_missing_ones():
    assert compute_digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert derive_records(response(b"x"))[0]["source_intact"] is True
    bad_digest_row = derive_records(
        response(b"x", **{"WARC-Payload-Digest": "sha256:00"})
    )[0]
    assert (
        bad_digest_row["source_intact"],
        bad_digest_row["source_payload_digest"],
    ) == (False, "sha256:00")
    no_digest_row = derive_records(
        response(
            b"x",
            **dict.fromkeys(
                ["WARC-Payload-Digest", "WARC-Block-Digest", "WARC-Record-ID"]
            ),
        )
    )[0]
    assert (no_digest_row["source_intact"], no_digest_row["source_payload_digest"]) == (
        None,
        compute_digest(b"x"),
    )
    assert no_digest_row["refers_to"].startswith("<urn:uuid:")


@pytest.mark.parametrize(
    "headers, body, text",
    [
        ("Content-Type: text/html; charset=latin-1", b"caf\xe9", "café"),
        ("Content-Type: text/html", b"<meta charset=cp1252>\x80", "€"),
        ("Content-Type: text/html; charset=nonsense", "é".encode(), "é"),
        ("Content-Type: text/plain", b"<b> kept ", "<b> kept "),
        (
            "Content-Type: text/html\r\nContent-Encoding: gzip",
            gzip.compress(b"<p>packed", mtime=0),
            "packed",
        ),
        (
            "Content-Type: text/html\r\nTransfer-Encoding: chunked",
            b"2\r\nab\r\n1;x\r\nc\r\n0\r\n\r\n",
            "abc",
        ),
        ("Content-Type: text/html", b"", ""),
        ("Server: none", b" <p>sniffed", "sniffed"),
        ("Content-Type: image/png", b"\x89PNG", None),
        (
            "Content-Type: text/html\r\nContent-Encoding: gzip",
            b"\x1f\x8bbroken bytes",
            None,
        ),
    ],
)
def test_decodes_response_bodies(headers, body, text):
    texts = [
        parse_record(row["record"]).body.decode()
        for row in derive_records(response(body, headers))[1:]
    ]
    assert texts == ([] if text is None else [text])


@settings(max_examples=100)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "a",
                "=",
                '"',
                "'",
                "<script",
                "<!--",
                "&#",
                "9" * 5000,
                " ",
                "</",
                "<p",
            ]
        )
    )
)
def test_parses_arbitrary_markup(parts):
    assert isinstance(parse_page("".join(parts)).text, str)


def test_handles_edge_case_records(clashing):
    large_record = response(b"<p>word" * 100_000, number=2)
    records = [
        None,
        b"",
        b"junk",
        response(b"cut")[:-6],
        response(b"x", **{"WARC-Type": "request"}),
        large_record,
        large_record,
    ]
    rows = build_derivatives(
        clashing([(None, record) for record in records], RECORDS_SCHEMA)
    ).collect()
    assert (
        sorted(row.record_type for row in rows)
        == ["conversion"] * 2 + ["metadata"] * 2 + ["unreadable"] * 4
    )
    assert all((row.problem is None) == (row.record is not None) for row in rows)
    (conversion,) = {row.record for row in rows if row.record_type == "conversion"}
    assert parse_record(conversion).body.split() == [b"word"] * 100_000
    assert build_derivatives(clashing([], RECORDS_SCHEMA)).collect() == []


def test_archives_round_trip_record_by_record(spark, tmp_path):
    nested_record = response(response(b"inner") * 2, "Content-Type: text/plain", 2)
    bad_length_record = response(b"x", number=4).replace(
        b"Content-Length: ", b"Content-Length: 9999"
    )
    records = [
        response(PAGE_HTML.encode()),
        nested_record,
        bad_length_record,
        response(b"\xff\x00\xfe", "Content-Type: image/png", 3),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc").write_bytes(b"".join(records))
    (tmp_path / "crawl/b.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))

    derived_df = build_derivatives(read_records(spark, str(tmp_path / "crawl")))
    write_records(derived_df, str(tmp_path / "out"))
    actual = [
        parse_record(row.record)
        for row in read_records(spark, str(tmp_path / "out")).collect()
    ]
    expected = [
        parse_record(row["record"])
        for record in records
        for row in derive_records(record)
        if "record" in row
    ]
    assert len(expected) == 5 and sorted(actual) == sorted(expected * 2)
