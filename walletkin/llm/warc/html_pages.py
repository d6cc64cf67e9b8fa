"""Extract visible text and metadata from HTML in a single pass, tolerating malformed input."""

import codecs
import re
from contextlib import suppress
from html import unescape
from typing import NamedTuple

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    rf"|(script|style|title|template)(?![^\s/>])({_ATTRIBUTES})>?(.*?)(?:</\1\s*+>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_OVERLONG_CHAR_REF = re.compile(r"&#[0-9]{20,};?")
# Browsers scan this many leading bytes for a charset declaration.
_CHARSET_SNIFF_BYTES = 1024

# Tags that start a new line in the extracted text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)
# Tags that link to another resource, mapped to their URL attribute.
_LINK_ATTRIBUTE_BY_TAG = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}


class Page(NamedTuple):
    title: str | None
    text: str
    links: list[dict[str, str]]
    metas: list[dict[str, str]]


def decode_text(body: bytes, content_type: str) -> str:
    """Decode ``body`` using, in order of precedence, the BOM, the HTTP charset, the in-page charset or UTF-8."""
    if body.startswith((codecs.BOM_UTF16_LE, codecs.BOM_UTF16_BE)):
        return body.decode("utf-16", "replace")
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:_CHARSET_SNIFF_BYTES].decode("latin-1")
    )
    if charset_match and not body.startswith(codecs.BOM_UTF8):
        with suppress(LookupError, UnicodeError):
            return body.decode(charset_match[1], "replace")
    return body.decode("utf-8-sig", "replace")


def parse_page(html: str) -> Page:
    """Parse HTML into a ``Page`` whose text is the title followed by one line per block, with whitespace collapsed."""
    title, links, metas = None, [], []
    lines: list[list[str]] = [[]]
    position = 0
    for markup in _MARKUP.finditer(html):
        lines[-1].append(html[position : markup.start()])
        position = markup.end()
        raw_text_tag, raw_text_attributes, content, tag, attributes = markup.groups("")
        tag = (tag or raw_text_tag).lower()
        if tag.lstrip("/") in _BLOCK_TAGS:
            lines.append([])
        elif tag in _LINK_ATTRIBUTE_BY_TAG:
            link_attributes = _parse_attributes(attributes or raw_text_attributes)
            if url := link_attributes.get(_LINK_ATTRIBUTE_BY_TAG[tag]):
                relation = (
                    {"rel": link_attributes["rel"]} if "rel" in link_attributes else {}
                )
                links.append(
                    {
                        "path": f"{tag.upper()}@/{_LINK_ATTRIBUTE_BY_TAG[tag]}",
                        "url": url,
                        **relation,
                    }
                )
        elif tag == "meta":
            metas.append(_parse_attributes(attributes))
        elif tag == "title" and title is None:
            title = _normalise_text(content)
    lines[-1].append(html[position:])
    visible_lines = [
        title,
        *(_normalise_text(line) for line in map("".join, lines) if line),
    ]
    return Page(title, "\n".join(filter(None, visible_lines)), links, metas)


def _parse_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value_groups in _ATTRIBUTE.findall(text):
        attributes.setdefault(name.lower(), _unescape_html("".join(value_groups)))
    return attributes


def _unescape_html(text: str) -> str:
    return (
        unescape(_OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def _normalise_text(text: str) -> str:
    return " ".join(_unescape_html(text).split())
