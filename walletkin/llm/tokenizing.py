"""Tokenize documents into chunks of token ids, stored as little-endian unsigned 32-bit integers."""

import codecs
import json
import re
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer
from tokenizers.models import BPE

ID_BYTES = 4
MAX_CACHED_WORDS = 1_000_000
_PIECES_PER_BATCH = 1024

# Config of a tokenizer that lowercases text, drops whitespace and pre-tokenizes with this pattern.
_PRETOKENIZER_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_TOKENIZER_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _PRETOKENIZER_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Matches accented Latin-1 letters and printable ASCII except "<", which starts special tokens.
_PLAIN_WORD_RE = re.compile("[!-;=-~À-ÖØ-öø-ÿ]+")
_PLAIN_PRETOKENIZER_RE = re.compile(
    _PRETOKENIZER_PATTERN.replace(r"\p{L}", "a-zß-öø-ÿ").replace(r"\p{N}", "0-9")
)
# Byte-level alphabet: visible bytes map to themselves, the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each ``text`` in full, append ``end_id`` and split the ids into chunks of at most ``max_length``.

    Each chunk has its ``doc_id``, token offset ``start``, ``length``, document token count ``doc_tokens``
    and ``ids``. ``tokenizer_file`` is a ``tokenizers`` JSON file whose contents are sent to the executors.
    Every row is treated as a document, even if its id is null or duplicated. Null text is treated as
    empty and produces only ``end_id``. Empty input produces no chunks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    use_word_cache = encodes_word_by_word(tokenizer_json)
    metadata_names = ["doc_id", "start", "length", "doc_tokens"]

    def to_record_batch(chunks: list[tuple]) -> pa.RecordBatch:
        *metadata, ids = zip(*chunks)
        return pa.record_batch(
            [*(pa.array(column, pa.int64()) for column in metadata), pa.array(ids)],
            [*metadata_names, "ids"],
        )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode, chunks = None, []
        for batch in batches:
            encode = encode or make_text_encoder(tokenizer_json, use_word_cache)
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or b"") + ids_to_bytes([end_id])
                n_tokens = len(ids) // ID_BYTES
                for start in range(0, n_tokens, max_length):
                    chunk = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                    chunks.append(
                        (doc_id, start, len(chunk) // ID_BYTES, n_tokens, chunk)
                    )
                if len(chunks) >= _PIECES_PER_BATCH:
                    yield to_record_batch(chunks)
                    chunks = []
        if chunks:
            yield to_record_batch(chunks)

    texts = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    return texts.mapInArrow(
        tokenize_partition,
        ", ".join([*(f"{name} long" for name in metadata_names), "ids binary"]),
    )


def encodes_word_by_word(tokenizer_json: str) -> bool:
    """Return whether encoding each word separately is known to produce the same ids as encoding the full text."""
    config = json.loads(tokenizer_json)
    return (
        all(
            config[step] == expected
            for step, expected in _WORDWISE_TOKENIZER_CONFIG.items()
        )
        and all(
            re.fullmatch(r"<\S*", token["content"]) for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


def make_text_encoder(
    tokenizer_json: str, use_word_cache: bool
) -> Callable[[bytes], bytes]:
    """Build a function that encodes UTF-8 text as packed token ids. ``use_word_cache`` enables per-word caching."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # Disable the built-in cache: it outlives the model, leaking a few megabytes of worker memory per task.
        tokenizer.model._resize_cache(0)
    if not use_word_cache:
        return lambda text: _encode_text(tokenizer, text)
    encode_word = _WordTokenCache(tokenizer).__getitem__
    return lambda text: b"".join(map(encode_word, text.split()))


def _encode_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    return ids_to_bytes(
        tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    )


class _WordTokenCache(dict):
    """Cache of token ids by word. As a fast path, pre-tokens of plain words go directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenize_piece = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if word.isalpha() and word.islower():
            ids = self._of_piece(word.decode())
        elif not _PLAIN_WORD_RE.fullmatch(text := word.decode(errors="replace")):
            ids = _encode_text(self._tokenizer, word)
        elif (pretokens := _PLAIN_PRETOKENIZER_RE.findall(text.lower()))[0] == text:
            ids = self._of_piece(
                codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
            )
        else:
            ids = b"".join([self[pretoken.encode()] for pretoken in pretokens])
        self[word] = ids
        return ids

    def _of_piece(self, pretoken: str) -> bytes:
        return ids_to_bytes([token.id for token in self._tokenize_piece(pretoken)])
