import struct
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from walletkin.llm import queries
from walletkin.llm.packing import assemble_sequences, pack_pieces, shortest_pack_first
from walletkin.llm.tokenizing import (
    ids_to_bytes,
    encodes_word_by_word,
    make_text_encoder,
    tokenize_and_split,
)

PIECES_SCHEMA = "doc_id long, start long, length long"
FRAGMENTS = [
    *"aZ1'.,!<> \t\n\x0b\x00\x1c\x85\xa0\u0301éİΣ猫😀",
    "'s",
    "'LL",
    "the",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(tokenizer_dir, name, by_word):
    tokenizer_json = Path(tokenizer_dir, name).read_text(encoding="utf-8")
    assert encodes_word_by_word(tokenizer_json) == by_word
    encode = make_text_encoder(tokenizer_json, by_word)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=300)
    @given(
        st.lists(
            st.sampled_from(FRAGMENTS) | st.characters(max_codepoint=255), max_size=30
        ).map("".join)
    )
    @example(" ".join(f"{chr(code)} a{chr(code)}b" for code in range(384)))
    def assert_encodings_match(text):
        assert encode(text.encode()) == ids_to_bytes(
            tokenizer.encode(text, add_special_tokens=False).ids
        )

    assert_encodings_match()


@settings(max_examples=200)
@given(st.dictionaries(st.integers(1, 20), st.integers(1, 30)))
def test_histogram_packing_matches_sequential_packing(histogram):
    pack_sizes = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if pack_sizes and min(pack_sizes) + length <= 20:
            pack_sizes[pack_sizes.index(min(pack_sizes))] += length
        else:
            pack_sizes.append(length)
    patterns = shortest_pack_first(histogram, 20)
    packed_counts = Counter()
    for pattern in patterns:
        packed_counts.update(
            {length: repeats * pattern.n_packs for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)
    assert sorted(
        pattern.used for pattern in patterns for _ in range(pattern.n_packs)
    ) == sorted(pack_sizes)


def sequence_sizes(pieces, capacity):
    """Return each sequence's token count, asserting contiguous ids and offsets and sizes within ``capacity``."""
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == [0, *accumulate(lengths)] and sum(
            lengths
        ) <= capacity
    return [sum(length for _, length in spans) for spans in sequences.values()]


def test_packs_standard_documents_losslessly_with_high_utilization(
    spark, data_dir, corpus, tokenizer_dir
):
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{queries.TOKENIZER}")
    expected = []
    for doc, encoding in zip(
        corpus,
        tokenizer.encode_batch(
            [doc["text"] for doc in corpus], add_special_tokens=False
        ),
    ):
        ids = [*encoding.ids, 2]
        for start in range(0, len(ids), 4096):
            piece = ids[start : start + 4096]
            checksum = zlib.crc32(struct.pack(f"<{len(piece)}I", *piece))
            expected.append((doc["doc_id"], start, len(piece), checksum, len(ids)))
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert_same_rows([piece[:5] for piece in pieces], expected)
    sizes = sequence_sizes(pieces, 4096)
    assert sum(sizes) > 0.99 * 4096 * len(sizes)


def test_edge_case_documents_round_trip_through_sequences(documents, tokenizer_dir):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (4, "word " * 20_000),
        *[(3, "one two")] * 50,
    ]
    pieces = tokenize_and_split(
        documents(rows), f"{tokenizer_dir}/{queries.TOKENIZER}", end_id=2, max_length=24
    )
    packed = pack_pieces(pieces, 24)
    packed_rows = packed.collect()
    sizes = sequence_sizes(packed_rows, 24)
    assert sum(sizes) == 1 + 1 + 3 + 20_001 + 150 and len(sizes) == -(-sum(sizes) // 24)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed, 24).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in packed_rows
    )


def test_pads_sequences_unless_size_is_power_of_two(table):
    rows = [(n, 0, n, n, ids_to_bytes([7] * n)) for n in (3, 4)]
    packed = table(
        rows, "sequence_id long, offset long, doc_id long, length long, ids binary"
    )
    expected = [(3, ids_to_bytes([7] * 3 + [9] * 5)), (4, ids_to_bytes([7] * 4))]
    assert_same_rows(
        assemble_sequences(packed, 8, pad_id=9).select("n_tokens", "ids"), expected
    )


def test_leaves_empty_pieces_unassigned_and_rejects_oversized_pieces(clashing):
    packed = pack_pieces(
        clashing([(1, 0, None), (2, None, 0), (3, 0, 5)], PIECES_SCHEMA), 8
    )
    assert_same_rows(
        packed.select("doc_id", "sequence_id", "row"),
        [(1, None, "row"), (2, None, "row"), (3, 0, "row")],
    )
    with pytest.raises(ValueError, match="longer than 8"):
        pack_pieces(clashing([(1, 0, 9)], PIECES_SCHEMA), 8)
