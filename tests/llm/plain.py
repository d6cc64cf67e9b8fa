"""Naive reference implementations of the operators, and synthetic text generators for testing them."""

import random

import xxhash


def random_text(rng: random.Random, n_words: int, alphabet: str = "abcdefghé") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(n_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abcé😀"
) -> str:
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def remove_duplicate_substrings(
    texts: dict[int, str | None], window: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and the remaining bytes for each document id."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data, spans = (texts[doc_id] or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                begin = spans.pop()[0] if spans and spans[-1][1] >= start else start
                spans.append((begin, start + window))
            seen.add(data[start : start + window])
        bounds = [0, *(bound for span in spans for bound in span), len(data)]
        result[doc_id] = spans, b"".join(
            data[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        )
    return result


def levenshtein(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def simhash(text: str | None, shingle_words: int = 4) -> int:
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    starts = range(max(len(words) - shingle_words + 1, 1)) if words else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0"
        + "".join(
            "1" if 2 * bits.count("1") > len(hashes) else "0" for bits in bit_columns
        ),
        2,
    )


def connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node], node = parent[parent[node]], parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}
