"""Blended-spectrum presence kernel between texts and a fixed set of landmark texts.

The kernel value for two texts is the number of distinct character n-grams (lengths 1 to 4) they share,
divided by the geometric mean of their distinct n-gram counts.
"""

import unicodedata
from collections.abc import Iterable, Sequence
from itertools import batched

import numpy as np
import pandas as pd

MAX_NGRAM = 4
# Target number of cells in the dense block built for each matrix multiplication.
BLOCK_CELLS = 1 << 21
# Four UTF-16 code units fit in a 64-bit integer, so n-grams are encoded exactly, without hashing.
_UNIT_BITS = 16


class LandmarkKernel:
    """Compute kernel values against ``landmarks``, ignoring case and treating non-word characters as spaces."""

    def __init__(self, landmarks: Sequence[str]):
        self._folded = np.array(
            [_normalize_char(chr(code_unit)) for code_unit in range(1 << _UNIT_BITS)],
            np.uint16,
        )
        spectra = [self.spectrum(text) for text in landmarks]
        self._vocabulary = pd.Index(np.unique(np.concatenate(spectra)))
        self._columns = [
            self._vocabulary.get_indexer(spectrum).astype(np.int32)
            for spectrum in spectra
        ]

    def spectrum(self, text: str) -> np.ndarray:
        """Return the distinct n-grams of the full text, each encoded as a unique integer."""
        padded = f" {text}{' ' * (MAX_NGRAM - 1)}".encode("utf-16-le")
        code_units = self._folded.take(np.frombuffer(padded, "<u2")).astype(">u2")
        ngrams = np.ndarray(
            len(code_units) - MAX_NGRAM + 1, ">u8", code_units, strides=(2,)
        ).astype(np.uint64)
        ngrams.sort()
        ngrams_by_length = []
        for _ in range(MAX_NGRAM):
            ngrams = np.append(
                ngrams[:1], ngrams[1:].compress(ngrams[1:] != ngrams[:-1])
            )
            ngrams_by_length.append(ngrams)
            ngrams = ngrams >> _UNIT_BITS
        # An odd multiplier preserves uniqueness and spreads the values across the vocabulary's hash table.
        return np.concatenate(ngrams_by_length) * 0x9E3779B97F4A7C15

    def weights_for(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute per-n-gram weights such that ``product`` returns the kernel matrix times ``coefficients``.

        The kernel matrix is a product of two presence matrices, so multiplying the landmark matrix
        by the coefficients first gives the same result at a fraction of the cost.
        """
        weights = np.zeros((len(self._vocabulary), coefficients.shape[1]), np.float32)
        for ngram_indices, row in zip(self._columns, coefficients, strict=True):
            nonzero_indices = np.flatnonzero(row)
            weights[np.ix_(ngram_indices, nonzero_indices)] += row[
                nonzero_indices
            ] / np.sqrt(len(ngram_indices))
        return weights

    def product(self, texts: Iterable[str], weights: np.ndarray) -> np.ndarray:
        """Multiply the normalised presence matrix of ``texts`` by ``weights``, one block of texts at a time."""
        blocks = [np.empty((0, weights.shape[1]))]
        # Out-of-vocabulary n-grams get index -1, which maps to an extra last column.
        presence = np.zeros(
            (max(1, BLOCK_CELLS // len(weights)), len(weights) + 1), np.float32
        )
        for block in batched(texts, len(presence)):
            spectra = [self.spectrum(text) for text in block]
            ngram_counts = np.array([len(spectrum) for spectrum in spectra])
            presence[: len(block)] = 0
            presence[
                np.repeat(np.arange(len(block)), ngram_counts),
                self._vocabulary.get_indexer(np.concatenate(spectra)),
            ] = 1
            blocks.append(
                presence[: len(block), :-1] @ weights / np.sqrt(ngram_counts)[:, None]
            )
        return np.vstack(blocks)

    def matrix(self, texts: Iterable[str]) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        return self.product(texts, self.weights_for(np.eye(len(self._columns))))


def _normalize_char(character: str) -> int:
    category = unicodedata.category(character)
    return ord(character.lower()[0] if category[0] in "LM" or category == "Cs" else " ")
