"""Language identification using kernel ridge regression with a string kernel.

A one-vs-rest regression is fitted for each language. The Nyström method restricts each to a
combination of a few landmark passages (Williams and Seeger, 2001), so training sums small matrices
over the examples, and inference is one matrix product per batch of texts and needs no shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from walletkin.llm.string_kernel import LandmarkKernel
from walletkin.operators.ranking import top_k_per_group
from walletkin.workspace import materialize, get_row_count

UNDETERMINED = "und"
LANDMARK_CHARACTERS = 1000
# Number of training tasks. Each returns one matrix with a row per landmark.
FITTING_TASKS = 12


@dataclass(frozen=True)
class LanguageModel:
    """Fitted classifier holding its ``languages`` and per-language weights for the kernel's landmark n-grams."""

    languages: list[str]
    kernel: LandmarkKernel | None
    weights: np.ndarray | None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, that language's fraction of all positive raw scores."""
        if not self.languages:
            return struct(lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score"))

        def classify(texts: pa.Array) -> pa.Array:
            is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
            raw_scores = np.zeros((len(texts), len(self.languages)))
            raw_scores[is_valid] = self.kernel.product(
                _decode_texts(texts), self.weights
            )
            label_indices = np.where(
                is_valid, raw_scores.argmax(axis=1), len(self.languages)
            )
            clipped_scores = raw_scores.clip(min=0)
            scores = clipped_scores.max(axis=1) / clipped_scores.sum(axis=1).clip(
                min=np.finfo(float).tiny
            )
            labels = pa.array([*self.languages, UNDETERMINED]).take(label_indices)
            return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

        udf = arrow_udf(classify, "lang_pred string, score double")
        return udf(when(_has_letter(text), text.cast("binary")))


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 2000,
    n_landmarks: int = 256,
    ridge_penalty: float = 0.1,
) -> LanguageModel:
    """Fit a model that predicts ``lang`` from ``text``.

    About ``examples_per_language`` full texts per language are sampled by row hash, which bounds the
    training cost. Landmarks are sampled evenly by language from all passages of those texts, which
    bounds the model size. Rows with a null language or no letters are ignored; if no rows remain, the
    model has no languages.
    """
    labelled = docs.select("doc_id", "text", "lang").filter("lang IS NOT NULL")
    language_counts = materialize(labelled.groupBy("lang").count())
    if get_row_count(language_counts) > n_landmarks:
        raise ValueError(f"there are more languages than the {n_landmarks} landmarks")
    sampled = labelled.join(broadcast(language_counts), "lang").filter(
        (pmod(xxhash64("doc_id", "text"), "count") < examples_per_language)
        & _has_letter(col("text"))
    )
    examples = materialize(sampled.select("text", "lang").repartition(FITTING_TASKS))
    if not get_row_count(examples):
        return LanguageModel([], None, None)

    languages, landmarks = _select_landmarks(
        examples, n_landmarks // get_row_count(language_counts)
    )
    kernel = LandmarkKernel(landmarks)
    gram, moments = np.hsplit(
        _normal_equations(examples, kernel, languages), [len(landmarks)]
    )
    coefficients = np.linalg.lstsq(
        gram + ridge_penalty * kernel.matrix(landmarks), moments, rcond=1e-9
    )[0]
    return LanguageModel(languages, kernel, kernel.weights_for(coefficients))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, predicted from the full ``text`` alone.

    Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no
    languages. Ties are broken by language name in ascending order. Rows are scored independently, so
    duplicate rows get the same prediction and empty input produces empty output.
    """
    prediction = model.predict(col("text"))
    return docs.withColumns({name: prediction[name] for name in ("lang_pred", "score")})


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows of ``docs`` with a language score above ``min_score``, unmodified.

    Texts with no letters are always dropped. If the model has no languages, all other rows are kept.
    """
    text = col("text")
    return docs.filter(
        model.predict(text)["score"] > min_score
        if model.languages
        else _has_letter(text)
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _decode_texts(texts: pa.Array) -> Iterator[str]:
    return (text.as_py().decode(errors="replace") for text in texts if text.is_valid)


def _select_landmarks(
    examples: DataFrame, max_per_language: int
) -> tuple[list[str], list[str]]:
    """Return the languages in ``examples`` and up to ``max_per_language`` landmark passages for each."""
    passage = explode(
        regexp_extract_all("text", lit(f"(?s).{{1,{LANDMARK_CHARACTERS}}}"), 0)
    )
    passages = (
        examples.select("lang", passage.alias("passage"))
        .filter(_has_letter(col("passage")))
        .distinct()
    )
    landmark_rows = top_k_per_group(
        passages, ["lang"], [xxhash64("passage")], max_per_language
    ).collect()
    return sorted({row.lang for row in landmark_rows}), sorted(
        {row.passage for row in landmark_rows}
    )


def _normal_equations(
    examples: DataFrame, kernel: LandmarkKernel, languages: list[str]
) -> np.ndarray:
    """Compute ``K' [K Y]``, where ``K`` is the example-by-landmark kernel matrix and ``Y`` holds one-hot labels."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            kernel_matrix = kernel.matrix(_decode_texts(batch["text"]))
            targets = np.eye(len(languages))[
                [languages.index(lang) for lang in batch["lang"].to_pylist()]
            ]
            batch_sum = kernel_matrix.T @ np.hstack([kernel_matrix, targets])
            total = batch_sum if total is None else total + batch_sum
        if total is not None:
            yield pa.record_batch({"n_rows": [len(total)], "cells": [total.tobytes()]})

    training_df = examples.select(col("text").cast("binary"), "lang").coalesce(
        FITTING_TASKS
    )
    partial_sums = training_df.mapInArrow(
        sum_partition, "n_rows long, cells binary"
    ).collect()
    return sum(np.frombuffer(row.cells).reshape(row.n_rows, -1) for row in partial_sums)
