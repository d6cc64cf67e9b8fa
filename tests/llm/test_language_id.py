import math
import random
import zlib

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tests.llm import plain
from walletkin.llm import queries
from walletkin.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from walletkin.llm.string_kernel import LandmarkKernel

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with disjoint alphabets.
ALPHABETS = {"aa": "abcde", "kk": "klmno", "ru": "жзий"}


def char_ngrams(text):
    padded = (
        " " + "".join(char if char.isalpha() else " " for char in text.lower()) + "   "
    )
    return {
        padded[start : start + n]
        for start in range(len(padded) - 3)
        for n in (1, 2, 3, 4)
    }


def test_kernel_computes_normalized_ngram_overlap():
    landmarks = ["the cat", "Über Äcker", "猫が好き"]
    texts = ["The CAT, the hat!", "äcker 猫が", "", "z"]
    expected = [
        [
            len(char_ngrams(text) & char_ngrams(landmark))
            / math.sqrt(len(char_ngrams(text)) * len(char_ngrams(landmark)))
            for landmark in landmarks
        ]
        for text in texts
    ]
    kernel = LandmarkKernel(landmarks)
    coefficients = np.array([[1.0, -2.0], [0.5, 0.0], [3.0, 1.0]])
    assert kernel.matrix(texts) == pytest.approx(np.array(expected), abs=1e-6)
    assert kernel.product(texts, kernel.weights_for(coefficients)) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_accuracy_on_held_out_documents(spark, data_dir, corpus):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus}
    rows = queries.predicted_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_small_model_handles_edge_case_texts(clashing):
    rng = random.Random(0)
    examples = [
        (doc_id, plain.random_text(rng, 30, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate(list(ALPHABETS) * 30)
    ]
    examples += [
        (None, "abc", "aa"),
        (100, None, "xx"),
        (101, "123", "yy"),
        (102, "abc", None),
        examples[0],
    ]
    model = fit_language_model(
        clashing(examples, SCHEMA), examples_per_language=20, n_landmarks=20
    )
    assert model.languages == sorted(ALPHABETS)

    text_with_kk_suffix = "abc " * 30_000 + plain.random_text(rng, 500, ALPHABETS["kk"])
    expected = [
        (None, "und"),
        ("", "und"),
        ("12 !", "und"),
        ("ЖЗИ", "ru"),
        ("ЖЗИ", "ru"),
        (text_with_kk_suffix, "kk"),
    ]
    docs = clashing([(None, text, "aa") for text, _ in expected], SCHEMA)
    assert_same_rows(
        identify_languages(docs, model).select("text", "lang_pred"), expected
    )
    filtered = filter_by_language_score(docs, model)
    assert filtered.columns == docs.columns
    assert_same_rows(
        filtered.select("text"), [(text,) for text, lang in expected if lang != "und"]
    )
    assert identify_languages(clashing([], SCHEMA), model).collect() == []


@pytest.mark.parametrize("rows", [[], [(1, "words", None), (2, "12", "en")]])
def test_empty_model_predicts_und_and_drops_only_texts_without_letters(clashing, rows):
    docs = clashing(rows, SCHEMA)
    model = fit_language_model(docs)
    assert_same_rows(
        identify_languages(docs, model).select("lang_pred", "score"),
        [("und", 0.0)] * len(rows),
    )
    assert_same_rows(
        filter_by_language_score(docs, model).select("doc_id"), [(1,)] if rows else []
    )
