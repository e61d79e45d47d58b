import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, count, count_if

from playmart.llm import queries
from playmart.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.compare import assert_same_rows
from tests.llm.rows import physical_plan, table, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    ("The quick brown fox jumps over the lazy dog.", "en"),
    ("This is the house that they built", "en"),
    ("This is the house that they built", "en"),
    ("Der schnelle Fuchs springt über den müden Hund.", "de"),
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "fr"), ("1234", "fr"), ("sans étiquette", None)]
    return train_language_model(
        with_conflicting_columns(
            table(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA)
        )
    )


def extract_ngrams(text):
    normalized = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ")
    ngrams = (
        normalized[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(normalized) - n + 1)
    )
    return [ngram for ngram in ngrams if ngram != " " and "  " not in ngram]


def reference_naive_bayes(text):
    counts = {
        lang: Counter(
            g for t, label in EXAMPLES if label == lang for g in extract_ngrams(t)
        )
        for _, lang in EXAMPLES
    }
    vocabulary = set().union(*counts.values())
    priors = Counter(lang for _, lang in EXAMPLES)
    known_ngrams = [ngram for ngram in extract_ngrams(text) if ngram in vocabulary]
    joint = {
        lang: priors[lang]
        * math.prod(
            (freqs[ngram] + 0.1) / (freqs.total() + 0.1 * len(vocabulary))
            for ngram in known_ngrams
        )
        for lang, freqs in counts.items()
    }
    best_lang = max(joint, key=joint.get)
    return best_lang, pytest.approx(
        joint[best_lang]
        / sum(joint.values())
        * len(known_ngrams)
        / len(extract_ngrams(text)),
        rel=1e-4,
    )


def test_scores_match_reference_naive_bayes(spark, model):
    texts = ["the dog", "ÜBER den", "u", "er, 12 do", "n"]
    predictions = (
        identify_languages(table(spark, enumerate(texts), files=1), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == [
        reference_naive_bayes(text) for text in texts
    ]


def test_handles_edge_cases_and_long_mixed_language_text(spark, model):
    texts = [
        None,
        "",
        "12 + 3",
        "the dog " * 20_000 + "über den Hund " * 50_000,
        "the house",
        "日本語",
    ]
    docs = with_conflicting_columns(table(spark, enumerate(texts), files=1))
    predictions = identify_languages(docs, model).orderBy("doc_id").collect()
    assert model.languages == ("de", "en")
    assert [row.lang_pred for row in predictions[:5]] == [
        "und",
        "und",
        "und",
        "de",
        "en",
    ]
    assert [row.score > 0.5 for row in predictions] == [
        False,
        False,
        False,
        True,
        True,
        False,
    ]
    assert (predictions[0].row, predictions[0].verdict) == ("my row", "my verdict")

    filtered_df = filter_by_language(docs, model)
    assert (
        filtered_df.columns == docs.columns
        and physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert_same_rows(
        filtered_df.select("doc_id", "score").collect(),
        [(3, "my score"), (4, "my score")],
    )
    assert filter_by_language(docs, model, ["de"]).select("doc_id").collect() == [(3,)]


def test_breaks_ties_by_language_order(spark):
    tied_df = table(spark, [("same", "y"), ("same", "x")], LABELLED_SCHEMA)
    assert identify_languages(tied_df, train_language_model(tied_df)).select(
        "lang_pred", "score"
    ).first() == ("x", 0.5)


def test_empty_tables(spark, model):
    assert not identify_languages(table(spark, []), model).collect()
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    docs = table(spark, [(1, "words"), (2, "42")])
    assert identify_languages(docs, empty_model).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0.0)]
    assert filter_by_language(docs, empty_model).collect() == [(1, "words")]


def test_held_out_accuracy_on_sample_data(spark, medium_data):
    predictions_df = queries.document_languages(spark, medium_data).filter("held_out")
    labelled_df = predictions_df.join(
        queries.read_table(spark, medium_data, "documents"), "doc_id"
    )
    total, correct = labelled_df.agg(
        count("*"), count_if(col("lang") == col("lang_pred"))
    ).first()
    assert total > 250 and correct / total > 0.98
