"""Test the CRF against exhaustive enumeration and check its predictions on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from feedgauge.llm import queries
from feedgauge.llm.corpus import read_table
from feedgauge.llm.crf import ChainModel
from feedgauge.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import EDGE_CASE_TEXTS, read_sample_rows, table, to_sorted_tuples

VOCABULARY = pa.array(["a", "größer", "the", "unbelievable"])
CODES = np.array([0, 1, 2, 3, 1, 1, 0, 2])
LENGTHS = np.array([3, 1, 4])


@pytest.fixture
def random_model():
    model = ChainModel.untrained(
        ["x", "y", "z"], pa.array(["the"]), np.array([[1, 0, 1]], bool)
    )
    for params in (model.weights, model.transitions):
        params += np.random.default_rng(0).normal(0, 0.4, params.shape)
    return model


def compute_label_sequence_probs(model):
    """Yield a mapping from label sequence to probability for each chain."""
    potentials = model.potentials(*model.features(VOCABULARY)).astype(float)[CODES]
    for chain in np.split(potentials, np.cumsum(LENGTHS)[:-1]):
        weights = {
            path: chain[range(len(chain)), path].prod()
            * np.exp(
                sum(
                    float(model.transitions[transition])
                    for transition in pairwise(path)
                )
            )
            for path in product(range(3), repeat=len(chain))
        }
        yield {path: weight / sum(weights.values()) for path, weight in weights.items()}


def test_forward_backward_matches_enumeration(random_model):
    chains = compute_label_sequence_probs(random_model)
    expected = [
        sum(p * np.eye(3)[list(path)] for path, p in chain.items()) for chain in chains
    ]
    actual = random_model.marginals(VOCABULARY, CODES, LENGTHS)
    np.testing.assert_allclose(actual, np.vstack(expected), atol=1e-5)


def test_gradients_match_finite_differences(random_model):
    paths = [(0, 0, 1), (2,), (1, 1, 2, 0)]
    gradients = random_model.gradients(
        VOCABULARY, CODES, LENGTHS, np.concatenate(paths)
    )
    for params, gradient in zip(
        (random_model.weights, random_model.transitions), gradients
    ):
        direction = np.random.default_rng(1).normal(0, 1e-3, params.shape)
        log_likelihoods = []
        for step in (1, -2):
            params += step * direction
            log_likelihoods.append(
                sum(
                    np.log(probs[path])
                    for probs, path in zip(
                        compute_label_sequence_probs(random_model), paths
                    )
                )
            )
        params += direction
        assert (log_likelihoods[0] - log_likelihoods[1]) / 2 == pytest.approx(
            (gradient * direction).sum(), rel=0.02
        )


def test_locates_language_switch_within_line(spark, sample):
    model = fit_language_model(
        read_table(spark, sample, "documents").filter("doc_id >= 200")
    )
    assert (model.transitions.argmax(axis=1) == range(4)).all()
    held_out = read_sample_rows(sample, columns=("lang", "text"))[:200]
    words_by_lang = {lang: text.split() for lang, text in held_out if len(text) > 2_000}
    parts = [
        " ".join(words_by_lang["de"][40:70]),
        " ".join(words_by_lang["es"][40:100]),
    ]
    texts = [
        " ".join(parts),
        " ".join([parts[0]] * 3_000),
        "12 + 3 = …",
        *EDGE_CASE_TEXTS,
    ]
    rows = (
        identify_languages(table(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )

    german, spanish = rows[0].lang_spans
    assert (german.lang, spanish.lang, rows[0].lang_pred) == ("de", "es", "es")
    assert abs(spanish.start - len(parts[0])) < 15 and 0.6 < rows[0].score < 0.72
    assert rows[1].lang_pred == "de" and rows[1].score > 0.95
    for row in rows:
        has_letter = any(character.isalpha() for character in row.text or "")
        assert (row.lang_pred != "und") == has_letter == (0 < row.score <= 1)


def test_handles_single_language_and_unlabeled_training_data(spark):
    documents = table(spark, [(1, "some words"), (2, None)])
    for lang, expected in (("xx", ("xx", 1.0)), (None, ("und", 0.0))):
        model = fit_language_model(documents.withColumn("lang", lit(lang)))
        result_df = identify_languages(documents, model)
        assert to_sorted_tuples(result_df, "doc_id", "lang_pred", "score") == [
            (1, *expected),
            (2, "und", 0.0),
        ]


def test_handles_invalid_utf8(spark):
    # The text intentionally contains invalid UTF-8 bytes.
    malformed_df = spark.sql(
        "SELECT 'xx' AS lang, concat('some ', string(x'ff80'), ' words') AS text"
    )
    (row,) = (
        identify_languages(malformed_df, fit_language_model(malformed_df))
        .select("lang_pred")
        .collect()
    )
    assert row.lang_pred == "xx"


def test_accuracy_on_held_out_documents(spark, sample):
    labels = dict(read_sample_rows(sample, columns=("doc_id", "lang")))
    rows = queries.document_languages(spark, sample).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct) > 0
