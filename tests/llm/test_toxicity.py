"""Tests for toxicity features and scoring on held-out texts. The insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from feedgauge.llm import queries
from feedgauge.llm.toxicity import fit_toxicity_model, score_toxicity
from feedgauge.llm.toxicity_features import FEATURES, Lexicon, dense_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_words,
    read_sample_rows,
    table,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def test_features_match_hand_computed_values():
    lexicon = Lexicon(pa.array(["grob "]), np.array([[0.0, 3.0]]))
    texts = [
        "YOU are an 1d10t!!",
        "i.d.i.o.t idiooot, 2000 grobble",
        "you",
        "grobble",
        "",
    ]
    (rows,) = dense_features(lexicon, pa.array(texts), pa.array([1, 1, 1, 0, 1]))
    addressed, obfuscated, _, other_version, empty = (
        dict(zip(FEATURES, r)) for r in rows.tolist()
    )
    rate_features = (
        "insult_density",
        "capitals_rate",
        "obfuscation_rate",
        "addressed_hit_rate",
    )
    assert [addressed[name] for name in rate_features] == [0.25] * 4
    assert (addressed["exclamation_rate"], addressed["second_person_proximity"]) == (
        0.5,
        1 / 16,
    )
    assert (obfuscated["obfuscation_rate"], obfuscated["lexicon_hits"]) == (0.5, 3)
    assert (obfuscated["largest_weight"], obfuscated["second_person_proximity"]) == (
        3,
        0,
    )
    assert other_version["lexicon_hits"] == 0 and not any(empty.values())


def test_unknown_insults_are_learned_and_scores_are_calibrated(spark):
    def make_text(n):
        return " ".join(
            [*generate_words(n, 40, 300), *[f"grob{'aeiou'[n % 5]}"] * 2 * (n % 4 == 0)]
        )

    # About 70% of labeled texts containing the insult are toxic; texts without it are not.
    labels = [
        (n, int(n % 4 == 0 and n // 20 % 10 < 7))
        for n in range(4_000)
        if n % 4 or n < 600
    ]
    labels += [(None, 1), (1, None), (-5, 1), labels[0]]
    rows = [(n, make_text(n)) for n in range(4_400)]
    model = fit_toxicity_model(
        table(spark, rows + rows[:9]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    edge_case_rows = [
        (None, text)
        for text in [*EDGE_CASE_TEXTS, " ".join(generate_words(0, 200_000, 300))]
    ]
    scored_rows = score_toxicity(
        table(spark, rows[4_000:] + edge_case_rows), model
    ).collect()
    insult_scores = [row.score for row in scored_rows if "grob" in (row.text or "")]
    assert np.mean(insult_scores) == pytest.approx(0.7, abs=0.15)
    assert all(
        0 <= row.score < 0.1 for row in scored_rows if "grob" not in (row.text or "")
    )


@pytest.mark.parametrize(
    "labels, share", [([], 0.0), ([(1, 1)], 1.0), ([(1, 0), (2, None)], 0.0)]
)
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, share):
    documents_df = table(spark, [(1, "a"), (2, None)])
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert (
        to_sorted_tuples(score_toxicity(documents_df, model), "score", "predicted")
        == [(share, share)] * 2
    )


def test_held_out_f1_meets_threshold_on_sample(spark, sample):
    labels_by_doc_id = dict(read_sample_rows(sample, "labels", ("doc_id", "toxic")))
    rows = queries.toxicity_scores(spark, sample).collect()
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    eval_pairs = [
        (labels_by_doc_id[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels_by_doc_id
    ]
    error_count = sum(label != predicted for label, predicted in eval_pairs)
    assert (
        2 * eval_pairs.count((1, 1)) / (2 * eval_pairs.count((1, 1)) + error_count)
        >= 0.75
    )
