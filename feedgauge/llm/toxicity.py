"""Toxicity scoring using gradient-boosted trees on dense features, with isotonic calibration."""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedgauge.functions.rows import repartition_across_cores
from feedgauge.llm.batches import annotate
from feedgauge.llm.corpus import checkpoint_and_release_shuffles, text_or_empty
from feedgauge.llm.toxicity_features import Lexicon, dense_features, distinct_terms

# Lexicon version f is trained with fold f held out; version FOLDS is trained on all folds.
FOLDS = 5
LEXICON_TERMS = 20_000
# Minimum lift in toxic texts and minimum log-likelihood ratio for a term to enter the lexicon.
# The latter accounts for multiple testing: thousands of terms are tested, and e^8 is about 3,000.
MIN_LIFT = 10
MIN_EVIDENCE = 8
GBT_PARAMS = {"maxIter": 15, "maxDepth": 3, "stepSize": 0.3, "minInstancesPerNode": 3}
# Weight of the uncalibrated probability in the final score. Breaks ties within an isotonic step.
RAW_SCORE_WEIGHT = 0.01
ANCHOR_STEPS = 10


class ToxicityModel(NamedTuple):
    """The fitted lexicon, classifier and calibrator returned by `fit_toxicity_model`."""

    lexicon: Lexicon
    trees: GBTClassificationModel
    calibration: IsotonicRegressionModel


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 4_000,
    seed: int = 0,
) -> ToxicityModel | float:
    """Train a toxicity model on the documents whose `doc_id` has `toxic` 0 or 1 in `labels`.

    At most `examples_per_class` ids are sampled per class, then weighted to restore the original
    class distribution. Words and stems associated with toxic texts form a lexicon. Training
    features use out-of-fold lexicons, so lexicon hits are representative of unseen texts. One fold
    is held out from the classifier to fit the calibration.

    Labels that are null or have no matching document are ignored. An id with conflicting labels is
    treated as toxic, and one with several texts uses the first in sort order. Identical texts are
    deduplicated. If there are too few examples to train on both classes, the toxic base rate is
    returned instead of a model.
    """
    examples = _sample_examples(documents, labels, examples_per_class, seed)
    fold_sizes = np.zeros((2, FOLDS))
    class_weights = np.zeros(2)
    counts = examples.groupBy("label", "fold").agg(count("*"), F.sum("weight"))
    for label, fold, size, weight in counts.collect():
        fold_sizes[label, fold] = size
        class_weights[label] += weight
    if not fold_sizes[:, 1:].any(axis=1).all():
        return (
            float(class_weights[1] / class_weights.sum())
            if class_weights.any()
            else 0.0
        )

    lexicon = _learn_lexicon(examples, fold_sizes)
    df = _with_features(examples, lexicon, col("fold")).drop("text")
    df = checkpoint_and_release_shuffles(
        df.repartition(1).sortWithinPartitions("doc_id")
    )
    classifier = GBTClassifier(
        weightCol="weight", seed=seed, checkpointInterval=-1, **GBT_PARAMS
    )
    gbt_model = classifier.fit(df.filter(col("fold") > 0))

    holdout = _with_raw_score(df.filter(col("fold") == 0), gbt_model).select(
        "raw", "label", "weight"
    )
    # Anchor points keep the calibration close to the raw probability where the holdout is sparse.
    points = (col("id") / ANCHOR_STEPS,) * 2
    anchors = df.sparkSession.range(ANCHOR_STEPS + 1, numPartitions=1).select(
        *points, lit(1.0)
    )
    calibrator = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="share"
    )
    return ToxicityModel(lexicon, gbt_model, calibrator.fit(holdout.union(anchors)))


def score_toxicity(documents: DataFrame, model: ToxicityModel | float) -> DataFrame:
    """Add `score` (the probability that `text` is toxic) and `predicted` (1 if score >= 0.5).

    All rows are preserved, and existing columns with these names are replaced. Null text is scored
    as an empty string. Scores depend only on the text, so duplicates get the same result and other
    columns may be null. Texts are never truncated, and empty input produces empty output.
    """
    df = documents.drop("score", "predicted").select("text", struct("*").alias("row"))
    if isinstance(model, float):
        score = lit(model)
    else:
        df = _with_raw_score(_with_features(df, model.lexicon, lit(FOLDS)), model.trees)
        df = model.calibration.transform(df)
        score = (1 - RAW_SCORE_WEIGHT) * col("share") + RAW_SCORE_WEIGHT * col("raw")
    scored = df.select("row.*", score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, per_class: int, seed: int
) -> DataFrame:
    """Sample (doc_id, text, label, weight, fold) rows per class. Only sampled texts are shuffled."""
    toxic = col("toxic").cast("int")
    labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("label"))
    )
    labels = checkpoint_and_release_shuffles(
        labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    class_counts = dict(labels.groupBy("label").count().collect())

    def sample_class(label: int) -> DataFrame:
        ids = labels.filter(col("label") == label).orderBy(
            xxhash64("doc_id", lit(seed))
        )
        weight = max(class_counts.get(label, 0) / per_class, 1.0)
        return ids.limit(per_class).withColumn("weight", lit(weight))

    texts = documents.select("doc_id", text_or_empty().alias("text"))
    sampled = texts.join(broadcast(sample_class(0).union(sample_class(1))), "doc_id")
    per_id = sampled.groupBy("doc_id", "label", "weight").agg(
        F.min("text").alias("text")
    )
    per_text = repartition_across_cores(per_id, "text").groupBy(
        "text", "label", "weight"
    )
    fold = pmod(xxhash64("text", lit(seed)), lit(FOLDS))
    return checkpoint_and_release_shuffles(
        per_text.agg(F.min("doc_id").alias("doc_id")).withColumn("fold", fold)
    )


def _learn_lexicon(examples: DataFrame, fold_sizes: np.ndarray) -> Lexicon:
    """Build a lexicon of the terms most associated with toxic examples, weighted by log lift."""
    terms = annotate(examples, "terms array<string>", lambda: distinct_terms)
    terms = terms.select("label", "fold", explode("terms").alias("term"))

    def compute_weight(version: int) -> Column:
        n_clean, n_toxic = (
            fold_sizes[:, np.arange(FOLDS) != version].sum(axis=1).tolist()
        )
        if not (n_clean and n_toxic):
            return lit(0.0)
        is_train = col("fold") != version
        clean_hits, toxic_hits = (
            count_if(is_train & (col("label") == label)) for label in (0, 1)
        )
        rate = (clean_hits + toxic_hits) / (n_clean + n_toxic)
        llr = _log_likelihood_term(clean_hits, rate * n_clean) + _log_likelihood_term(
            toxic_hits, rate * n_toxic
        )
        lift = (toxic_hits / n_toxic) / ((clean_hits + 0.5) / n_clean)
        return when((lift >= MIN_LIFT) & (llr >= MIN_EVIDENCE), log(lift)).otherwise(
            0.0
        )

    weighted = terms.groupBy("term").agg(
        array(*map(compute_weight, range(FOLDS + 1))).alias("weights")
    )
    max_weight = array_max("weights")
    top_terms = (
        weighted.filter(max_weight > 0)
        .orderBy(max_weight.desc(), "term")
        .limit(LEXICON_TERMS)
        .toArrow()
    )
    weights = np.array(top_terms["weights"].to_pylist()).reshape(
        len(top_terms), FOLDS + 1
    )
    return Lexicon(top_terms["term"].combine_chunks(), weights)


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
        0.0
    )


def _with_features(df: DataFrame, lexicon: Lexicon, version: Column) -> DataFrame:
    extract_features = partial(dense_features, lexicon)
    df = annotate(df, "features array<double>", lambda: extract_features, version)
    return df.withColumn("features", array_to_vector(col("features")))


def _with_raw_score(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "raw", vector_to_array(col("probability"))[1]
    )
