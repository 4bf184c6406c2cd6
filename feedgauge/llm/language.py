"""Word-level language identification for texts that may be code-switched."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    row_number,
    xxhash64,
)

from feedgauge.llm.batches import annotate, build_struct_lists, run_start_mask
from feedgauge.llm.corpus import checkpoint_and_release_shuffles, text_or_empty
from feedgauge.llm.crf import ChainModel
from feedgauge.llm.words import ALPHABETIC, Words, count_utf8_chars
from feedgauge.operators.joins import lookup_join

UNDETERMINED = "und"
LETTER = r"\p{L}"
SPANS_TYPE = "array<struct<start: int, stop: int, lang: string>>"
LEXICON_WORDS = 300
# Training sequences are built by concatenating runs of words, each sampled from a single language.
CHAIN_WORDS = 40
MEAN_RUN_WORDS = 20
CHAINS_PER_LANGUAGE = 25
TRAINING_STEPS = 60
LEARNING_RATE = 0.2


def fit_language_model(
    labelled: DataFrame,
    texts_per_language: int = 500,
    sample_bytes: int = 16 << 20,
    seed: int = 0,
) -> ChainModel:
    """Train a model on the `text` and `lang` columns of monolingual documents.

    Training uses a hash-based sample of distinct, untruncated texts: up to `texts_per_language` per
    language, with `sample_bytes` split evenly across languages. A text that alone exceeds its
    language's budget is skipped. Documents have no word-level labels, so runs of their words are
    concatenated into code-switched sequences, on which AdaGrad fits the weights and transitions.
    Rows with no language or no letters are ignored. If none remain, the model has no languages.
    """
    sample = _sample_training_texts(labelled, texts_per_language, sample_bytes, seed)
    languages, first_rows = np.unique(
        np.array(sample["lang"].to_pylist()), return_index=True
    )
    words = Words(pc.utf8_lower(sample["text"].combine_chunks()), ALPHABETIC)
    lang_offsets = np.append(words.bounds[first_rows], len(words.codes))
    model = ChainModel.untrained(
        languages.tolist(), *_build_lexicons(words, lang_offsets)
    )

    rng = np.random.default_rng(seed)
    lengths = np.full(CHAINS_PER_LANGUAGE * len(languages), CHAIN_WORDS)
    parameters = (model.weights, model.transitions)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(TRAINING_STEPS if len(languages) > 1 else 0):
        positions, labels = _sample_mixed_language_runs(
            lang_offsets, lengths.sum(), rng
        )
        vocab_ids, codes = np.unique(words.codes[positions], return_inverse=True)
        gradients = model.gradients(
            words.vocabulary.take(vocab_ids), codes, lengths, labels
        )
        for param, gradient, squared_grad_sum in zip(
            parameters, gradients, squared_grad_sums
        ):
            squared_grad_sum += gradient**2
            param += LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return model


def identify_languages(documents: DataFrame, model: ChainModel) -> DataFrame:
    """Label each word of `text` using forward-backward over its line, then aggregate per document.

    Returns every row with these columns added, replacing any of the same name: `lang_pred`, the
    language with the largest expected fraction of the words; `score`, that fraction; and
    `lang_spans`, the half-open character ranges over which the most likely language is constant.

    A text that is null or has no letters gets `und` with score 0, as does every text if the model
    has no languages. Ties are broken by language name. Predictions depend only on the row's text,
    so duplicates get the same result and other columns may be null. Texts are never truncated,
    and empty input gives an empty result.
    """
    fields = f"lang_pred string, score double, lang_spans {SPANS_TYPE}"
    return annotate(documents, fields, lambda: partial(_predict_languages, model))


def _predict_languages(model: ChainModel, texts: pa.Array) -> list:
    words = Words(
        pc.if_else(pc.match_substring_regex(texts, LETTER), texts, ""), ALPHABETIC
    )
    if not model.languages or not len(words.codes):
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts)), [[]] * len(texts)]
    line_ends = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_lengths = np.diff(line_ends, prepend=0)
    marginals = model.marginals(
        pc.utf8_lower(words.vocabulary), words.codes, line_lengths[line_lengths > 0]
    )

    lang_names = pa.array([*model.languages, UNDETERMINED])
    scores = words.totals(marginals) / np.maximum(words.counts, 1)[:, None]
    doc_labels = np.where(words.counts > 0, scores.argmax(axis=1), len(model.languages))

    labels = marginals.argmax(axis=1)
    word_rows = words.owners()
    span_starts = np.flatnonzero(run_start_mask(labels, word_rows))
    byte_ranges = np.array(
        [
            words.starts[span_starts],
            words.stops[np.append(span_starts[1:], len(labels)) - 1],
        ]
    )
    start, stop = count_utf8_chars(
        words.data, words.origins[word_rows[span_starts]], byte_ranges
    )
    offsets = np.searchsorted(span_starts, words.bounds)
    spans = build_struct_lists(
        offsets, start=start, stop=stop, lang=lang_names.take(labels[span_starts])
    )
    return [lang_names.take(doc_labels), np.minimum(scores.max(axis=1), 1), spans]


def _sample_training_texts(
    labelled: DataFrame, texts_per_language: int, sample_bytes: int, seed: int
) -> pa.Table:
    """Return a size-limited sample, sorted by language. Only the sampled texts are shuffled."""
    df = labelled.select(col("lang").cast("string"), make_valid_utf8(text_or_empty()))
    df = df.toDF("lang", "text").filter(
        col("lang").isNotNull() & col("text").rlike(LETTER)
    )
    df = df.withColumn("draw", xxhash64("text", lit(seed)) / 2.0**64 + 0.5)
    counts = checkpoint_and_release_shuffles(
        df.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    n_languages = counts.count()
    byte_budget = sample_bytes // max(n_languages, 1)
    text_bytes = octet_length("text")
    candidates = lookup_join(
        df.filter(text_bytes <= byte_budget), counts, ["lang"], n_languages
    )
    candidates = candidates.filter(
        col("draw") <= texts_per_language / col("texts")
    ).distinct()
    window = Window.partitionBy("lang").orderBy("draw")
    within_limits = (row_number().over(window) <= texts_per_language) & (
        F.sum(text_bytes).over(window) <= byte_budget
    )
    sample = (
        candidates.withColumn("fits", within_limits)
        .filter("fits")
        .select("lang", "draw", "text")
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("draw", "ascending")])


def _build_lexicons(
    words: Words, lang_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return each language's most frequent words and a word-by-language membership matrix."""
    in_lexicon = np.zeros((len(words.vocabulary), len(lang_offsets) - 1), bool)
    for lang_idx, (start, stop) in enumerate(zip(lang_offsets, lang_offsets[1:])):
        counts = np.bincount(words.codes[start:stop])
        top_words = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
        in_lexicon[top_words[counts[top_words] > 1], lang_idx] = True
    vocab_ids = np.flatnonzero(in_lexicon.any(axis=1))
    return words.vocabulary.take(vocab_ids), in_lexicon[vocab_ids]


def _sample_mixed_language_runs(
    lang_offsets: np.ndarray, n_words: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample positions and labels for `n_words` words, in runs with a random language and start."""
    run_ids = np.cumsum(rng.random(n_words) < 1 / MEAN_RUN_WORDS)
    labels = rng.integers(len(lang_offsets) - 1, size=run_ids[-1] + 1)[run_ids]
    starts = rng.integers(lang_offsets[-1], size=run_ids[-1] + 1)[run_ids]
    return (
        lang_offsets[labels]
        + (starts + np.arange(n_words)) % np.diff(lang_offsets)[labels],
        labels,
    )
