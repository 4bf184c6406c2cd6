"""Vectorised extraction of dense features for the toxicity classifier."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    run_start_mask,
    unpack_binary_array,
)
from feedgauge.llm.words import VERBATIM, Words, translate_bytes

# Static list of common English insults, independent of the training data.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "disgusting",
    "dumb",
    "fuck",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "shit",
    "stupid",
    "trash",
    "ugly",
    "worthless",
)
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "you're", "yours", "yourself", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros"),
)
# Obfuscation patterns: leetspeak substitutions and filler characters inserted between letters.
LEETSPEAK_TABLE = bytes.maketrans(b"013457@$!", b"oieastasi")
FILLER_CHARS = b".*_"
EDGE_PUNCTUATION = string.punctuation + "¡¿«»“”„…"
STEM_LENGTHS = range(3, 8)
NEARBY_WORDS = 5
FEATURES = (
    "insult_density",
    "learned_density",
    "second_person_rate",
    "capitals_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hit_rate",
    "addressed_hit_rate",
    "second_person_proximity",
    "weight_density",
    "lexicon_density",
    "lexicon_hits",
    "distinct_hit_weight",
    "largest_weight",
    "words",
)


class Lexicon(NamedTuple):
    """Learned words and stems, with one column of `weights` for each version of the lexicon."""

    terms: pa.Array
    weights: np.ndarray


def distinct_terms(texts: pa.Array) -> list[pa.Array]:
    """Return the distinct words and stems of each text, normalised as lexicon terms."""
    words = Words(texts, VERBATIM)
    terms = pa.concat_arrays(
        _extract_terms(_normalise_tokens(words.vocabulary)[0])
    ).dictionary_encode()
    codes = terms.indices.to_numpy().reshape(
        1 + len(STEM_LENGTHS), len(words.vocabulary)
    )
    stride = max(len(terms.dictionary), 1)
    pair_keys = np.sort(words.owners() * stride + codes[:, words.codes], axis=None)
    text_ids, term_ids = np.divmod(pair_keys[run_start_mask(pair_keys)], stride)
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, terms.dictionary.take(term_ids))]


def dense_features(
    lexicon: Lexicon, texts: pa.Array, versions: pa.Array
) -> list[pa.Array]:
    """Compute `FEATURES` for each text, using its lexicon version from `versions`."""
    words = Words(texts, VERBATIM)
    normalised, is_obfuscated = _normalise_tokens(words.vocabulary)
    text_ids, codes = words.owners(), words.codes
    is_insult, is_second_person = (
        _is_in_vocabulary(normalised, vocab)[codes]
        for vocab in (INSULTS, SECOND_PERSON)
    )
    used_versions, version_indices = np.unique(versions, return_inverse=True)
    weights = np.vstack(
        [lexicon.weights[:, used_versions], np.zeros(len(used_versions))]
    )
    term_ids = (
        pc.index_in(term, lexicon.terms).fill_null(-1).to_numpy()
        for term in _extract_terms(normalised)
    )
    word_weights = np.maximum.reduce([weights[ids] for ids in term_ids])[
        codes, version_indices[text_ids]
    ]

    hits = np.flatnonzero(is_insult | (word_weights > 0))
    distance = _nearest_anchor_distances(
        hits, np.flatnonzero(is_second_person), text_ids
    )
    _, distinct = np.unique(
        text_ids[hits] * len(normalised) + codes[hits], return_index=True
    )
    max_weights = np.zeros(len(texts))
    np.maximum.at(max_weights, text_ids[hits], word_weights[hits])

    def sum_over_hits(
        values: np.ndarray | None, positions: np.ndarray = hits
    ) -> np.ndarray:
        return np.bincount(text_ids[positions], values, len(texts))

    is_upper = pc.utf8_is_upper(words.vocabulary).to_numpy(zero_copy_only=False)
    totals = [
        sum_over_hits(is_insult[hits]),
        sum_over_hits(word_weights[hits] > 0),
        words.totals(is_second_person),
        words.totals((is_upper & (pc.utf8_length(normalised).to_numpy() > 1))[codes]),
        words.totals(_count_punctuation(words.vocabulary, string.punctuation)[codes]),
        words.totals(_count_punctuation(words.vocabulary, "!?")[codes]),
        words.totals(is_obfuscated[codes]),
        sum_over_hits(is_obfuscated[codes[hits]]),
        sum_over_hits(distance <= NEARBY_WORDS),
        sum_over_hits(1 / (1 + distance)),
        sum_over_hits(word_weights[hits]),
        sum_over_hits(None),
    ]
    rates = np.column_stack(totals) / np.maximum(words.counts, 1)[:, None]
    unscaled = [
        totals[-1],
        sum_over_hits(word_weights[hits[distinct]], hits[distinct]),
        max_weights,
        words.counts,
    ]
    feature_matrix = np.column_stack([rates, *unscaled])
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return [pa.ListArray.from_arrays(offsets, feature_matrix.ravel())]


def _normalise_tokens(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase tokens, trim punctuation and undo obfuscation (1d10t, i.d.i.o.t, idiooot).

    Return the normalised tokens and a mask of those that were obfuscated.
    """
    trimmed = pc.utf8_trim(pc.utf8_lower(tokens), EDGE_PUNCTUATION)
    raw_bytes, offsets = unpack_binary_array(trimmed)
    data = translate_bytes(raw_bytes, LEETSPEAK_TABLE)
    is_run_start = run_start_mask(
        data, np.repeat(np.arange(len(trimmed)), np.diff(offsets))
    ) | (data > 127)
    run_lengths = np.diff(np.flatnonzero(is_run_start), append=len(data))
    keep_mask = (is_run_start | np.repeat(run_lengths < 3, run_lengths)) & ~np.isin(
        data, list(FILLER_CHARS)
    )
    normalised = pack_binary_array(
        data[keep_mask], lengths_to_offsets(keep_mask)[offsets], pa.string()
    )
    has_letter = np.diff(lengths_to_offsets(raw_bytes >= ord("a"))[offsets]) > 0
    return normalised, has_letter & pc.not_equal(normalised, trimmed).to_numpy(
        zero_copy_only=False
    )


def _extract_terms(tokens: pa.Array) -> list[pa.Array]:
    """Return the tokens and their prefix stems, with one array per stem length.

    Stems are marked with a trailing space. Tokens no longer than the stem length are unchanged.
    """
    terms = [tokens]
    token_lengths = pc.utf8_length(tokens)
    for length in STEM_LENGTHS:
        stem = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(tokens, 0, length), "", " "
        )
        terms.append(pc.if_else(pc.greater(token_lengths, length), stem, tokens))
    return terms


def _is_in_vocabulary(words: pa.Array, vocabulary: tuple[str, ...]) -> np.ndarray:
    return pc.is_in(words, pa.array(vocabulary)).to_numpy(zero_copy_only=False)


def _count_punctuation(tokens: pa.Array, punctuation: str) -> np.ndarray:
    data, offsets = unpack_binary_array(tokens)
    is_punctuation = translate_bytes(
        data, bytes(chr(byte) in punctuation for byte in range(256))
    )
    return np.diff(lengths_to_offsets(is_punctuation)[offsets])


def _nearest_anchor_distances(
    positions: np.ndarray, anchors: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's word distance to the nearest anchor in its text, or inf if none."""
    if not len(anchors):
        return np.full(len(positions), np.inf)
    nearest = anchors.take(
        np.searchsorted(anchors, positions) - [[1], [0]], mode="clip"
    )
    return np.where(
        text_ids[nearest] == text_ids[positions], abs(nearest - positions), np.inf
    ).min(axis=0)
