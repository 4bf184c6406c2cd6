"""A linear-chain conditional random field for word-level language identification.

Follows Lafferty, McCallum and Pereira (ICML 2001). A word's features are its hashed byte n-grams
and affixes, and its membership in each language's lexicon.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgauge.llm.batches import lengths_to_offsets, unpack_binary_array
from feedgauge.llm.words import HASH_BASES

FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 5


@dataclass
class ChainModel:
    """Linear-chain CRF. `lexicon_languages[i, k]` marks `lexicon[i]` as common in language k."""

    languages: list[str]
    lexicon: pa.Array
    lexicon_languages: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, languages: list[str], lexicon: pa.Array, membership: np.ndarray
    ) -> "ChainModel":
        num_labels = len(languages)
        weights = np.zeros((num_labels, 2**FEATURE_BITS + num_labels), np.float32)
        return cls(
            languages,
            lexicon,
            membership,
            weights,
            np.zeros((num_labels, num_labels), np.float32),
        )

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of word and feature indices for a lowercase vocabulary."""
        padded = pc.binary_join_element_wise(
            b"^", vocabulary.cast(pa.binary()), b"$", b""
        )
        data, offsets = unpack_binary_array(padded)
        byte_to_word = np.repeat(np.arange(len(vocabulary)), np.diff(offsets))
        remaining_bytes = offsets[byte_to_word + 1] - np.arange(len(data))
        word_ids = []
        feature_ids = []
        hashes = np.ones(len(data), np.uint64)
        for size in range(1, MAX_AFFIX_LENGTH + 2):
            hashes = (hashes + np.roll(data, 1 - size)) * np.uint64(HASH_BASES[0])
            if size <= MAX_NGRAM_LENGTH:
                starts = np.flatnonzero(remaining_bytes >= size)
            else:
                eligible_words = np.flatnonzero(np.diff(offsets) >= size)
                starts = np.append(
                    offsets[eligible_words], offsets[eligible_words + 1] - size
                )
            word_ids.append(byte_to_word[starts])
            feature_ids.append(
                (hashes[starts] >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
            )

        lexicon_ids = pc.index_in(vocabulary, self.lexicon).fill_null(-1).to_numpy()
        known_words = np.flatnonzero(lexicon_ids >= 0)
        matched_rows, language_ids = np.nonzero(
            self.lexicon_languages[lexicon_ids[known_words]]
        )
        word_ids.append(known_words[matched_rows])
        feature_ids.append(2**FEATURE_BITS + language_ids)
        return np.concatenate(word_ids), np.concatenate(feature_ids)

    def potentials(self, word_ids: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Return emission potentials per word and language, scaled so each word's maximum is 1."""
        scores = np.array(
            [np.bincount(word_ids, row.take(feature_ids)) for row in self.weights]
        )
        return np.exp(scores - scores.max(axis=0)).T.astype(np.float32, order="C")

    def messages(
        self, potentials: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute scaled forward-backward messages for concatenated chains of the given lengths.

        All chains are processed together: words are ordered by position in their chain, longest
        chain first, so each step is one matrix product over a contiguous slice.
        """
        rank = np.argsort(np.argsort(-lengths))
        positions = np.arange(len(potentials)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        offsets = lengths_to_offsets(np.bincount(positions))
        packed_idx = offsets[positions] + np.repeat(rank, lengths)
        emissions = np.empty_like(potentials)
        emissions[packed_idx] = potentials

        transition_potentials = np.exp(self.transitions - self.transitions.max())
        ones = np.ones((len(transition_potentials), 1), np.float32)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        offsets = offsets.tolist()
        step_slices = [
            (slice(a, a + c - b), slice(b, c))
            for a, b, c in zip(offsets, offsets[1:], offsets[2:])
        ]
        for prev, curr in step_slices:
            message = (forward[prev] @ transition_potentials) * emissions[curr]
            forward[curr] = message / (message @ ones)
        for prev, curr in reversed(step_slices):
            message = (backward[curr] * emissions[curr]) @ transition_potentials.T
            backward[prev] = message / (message @ ones)
        return forward.take(packed_idx, axis=0), backward.take(packed_idx, axis=0)

    def marginals(
        self, vocabulary: pa.Array, codes: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return language probabilities for each word `vocabulary[codes[i]]`, given its chain."""
        potentials = self.potentials(*self.features(vocabulary)).take(codes, axis=0)
        return _normalise_rows(np.multiply(*self.messages(potentials, lengths)))

    def gradients(
        self,
        vocabulary: pa.Array,
        codes: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihood gradients (observed - expected) for `weights` and `transitions`."""
        word_ids, feature_ids = self.features(vocabulary)
        potentials = self.potentials(word_ids, feature_ids)[codes]
        forward, backward = self.messages(potentials, lengths)
        observed = np.eye(len(self.languages))[labels]
        residuals = observed - _normalise_rows(forward * backward)
        word_residuals = (
            np.bincount(codes, column, len(vocabulary)) for column in residuals.T
        )
        num_features = self.weights.shape[1]
        weight_grad = np.array(
            [
                np.bincount(feature_ids, row[word_ids], num_features)
                for row in word_residuals
            ]
        )

        curr_idx = np.delete(np.arange(len(codes)), lengths_to_offsets(lengths)[:-1])
        transition_potentials = np.exp(self.transitions)
        left = forward[curr_idx - 1]
        right = (potentials * backward)[curr_idx]
        right = right / ((left @ transition_potentials) * right).sum(
            axis=1, keepdims=True
        )
        return weight_grad, observed[curr_idx - 1].T @ observed[
            curr_idx
        ] - transition_potentials * (left.T @ right)


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1), rows.dtype))
