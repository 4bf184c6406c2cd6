"""Vectorised word tokenisation for batches of texts, and Rabin-Karp hashing of word n-grams."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from feedgauge.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)

# Translation tables map each byte to its normalised form, or to a space if it is a word delimiter.
SPACE = ord(" ")
VERBATIM = bytes.maketrans(b"\t\n\v\f\r", b"     ")
CASELESS = VERBATIM.lower()
ALPHANUMERIC = bytes(b if b > 127 or chr(b).isalnum() else SPACE for b in CASELESS)
ALPHABETIC = bytes(b if b > 127 or chr(b).isalpha() else SPACE for b in CASELESS)

# Odd multipliers of two independent polynomial hashes modulo 2^64.
HASH_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)


class Words:
    """A tokenised batch of texts, with words indexed consecutively across the batch.

    Text i contains words `bounds[i]:bounds[i + 1]` and starts at `data[origins[i]]`. Word j has the
    raw bytes `data[starts[j]:stops[j]]` and the normalised form `vocabulary[codes[j]]`.
    """

    def __init__(self, texts: pa.Array, translation_table: bytes):
        self.data, self.origins = concat_with_newlines(texts)
        normalised = translate_bytes(self.data, translation_table)
        is_word_byte = normalised != SPACE
        self.starts, self.stops = find_true_runs(is_word_byte)
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)
        offsets = lengths_to_offsets(self.stops - self.starts)
        encoded = pack_binary_array(
            normalised[is_word_byte], offsets, pa.string()
        ).dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros((len(self.counts), *word_values.shape[1:]))
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            word_values, self.bounds[:-1][has_words], dtype=float
        )
        return sums

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every `length`-gram within a text."""
        text_ids = self.owners()
        starts = np.flatnonzero(
            np.arange(len(text_ids)) + length <= self.bounds[text_ids + 1]
        )
        return text_ids[starts], starts

    def rabin_karp(
        self, starts: np.ndarray, stops: np.ndarray, hash_index: int = 0
    ) -> np.ndarray:
        """Compute a 64-bit hash of each word span `starts[i]:stops[i]`, in constant time per span.

        The hash is the sum of word_hash * base^position. It is computed as the difference of two
        prefix sums, shifted back to position 0 using the modular inverse of the base.
        """
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        digests = (xxhash.xxh3_64_intdigest(word, hash_index) for word in vocab_bytes)
        word_hashes = np.fromiter(digests, np.uint64, len(vocab_bytes))[self.codes]
        base = HASH_BASES[hash_index]
        prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=prefix_sums[1:])
        return (prefix_sums[stops] - prefix_sums[starts]) * _powers(
            pow(base, -1, 2**64), len(word_hashes)
        )[starts]


def concat_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts with a newline after each, returning the bytes and the text offsets."""
    return unpack_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    )


def translate_bytes(data: np.ndarray, translation_table: bytes) -> np.ndarray:
    """Map each byte through a translation table."""
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of True values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def intervals_to_mask(size: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a mask of the positions covered by at least one half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def count_utf8_chars(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Count the characters that start within each half-open range of UTF-8 bytes."""
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    return (
        stops
        - starts
        - (
            np.searchsorted(continuations, stops)
            - np.searchsorted(continuations, starts)
        )
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
