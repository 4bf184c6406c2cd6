"""Tokenize full texts using a vocabulary file from the `tokenizers` library.

Token ids are passed between steps as one binary value per text (little-endian uint32), which
Spark can slice, concatenate and checksum without processing each element.
"""

import os
import string
import zlib
from array import array
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from feedgauge.llm.batches import annotate, pack_binary_array, unpack_binary_array
from feedgauge.llm.words import translate_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
# Each Python worker caches the ids of up to this many short chunks, using about 60 MB.
CACHED_CHUNKS = 1_000_000
CACHED_CHUNK_BYTES = 32
CACHE_SLOTS = 1 << 22
CHUNKS_PER_CALL = 256
PLAIN_WORD = r"^[ \n]\p{L}+$"
# How byte-level vocabularies represent a word's leading space or newline.
WHITESPACE_TOKENS = ("Ġ", "Ċ")
# UTF-8 lead bytes that never start a whitespace character. C2, E1, E2 and E3 can start one.
IS_NON_SPACE_BYTE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
# Lookup table of the one- and two-byte characters that are letters, and remain so when lowercased.
IS_LETTER = np.array([chr(code).lower().isalpha() for code in range(0x800)])
PUNCTUATION = string.punctuation.replace("'", "")
PROBE_TEXT = (
    "In the end.\nIt's one of  the, e.g. 1,024...\n\nÉté  ok., \nof the\tend.) A\r\nb "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def tokenize(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Add a binary `ids` column with the token ids of `text`, followed by `end_id` if given.

    Null text is treated as empty. No special tokens are added; those that appear in a text are
    encoded as their ids unless `specials_as_text` is set.
    """
    make_encoder = encoder_factory(
        documents.sparkSession, tokenizer_path, end_id, specials_as_text
    )

    def make_step():
        encoder = make_encoder()
        return lambda texts: [encoder.encode(texts)]

    return annotate(documents, "ids binary", make_step)


def encoder_factory(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int | None,
    specials_as_text: bool = False,
) -> Callable[[], "ChunkEncoder"]:
    """Return a factory that creates encoders inside tasks.

    The vocabulary is broadcast, so executors don't need access to the file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer_json = spark.sparkContext.broadcast(file.read())
    # Each worker reuses its copy of a broadcast across tasks, so this cache lasts for the job.
    cache = spark.sparkContext.broadcast({})
    return lambda: ChunkEncoder(
        tokenizer_json.value, end_id, specials_as_text, cache.value
    )


def list_crc32(ids: Column) -> Column:
    """Compute the CRC-32 of an integer array, matching `crc32` of the same ids in binary form."""

    @arrow_udf("long")
    def checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().view(TOKEN_ID_DTYPE)
        offsets = id_lists.offsets.to_pylist()
        return pa.array(
            (zlib.crc32(values[start:stop]) for start, stop in pairwise(offsets)),
            pa.int64(),
        )

    return checksums(ids)


class ChunkEncoder:
    """Caching encoder that matches the library's output but tokenizes each distinct word once.

    Texts are split where word-based pre-tokenizers always split: before a word's leading space,
    and between a letter and `PUNCTUATION`. If a probe text shows that the tokenizer's tokens cross
    these boundaries, the encoder falls back to tokenizing whole texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        end_id: int | None = None,
        specials_as_text: bool = False,
        cache: dict | None = None,
    ):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = specials_as_text
        self._ending = np.array(
            [] if end_id is None else [end_id], TOKEN_ID_DTYPE
        ).tobytes()
        self._memory = {} if cache is None else cache
        if not self._memory:
            # Each hash slot holds the row index of one chunk. Free slots point to an empty chunk.
            empty_chunk = pa.array([b""])
            self._memory.update(
                chunks=empty_chunk,
                ids=empty_chunk,
                rows=np.zeros(CACHE_SLOTS, np.int32),
            )
        self._suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._at_word_edge = self._edge_tokens()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # The space before an added token stays in the same chunk as the preceding whitespace.
        self._begins_word = IS_NON_SPACE_BYTE & ~np.isin(
            np.arange(256), [token.encode()[0] for token in added_tokens]
        )
        delimiters = sorted(set(PUNCTUATION).difference(*added_tokens))
        self._ends_word = bytes(chr(byte) in delimiters for byte in range(256))
        delimiter_samples = (f" a{delimiter}b é{delimiter}" for delimiter in delimiters)
        probe = pa.array(
            ["".join([*delimiter_samples, PROBE_TEXT, *added_tokens]).encode()]
        )
        self.cuts_texts = self._encode(probe, in_chunks=True) == self._one_by_one(probe)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of its token ids, followed by the end id if set."""
        return pc.binary_join_element_wise(
            self._encode(texts, self.cuts_texts), self._ending, b""
        )

    def _encode(self, texts: pa.Array, in_chunks: bool) -> pa.Array:
        data, text_offsets = unpack_binary_array(texts)
        boundaries = (
            self._word_cuts(data) if in_chunks else np.zeros(len(data) + 1, bool)
        )
        # Ignore boundaries at a text's last byte, where the lookahead reads into the next text.
        boundaries[text_offsets - 1] = False
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        chunks = pack_binary_array(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack_binary_array(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return pack_binary_array(
            ids, id_offsets[np.searchsorted(boundaries, text_offsets)]
        )

    def _word_cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        current_bytes, next_bytes = data[:-1], data[1:]
        space_positions = np.flatnonzero(
            (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        )
        is_boundary[space_positions[self._begins_word[next_bytes[space_positions]]]] = (
            True
        )
        before_punctuation = np.flatnonzero(
            translate_bytes(next_bytes, self._ends_word).view(bool)
        )
        is_boundary[
            before_punctuation[_is_letter_end(data, before_punctuation)] + 1
        ] = True
        return is_boundary

    def _ids_of(self, distinct_chunks: pa.Array) -> pa.Array:
        hashes = map(zlib.crc32, distinct_chunks.to_numpy(zero_copy_only=False))
        slots = np.fromiter(hashes, np.int64, len(distinct_chunks)) % CACHE_SLOTS
        rows = self._memory["rows"][slots]
        is_cached = np.array(
            pc.equal(self._memory["chunks"].take(rows), distinct_chunks)
        )
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        new_ids = self._learn(new_chunks := distinct_chunks.take(misses))
        self._remember(slots[misses], chunks=new_chunks, ids=new_ids)
        return _interleave(
            [self._memory["ids"].take(rows[hits]), new_ids], [hits, misses]
        )

    def _remember(self, slots: np.ndarray, **new: pa.Array) -> None:
        """Cache short chunks in free slots. Nothing is evicted, as frequent words appear early."""
        cache, cache_size = self._memory, len(self._memory["chunks"])
        is_short = pc.binary_length(new["chunks"]).to_numpy() <= CACHED_CHUNK_BYTES
        insert_rows = np.flatnonzero(is_short & (cache["rows"][slots] == 0))[
            : CACHED_CHUNKS - cache_size
        ]
        if len(insert_rows):
            cache |= {
                key: pa.concat_arrays([cache[key], new[key].take(insert_rows)])
                for key in new
            }
            cache["rows"][slots[insert_rows]] = cache_size + np.arange(len(insert_rows))

    def _learn(self, chunks: pa.Array) -> pa.Array:
        is_word = np.array(
            pc.match_substring_regex(chunks.view(pa.string()), PLAIN_WORD)
        )
        parts = [chunks[:0]]
        positions = [np.flatnonzero(is_word), np.flatnonzero(~is_word)]
        for group, encode in zip(
            map(chunks.take, positions), (self._in_a_row, self._one_by_one)
        ):
            batch_starts = range(0, len(group), CHUNKS_PER_CALL)
            parts += [
                encode(group.slice(start, CHUNKS_PER_CALL)) for start in batch_starts
            ]
        return _interleave(parts, positions)

    def _one_by_one(self, chunks: pa.Array) -> pa.Array:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array(
            [array("I", encoding.ids).tobytes() for encoding in encodings], pa.binary()
        )

    def _in_a_row(self, words: pa.Array) -> pa.Array:
        """Encode words as one concatenated text, which is twice as fast.

        Falls back to encoding each word separately if the tokens don't mark the word boundaries.
        """
        data, offsets = unpack_binary_array(words)
        ids = unpack_binary_array(
            self._one_by_one(pack_binary_array(data, offsets[[0, -1]]))
        )[0].view(TOKEN_ID_DTYPE)
        boundaries = np.flatnonzero(self._at_word_edge[ids])
        if len(boundaries) != len(words):
            return self._one_by_one(words)
        return pack_binary_array(
            ids,
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
        )

    def _edge_tokens(self) -> np.ndarray:
        """Return a mask of word-final tokens, or word-initial ones if word ends aren't marked."""
        vocabulary = self._tokenizer.get_vocab()
        is_boundary = np.zeros(max(vocabulary.values()) + 1, bool)
        is_boundary[list(vocabulary.values())] = [
            (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(WHITESPACE_TOKENS)
            )
            for token in vocabulary
        ]
        return is_boundary


def _interleave(parts: list[pa.Array], positions: list[np.ndarray]) -> pa.Array:
    return pa.concat_arrays(parts).take(
        np.argsort(np.concatenate(positions), kind="stable")
    )


def _is_letter_end(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return whether each position is the last byte of a letter (see `IS_LETTER`)."""
    lead_byte = data[positions - 1].astype(np.int32)
    last_byte = data[positions]
    two_byte_code = np.where(
        lead_byte >> 5 == 0b110, (lead_byte & 0x1F) << 6 | last_byte & 0x3F, 0
    )
    return IS_LETTER[np.where(last_byte < 0x80, last_byte, two_byte_code)]
