"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
import string
import struct
import zlib
from collections import Counter
from itertools import combinations

from tokenizers import Tokenizer

from feedgauge.llm.tokens import resolve_tokenizer_path

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, length):
    return [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]


def shingle_set(words, length):
    return set(ngrams(words, min(length, len(words)))) if words else set()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def crc32(ids):
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def token_ids(tokenizer_name, texts, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def remove_repeated_windows(rows, window_size):
    """Map each (doc_id, text) to the words left after removing previously seen n-grams."""
    seen, words_by_doc = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed_positions = split_words(text), set()
        for start, ngram in enumerate(ngrams(words, window_size)):
            if ngram in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(ngram)
        words_by_doc[doc_id, text] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return words_by_doc


def cluster_near_duplicates(rows, shingle_size, threshold_percent):
    """Return (doc_id, n_shingles, component_id) per row, using all-pairs Jaccard similarity."""
    shingles = [
        shingle_set(
            split_words((text or "").translate(ASCII_LOWERCASE_MAP)), shingle_size
        )
        for _, text in rows
    ]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if (
            min_size
            and 100 * min_size >= threshold_percent * max_size
            and clusters[a] is not clusters[b]
        ):
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                for index in (merged := clusters[a] | clusters[b]):
                    clusters[index] = merged
    ids = ({rows[index][0] for index in cluster} - {None} for cluster in clusters)
    return [
        (row[0], len(s), min(i, default=None)) for row, s, i in zip(rows, shingles, ids)
    ]


def compute_base_measures(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    counts = Counter(windows := ngrams(words, 5))
    repeated_positions = {
        i + k for i, ngram in enumerate(windows) if counts[ngram] > 1 for k in range(5)
    }
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    n_symbols, n_duplicate_lines = len(re.findall(r"[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def normalised_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def leaks(rows, items, window_size):
    """Yield (doc_id, n_words, n_hit, matched benchmark item IDs) for each document."""
    ngram_index = {}
    for item_id, text in items:
        for ngram in shingle_set(normalised_words(text), window_size):
            ngram_index.setdefault(ngram, set()).update(
                [] if item_id is None else [str(item_id)]
            )
    lengths = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = normalised_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(ngrams(words, length)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids)


def assert_contiguous(packed_rows, capacity):
    """Assert that sequences are contiguous from offset 0 and within capacity; return the count."""
    sequence_lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)
