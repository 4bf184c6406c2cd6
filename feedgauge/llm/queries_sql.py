"""Exact corpus reports in plain DuckDB SQL, comparing words directly rather than by hash."""

from string import ascii_lowercase, ascii_uppercase

_LOWERED = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words"
_LOWERED_WORDS = rf"regexp_extract_all({_LOWERED}, '[^\x20\x09-\x0D]+') AS words"
_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)
# Query template: every {length}-gram (`run`) of `words` in {rows}, with its 1-based `start`.
_NGRAMS = """
SELECT * EXCLUDE (words), list_aggr(words[start : start + length - 1], 'string_agg', ' ') AS run
FROM (
    SELECT *, {length} AS length, unnest(range(1, len(words) - {length} + 2)) AS start
    FROM {rows} WHERE len(words) > 0
)
"""

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS} FROM documents),
repeats AS (
    FROM ({_NGRAMS.format(rows="texts", length=20)})
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + length)) AS place FROM repeats)
        USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

_SHINGLES = _NGRAMS.format(rows="texts", length="least(len(words), 4)")
NEAR_DUPLICATES = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_LOWERED_WORDS} FROM documents),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run FROM ({_SHINGLES}))
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM shingles AS a JOIN shingles AS b USING (run)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM shingles) USING (doc_id) GROUP BY ALL
"""

BENCHMARK_LEAKS = f"""
WITH items AS (SELECT item_id, {_NORMALISED_WORDS} FROM benchmark),
texts AS (SELECT doc_id, {_NORMALISED_WORDS} FROM documents),
wanted AS ({_NGRAMS.format(rows="items", length="least(len(words), 10)")}),
sized AS (SELECT *, unnest((SELECT list(DISTINCT length) FROM wanted)) AS size FROM texts),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(found.start, found.start + size)) AS place
    FROM ({_NGRAMS.format(rows="sized", length="size")}) AS found JOIN wanted USING (run)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""
