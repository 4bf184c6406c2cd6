"""Near-duplicate clustering with an exact n-gram Jaccard self-join.

This is the grouped prefix join of Bouros, Ge and Mamoulis (VLDB 2012), with the length and
position filters of Xiao, Wang, Lin and Yu (WWW 2008). With shingles ordered by ascending
frequency, the prefixes of two similar sets must overlap. Sets with the same size and prefix form
a group, pairs of groups are filtered, and the members of the remaining pairs are verified.

A cluster of n near-duplicates would have n^2 edges, but n - 1 are enough to connect it. The join
therefore first tries one pivot per prefix shingle, and then every remaining candidate pair that is
not yet connected. No pair that could change a cluster is skipped.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    ifnull,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from feedgauge.llm.batches import run_start_mask
from feedgauge.llm.components import connected_components
from feedgauge.llm.corpus import (
    MAX_DOC_ID,
    CorpusStats,
    checkpoint_and_release_shuffles,
    compute_corpus_stats,
)
from feedgauge.llm.repeats import (
    HashedBatch,
    Occurrences,
    find_repeats,
    build_locations,
)
from feedgauge.llm.words import HASH_BASES, CASELESS, Words
from feedgauge.operators.joins import salted_join


def near_duplicate_classes(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Add `n_shingles` and `component_id`, the smallest `doc_id` in the connected component.

    Each document is a set of n-grams of `shingle_words` words, split on ASCII whitespace and with
    A-Z lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hashes.
    Two documents are connected if their Jaccard similarity is at least `threshold`.

    Returns every row; the new columns replace any of the same name. A null or blank text has no
    shingles and matches nothing. Rows that share an id are each compared by their own text.
    Null ids sort last, so `component_id` is null only if every id in the cluster is null.
    Texts are never truncated, and empty input gives an empty result.
    """
    stats = compute_corpus_stats(documents)
    clusters = _cluster_documents(documents, stats, shingle_words, threshold)
    df = documents.drop("n_shingles", "component_id")
    df = df.select(stats.key.alias("key"), struct("*").alias("row"))
    return df.join(clusters, "key").select(
        "row.*",
        col("size").cast("long").alias("n_shingles"),
        ifnull(nullif("first.id", lit(MAX_DOC_ID)), "row.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each `near_duplicate_classes` cluster, unchanged."""
    stats = compute_corpus_stats(documents)
    clusters = _cluster_documents(documents, stats, shingle_words, threshold)
    df = documents.select(stats.key.alias("key"), struct("*").alias("row"))
    deduped = df.join(clusters.filter(col("key") != col("first")), "key", "left_anti")
    return (
        deduped if stats.ids_are_unique else deduped.dropDuplicates(["key"])
    ).select("row.*")


def _cluster_documents(
    documents: DataFrame, stats: CorpusStats, shingle_words: int, threshold: float
) -> DataFrame:
    """Return each document's `key`, set `size` and the smallest key in its cluster (`first`)."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word or more, and the threshold must lie in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    profiles = checkpoint_and_release_shuffles(
        _build_shingle_profiles(documents, stats, shingle_words, min_similarity)
    )
    sets = checkpoint_and_release_shuffles(_deduplicate_sets(profiles))
    roots = _cluster_sets(
        sets,
        checkpoint_and_release_shuffles(_compute_prefixes(sets, min_similarity)),
        min_similarity,
    )

    labelled = checkpoint_and_release_shuffles(
        _with_root(sets.select("node", "content", "key"), roots)
    )
    min_keys = checkpoint_and_release_shuffles(
        labelled.groupBy("root").agg(F.min("key").alias("first"))
    )
    clusters = labelled.join(min_keys, "root").select("content", "first")
    candidates = profiles.filter(col("content").isNotNull()).join(clusters, "content")
    singletons = profiles.filter(col("content").isNull()).withColumn(
        "first", col("key")
    )
    return candidates.select("key", "size", "first").union(
        singletons.select("key", "size", "first")
    )


def _build_shingle_profiles(
    documents: DataFrame, stats: CorpusStats, shingle_words: int, least: Fraction
) -> DataFrame:
    """Return each document's `key`, set `size` and the shingles `shared` with other documents.

    Only shared shingles can be in an intersection. Most documents have too few to reach the
    threshold and are pruned here with a null `content`. For the rest, `content` is a fingerprint
    that is equal for equal sets.
    """

    def hash_shingles(batch: pa.RecordBatch) -> HashedBatch:
        rows, hashes = _shingle_sets(Words(batch["text"], CASELESS), shingle_words)
        sizes = np.bincount(rows, minlength=len(batch))
        # Emit each document's set size negated, so that it sorts before the document's shingles.
        size_locations = build_locations(batch, np.arange(len(batch)), -sizes)
        size_records = Occurrences(np.zeros(len(batch), np.uint64), size_locations)
        return HashedBatch(
            Occurrences(hashes, build_locations(batch, rows, 0)), hashes, size_records
        )

    def collect_shared_shingles(
        occurrences: Occurrences, bounds: np.ndarray
    ) -> dict[str, pa.Array]:
        shared = np.delete(occurrences.hashes, bounds[:-1]).view(np.int64)
        offsets = (bounds - np.arange(len(bounds))).astype(np.int32)
        sizes = pa.array(-occurrences.places["tag"][bounds[:-1]])
        return {"size": sizes, "shared": pa.ListArray.from_arrays(offsets, shared)}

    fields = "size int, shared array<long>"
    repeats = find_repeats(
        documents,
        stats,
        hash_shingles,
        collect_shared_shingles,
        fields,
        later_only=False,
    )
    size, n_shared = col("size"), F.size("shared")
    is_candidate = (size > 0) & _ratio_at_least(n_shared, size, least)
    discriminator = when(n_shared < size, col("key"))
    fingerprint_parts = (
        xxhash64(lit(seed), "shared", discriminator) for seed in (0, 1)
    )
    fingerprint = when(is_candidate, struct(*fingerprint_parts)).alias("content")
    return repeats.select(
        "key", "size", when(is_candidate, col("shared")).alias("shared"), fingerprint
    )


def _shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each distinct shingle in each text."""
    rows, starts = words.windows(length)
    short_rows = np.flatnonzero((words.counts > 0) & (words.counts < length))
    rows = np.append(rows, short_rows)
    starts = np.append(starts, words.bounds[short_rows])
    stops = np.minimum(starts + length, words.bounds[rows + 1])
    hashes = words.rabin_karp(starts, stops)
    dedup_keys = hashes + rows.astype(np.uint64) * np.uint64(HASH_BASES[1])
    order = np.argsort(dedup_keys)
    is_first = np.zeros(len(order), bool)
    is_first[order] = run_start_mask(dedup_keys[order], rows[order])
    return rows[is_first], hashes[is_first]


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Deduplicate the candidate shingle sets and assign each a unique `node` id."""
    candidates = profiles.filter(col("content").isNotNull())
    sets = candidates.groupBy("content", "size").agg(
        F.min("key").alias("key"), first("shared").alias("shared")
    )
    # Sort first so that a retried task assigns the same ids.
    return sets.sortWithinPartitions("key").withColumn(
        "node", monotonically_increasing_id()
    )


def _compute_prefixes(sets: DataFrame, least: Fraction) -> DataFrame:
    """Compute each set's `prefix` and `group`.

    `skipped` counts the shingles unique to the set, which are ordered before the prefix.
    """
    shingles = sets.select("node", "size", explode("shared").alias("shingle"))
    counts = checkpoint_and_release_shuffles(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    with_counts = salted_join(shingles, counts, ["shingle"], counts)
    sorted_sets = with_counts.groupBy("node", "size").agg(
        rarest_first.alias("shingles")
    )

    min_overlap = expr(
        f"(bigint(size) * {least.numerator} + {least.denominator - 1}) div {least.denominator}"
    )
    prefix_length = (F.size("shingles") - min_overlap + 1).cast("int")
    prefixes = sorted_sets.filter(prefix_length > 0).select(
        "node",
        "size",
        (col("size") - F.size("shingles")).alias("skipped"),
        F.slice("shingles", 1, prefix_length).alias("prefix"),
    )
    return prefixes.withColumn("group", xxhash64("size", "skipped", "prefix"))


def _cluster_sets(sets: DataFrame, members: DataFrame, least: Fraction) -> DataFrame:
    """Return the connected components of the sets' similarity graph as (node, root) rows."""
    groups = members.groupBy("group", "size", "skipped", "prefix").agg(
        F.min("node").alias("head")
    )
    groups = checkpoint_and_release_shuffles(groups)
    pivots = (
        _select_pivots(_build_postings(groups), least)
        .union(groups.select("group", "head"))
        .distinct()
    )
    pivot_pairs = (
        members.select("group", "node")
        .join(checkpoint_and_release_shuffles(pivots), "group")
        .select("node", "head")
    )
    roots = connected_components(_verified(pivot_pairs, sets, least))
    extra_edges = checkpoint_and_release_shuffles(
        _verified(_unconnected_pairs(_with_root(members, roots), least), sets, least)
    )
    return (
        roots
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(roots))
    )


def _build_postings(groups: DataFrame) -> DataFrame:
    """Explode prefixes to one row per `shingle`; `rest` counts the set's shingles from it onward."""
    exploded = groups.select("*", posexplode("prefix").alias("place", "shingle"))
    n_remaining = col("size") - col("skipped") - col("place")
    return exploded.withColumn("rest", n_remaining).drop("prefix", "skipped", "place")


def _select_pivots(postings: DataFrame, least: Fraction) -> DataFrame:
    """Pair each `group` with the `head` of its pivots.

    A shingle's pivot is the group with the fewest rarer shingles, which is likely the original.
    """
    rank = struct((col("size") - col("rest")).alias("rarer"), "head", "size", "rest")
    pivots = postings.groupBy("shingle").agg(
        F.min(rank).alias("other"), F.count("*").alias("n")
    )
    pairs = postings.join(
        checkpoint_and_release_shuffles(pivots.filter(col("n") > 1)), "shingle"
    )
    return pairs.filter(_passes_candidate_filters(least)).select("group", "other.head")


def _unconnected_pairs(members: DataFrame, least: Fraction) -> DataFrame:
    """Return all pairs of sets with different roots whose groups pass the candidate filters.

    A cell is the subset of a group that shares a root. For each shingle, the most frequent root is
    left off the probe side, since the other roots' probes find it. Probes are first joined to the
    distinct (size, rest) buckets, so cells that fail the filters are never paired and the work for
    a skewed shingle is split up.
    """
    members = checkpoint_and_release_shuffles(
        members.withColumn("cell", struct("group", "root"))
    )
    postings = _build_postings(
        members.select("cell", "size", "skipped", "prefix").distinct()
    )
    bucket = struct("size", "rest").alias("other")

    root_counts = postings.groupBy("shingle", "cell.root").count()
    top_root = F.max(struct("count", "root"))["root"].alias("leader")
    top_roots = root_counts.groupBy("shingle").agg(
        top_root, F.count("*").alias("roots")
    )
    postings = checkpoint_and_release_shuffles(
        postings.join(
            checkpoint_and_release_shuffles(top_roots.filter(col("roots") > 1)),
            "shingle",
        )
    )

    probes = postings.filter(col("cell.root") != col("leader"))
    buckets = checkpoint_and_release_shuffles(
        postings.select("shingle", bucket).distinct()
    )
    probe_side = probes.join(buckets, "shingle").filter(
        _passes_candidate_filters(least)
    )
    index_side = postings.select("shingle", bucket, col("cell").alias("partner"))
    matches = probe_side.join(index_side, ["shingle", "other"])
    matches = matches.filter(col("cell.root") != col("partner.root"))
    cell_pairs = matches.select(
        F.least("cell", "partner"), greatest("cell", "partner")
    ).distinct()

    nodes = members.select("cell", "node")
    expanded = cell_pairs.toDF("cell", "partner").join(nodes, "cell")
    return expanded.join(nodes.toDF("partner", "mate"), "partner").select(
        "node", "mate"
    )


def _verified(pairs: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    """Return the node pairs whose sets meet the Jaccard threshold."""
    pairs = pairs.toDF("a", "b").filter(col("a") != col("b"))
    pairs = (
        pairs.select(F.least("a", "b"), greatest("a", "b")).distinct().toDF("a", "b")
    )
    node_sets = sets.select("node", struct("size", "shared"))
    joined = pairs.join(node_sets.toDF("a", "x"), "a").join(
        node_sets.toDF("b", "y"), "b"
    )
    overlap = F.size(array_intersect("x.shared", "y.shared"))
    return joined.filter(
        _meets_jaccard_threshold(overlap, col("x.size") + col("y.size"), least)
    ).select("a", "b")


def _with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _passes_candidate_filters(least: Fraction) -> Column:
    """Apply the length and position filters: enough shingles must remain from the first match on."""
    return _meets_jaccard_threshold(
        F.least("rest", "other.rest"), col("size") + col("other.size"), least
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, least: Fraction
) -> Column:
    return _ratio_at_least(overlap, size_sum, least / (1 + least))


def _ratio_at_least(count: Column, total: Column, min_ratio: Fraction) -> Column:
    return (
        count.cast("long") * min_ratio.denominator
        >= total.cast("long") * min_ratio.numerator
    )
