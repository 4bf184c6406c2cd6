"""Reconstruct pages that a crawler recorded only as "not modified" WARC revisit records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    get,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    split,
    struct,
    substring_index,
    transform,
    unix_micros,
    when,
)

from feedgauge.llm.corpus import let, checkpoint_and_release_shuffles
from feedgauge.llm.warc import HEADERS_TYPE, canonical_url

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
FULL_STATUSES = (200, 203)
# Hop-by-hop and stored-payload headers, which a 304 can't update (RFC 9111, 3.1 and 3.2).
FIXED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# Regex replacements from obsolete HTTP date formats to the preferred one (RFC 9110, 5.6.7).
OBSOLETE_DATES = {
    r"^(\w{3})\w*, (\d\d)-(\w{3})-([7-9]\d) ": "$1, $2 $3 19$4 ",
    r"^(\w{3})\w*, (\d\d)-(\w{3})-([0-6]\d) ": "$1, $2 $3 20$4 ",
    r"^(\w{3}) (\w{3}) +(\d) (\S+) (\d{4})$": "$1, 0$3 $2 $5 $4 GMT",
    r"^(\w{3}) (\w{3}) (\d\d) (\S+) (\d{4})$": "$1, $3 $2 $5 $4 GMT",
}
MICROSECONDS_PER_BAND = 3_600_000_000


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each not-modified revisit in the `warc` records to its source response.

    The source is the latest full response (status 200 or 203, not truncated) with the same
    canonical URL that was captured strictly earlier. Its validators must match the revisit's, per
    RFC 9111, 4.3.4: the ETags if both have one, otherwise Last-Modified in any of HTTP's three date
    formats. Payload digests with the same algorithm and encoding must also match.

    Returns one row per revisit: `record_id`, `url`, `canonical_url`, `captured_at`, the response's
    `source_id` and `source_captured_at`, and an `outcome` of `resolved`, `validator_mismatch`,
    `unvalidated` (validators exist, but none in common) or `no_earlier_response`. Only resolved
    rows have the response's `status`, `payload` and `headers`, the latter updated by the revisit.

    A record without a valid URL or date matches nothing. Ties on capture time are broken by the
    greatest `record_id`. Duplicate responses count once, and duplicate revisits each get a row.
    Null headers are treated as empty, payloads of any length pass through unchanged, and other
    columns are ignored. Input without revisits gives an empty result.
    """
    record_type = lower("record_type")
    status = col("status")
    is_response = (
        (record_type == "response")
        & status.isin(*FULL_STATUSES)
        & col("truncated").isNull()
    )
    is_not_modified = coalesce(
        col("profile").contains(NOT_MODIFIED_PROFILE), status == 304
    )
    captures = records.filter(
        is_response | ((record_type == "revisit") & is_not_modified)
    ).select(
        canonical_url(col("url")).alias("canonical_url"),
        unix_micros(col("captured_at").cast("timestamp")).alias("time"),
        (record_type == "response").alias("is_response"),
        struct(
            *("record_id", "url", "captured_at", "payload_digest", "status", "payload"),
            coalesce("headers", array().cast(HEADERS_TYPE)).alias("headers"),
        ).alias("record"),
    )
    # Checkpointing fixes the row order, so the generated ids are the same on every read.
    captures = checkpoint_and_release_shuffles(captures).withColumn(
        "serial", monotonically_increasing_id()
    )
    responses = captures.filter("is_response").select(
        "serial", col("record").alias("source")
    )
    revisits = captures.filter(~col("is_response")).drop("serial")
    matched = revisits.join(
        checkpoint_and_release_shuffles(_find_latest_prior_responses(captures)),
        ["canonical_url", "time"],
        "left",
    )
    # Salt unmatched revisits with negative join keys, which match nothing, to avoid null-key skew.
    salted_key = -1 - F.abs(
        F.hash("record.record_id", "canonical_url", "time").cast("long")
    )
    matched = matched.withColumn("serial", coalesce("serial", salted_key))

    revisit, source = col("record"), col("source")
    pairs = matched.join(responses, "serial", "left")
    pairs = pairs.withColumn("outcome", _resolution_status(revisit, source))
    is_resolved = col("outcome") == "resolved"
    return pairs.select(
        *("record.record_id", "record.url", "canonical_url", "record.captured_at"),
        source.record_id.alias("source_id"),
        source.captured_at.alias("source_captured_at"),
        "outcome",
        when(is_resolved, source.status).alias("status"),
        when(is_resolved, _merged(source.headers, revisit.headers)).alias("headers"),
        when(is_resolved, source.payload).alias("payload"),
    )


def _find_latest_prior_responses(captures: DataFrame) -> DataFrame:
    """Return the `serial` of the latest prior response for each URL and time with a revisit.

    Captures are aggregated per timestamp, and each URL's timestamps are sorted only within hourly
    buckets. One row per bucket carries the latest earlier response forward, so no single task
    receives all captures of a frequently crawled URL.
    """
    response = when(col("is_response"), struct("time", "record.record_id", "serial"))
    by_timestamp = captures.dropna(subset=["canonical_url", "time"]).groupBy(
        "canonical_url", "time"
    )
    by_timestamp = by_timestamp.agg(
        F.max(response).alias("response"), F.min("is_response").alias("idle")
    )
    by_timestamp = checkpoint_and_release_shuffles(
        by_timestamp.withColumn("band", expr(f"time div {MICROSECONDS_PER_BAND}"))
    )

    def get_prior_response(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("response").over(window.rowsBetween(Window.unboundedPreceding, -1))

    by_hour = by_timestamp.groupBy("canonical_url", "band").agg(
        F.max("response").alias("response")
    )
    carried_forward = by_hour.withColumn(
        "response", get_prior_response("band", "canonical_url")
    ).dropna()
    # Carried-forward rows have a null time, so they sort first within their hourly bucket.
    timeline = by_timestamp.unionByName(carried_forward, allowMissingColumns=True)
    timeline = timeline.withColumn(
        "serial", get_prior_response("time", "canonical_url", "band")["serial"]
    )
    return timeline.filter(~col("idle")).select("canonical_url", "time", "serial")


def _resolution_status(revisit: Column, source: Column) -> Column:
    def get_header_pair(name: str) -> list[Column]:
        return [
            get(_get_header_values(record.headers, name), 0)
            for record in (revisit, source)
        ]

    (new_etag, old_etag), (new_date, old_date) = get_header_pair(
        "etag"
    ), get_header_pair("last-modified")
    # A weak ETag can validate a stored strong ETag, but not vice versa.
    etags_match = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    digests = [lower(record.payload_digest) for record in (revisit, source)]
    # Crawlers encode digests in base 32 or base 16; the length identifies the encoding.
    digest_formats = [
        concat(substring_index(digest, ":", 1), lit(":"), length(digest))
        for digest in digests
    ]
    digests_match = when(
        digest_formats[0] == digest_formats[1], digests[0] == digests[1]
    )
    dates_match = (new_date == old_date) | (
        _normalise_http_date(new_date) == _normalise_http_date(old_date)
    )
    validators_match = least(coalesce(etags_match, dates_match), digests_match)
    has_no_validators = coalesce(new_etag, old_etag, new_date, old_date).isNull()
    return (
        when(source.isNull(), "no_earlier_response")
        .when(~validators_match, "validator_mismatch")
        .when(validators_match | has_no_validators, "resolved")
        .otherwise("unvalidated")
    )


def _normalise_http_date(date: Column) -> Column:
    for pattern, replacement in OBSOLETE_DATES.items():
        date = regexp_replace(date, pattern, replacement)
    return date


def _merged(stored_headers: Column, new_headers: Column) -> Column:
    """Upsert the updatable new headers, replacing all stored headers of the same name."""
    hop_by_hop_names = split(
        lower(array_join(_get_header_values(new_headers, "connection"), ",")),
        r"\s*,\s*",
    )
    fixed_names = concat(lit(list(FIXED_HEADERS)), hop_by_hop_names)

    def drop_headers(headers: Column, names: Column) -> Column:
        def filter_headers(excluded: Column) -> Column:
            return F.filter(
                headers, lambda header: ~array_contains(excluded, lower(header["name"]))
            )

        return let(names, filter_headers)

    def apply_updates(updates: Column) -> Column:
        names = transform(updates, lambda header: lower(header["name"]))
        return concat(drop_headers(stored_headers, names), updates)

    return let(drop_headers(new_headers, fixed_names), apply_updates)


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]
