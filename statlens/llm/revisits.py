"""Resolve the "not modified" revisit records of a web archive into full responses.

A crawler that receives a 304 stores a revisit record without a payload. The payload is taken from the latest earlier
full response for the same URL, provided that their validators match, and the 304's headers update the stored ones
(RFC 9111, sections 3.2 and 4.3.4). The as-of join sorts only keys and dates, in slices, so it tolerates skew such as
one URL accounting for a third of all captures. Payloads are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    expr,
    get,
    inline,
    instr,
    least,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
)

from statlens.functions.columns import ColumnLike, column, named_exprs
from statlens.llm.tables import deduplicate_by_key, checkpoint_table
from statlens.operators.joins import salted_join
from statlens.operators.ordering import with_window_measures, running_max
from statlens.operators.sizing import materialize

# Connection-specific headers, which are never part of a stored response.
HOP_BY_HOP_HEADERS = """connection keep-alive proxy-authenticate proxy-authentication-info proxy-authorization proxy-connection
    te trailer transfer-encoding upgrade""".split()
# Headers that describe the stored payload. A response without a payload must not overwrite them.
PAYLOAD_HEADERS = "content-digest content-encoding content-length content-md5 content-range content-type".split()

_URL_PATTERN = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#]+)([^?#]*)\??([^#]*)"
)
_TRACKING_PARAM_PATTERN = r"^(?i:utm_\w*|fbclid|gclid)(=|$)"
_DEFAULT_PORT_PATTERN = r"^(http://.*?)\.?(?::80|:)?$|^(https://.*?)\.?(?::443|:)?$"


def canonical_url(url: ColumnLike) -> Column:
    """Normalize a URL to its canonical form, or return null if it is not an absolute URL.

    The scheme and host are lowercased, and an empty path becomes '/'. User info, default port, fragment and tracking
    parameters are removed, and the remaining query parameters are sorted.
    """
    trimmed = btrim(column(url), lit(" <>"))
    scheme, host, path, query = (
        regexp_extract(trimmed, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    origin = regexp_replace(
        lower(concat(scheme, lit("://"), host)), _DEFAULT_PORT_PATTERN, "$1$2"
    )
    params = sort_array(
        F.filter(
            split(query, "&"),
            lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
        )
    )
    normalized = concat(
        origin, regexp_replace(path, "^$", "/"), lit("?"), array_join(params, "&")
    )
    return when(
        trimmed.rlike(_URL_PATTERN), regexp_replace(normalized, r"^([^?]*)\?$", "$1")
    )


def header(headers: ColumnLike, name: str) -> Column:
    """Return the first value of the header ``name``, which must be lowercase, or null if it is absent."""
    return get(
        F.filter(column(headers), lambda field: lower(field["name"]) == name), 0
    )["value"]


def _parse_headers(block_col: str) -> Column:
    """Parse a header block into (name, value) structs, skipping its first line and unfolding continuation lines."""
    lines = split(regexp_replace(block_col, r"\r\n[ \t]+", " "), "\r\n")

    def parse_field(line: Column) -> Column:
        value = btrim(substr(line, instr(line, ":") + 1), lit(" \t"))
        return struct(
            trim(substring_index(line, ":", 1)).alias("name"), value.alias("value")
        )

    return transform(
        F.filter(lines, lambda line, index: (index > 0) & line.contains(":")),
        parse_field,
    )


def parse_records(raw_df: DataFrame, record: str = "record") -> DataFrame:
    """Parse uncompressed WARC records, one per binary value, into the columns that :func:`resolve_revisits` expects.

    Returns record_id, warc_type, profile, url, date, payload_digest, status, headers and payload. Missing or
    unparseable fields are null; a null or malformed record yields a row of nulls instead of an error. A payload that
    is incomplete or marked as truncated is also null.
    """
    # Latin-1 has one character per byte, so character offsets in the text equal byte offsets in the record.
    df = raw_df.select(column(record).cast("binary").alias("bytes"))
    df = df.withColumn(
        "heads", expr(r"substring_index(decode(bytes, 'ISO-8859-1'), '\r\n\r\n', 2)")
    )
    df = df.withColumn(
        "warc",
        when(col("heads").like("WARC/%"), substring_index("heads", "\r\n\r\n", 1)),
    )
    df = df.withColumn("block", expr("substr(heads, length(warc) + 5)"))
    df = df.withColumns(
        {
            "http": expr("if(startswith(block, 'HTTP/'), block, NULL)"),
            "warc_text": expr(
                "make_valid_utf8(string(substr(bytes, 1, length(warc))))"
            ),
        }
    )
    df = df.withColumn("fields", _parse_headers("warc_text"))
    payload_length = (
        header("fields", "content-length").try_cast("int").cast("bigint")
        - length("http")
        - 4
    )
    df = df.withColumn("length", payload_length.try_cast("int"))
    is_in_bounds = expr("length BETWEEN 0 AND length(bytes) - length(heads) - 4")
    is_complete = is_in_bounds & header("fields", "warc-truncated").isNull()
    return df.select(
        header("fields", "warc-record-id").alias("record_id"),
        header("fields", "warc-type").alias("warc_type"),
        header("fields", "warc-profile").alias("profile"),
        header("fields", "warc-target-uri").alias("url"),
        header("fields", "warc-date").try_cast("timestamp").alias("date"),
        header("fields", "warc-payload-digest").alias("payload_digest"),
        regexp_extract("http", r"^\S+ +(\d{3})", 1).try_cast("int").alias("status"),
        _parse_headers("http").alias("headers"),
        when(is_complete, substr("bytes", length("heads") + 5, "length")).alias(
            "payload"
        ),
    )


def _validators_match(revisit_headers: str, stored_headers: str) -> Column:
    """Check whether a 304's headers validate a stored response; null if the 304 has no validator.

    ETags are compared if the 304 has one: a strong ETag must match the same strong ETag, while a weak one needs only
    the same opaque value. Otherwise Last-Modified is compared.
    """
    etag = header(revisit_headers, "etag")
    stored_etag = header(stored_headers, "etag")
    etag_matches = coalesce(
        (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag)), lit(False)
    )
    last_modified = header(revisit_headers, "last-modified")
    last_modified_matches = last_modified.eqNullSafe(
        header(stored_headers, "last-modified")
    )
    return when(etag.isNotNull(), etag_matches).when(
        last_modified.isNotNull(), last_modified_matches
    )


def _with_merged_headers(pairs_df: DataFrame) -> DataFrame:
    """Add a ``merged`` column: the stored headers, upserted with those that the 304 is allowed to set."""
    connection = "concat_ws(',', filter(headers, field -> lower(field.name) = 'connection').value)"
    protected = concat(
        lit(HOP_BY_HOP_HEADERS + PAYLOAD_HEADERS),
        split(lower(expr(connection)), r"\s*,\s*"),
    )
    updates = "filter(nvl(headers, array()), field -> NOT array_contains(protected, lower(field.name)))"
    unchanged = "filter(nvl(kept_headers, array()), old -> NOT exists(updates, new -> lower(new.name) = lower(old.name)))"
    updates_df = pairs_df.withColumn("protected", protected).withColumn(
        "updates", expr(updates)
    )
    return updates_df.withColumn("merged", expr(f"concat({unchanged}, updates)"))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which has the output schema of :func:`parse_records`.

    A not-modified revisit has the server-not-modified profile or status 304. Its original is the latest strictly
    earlier full response (status 200 with a payload), with ties broken by the greatest record id. Returns record_id,
    url, canonical_url, date, original_id, original_date and ``outcome``, which is one of

    * 'resolved': the validators match, as do the payload digests if both records have one;
    * 'unvalidated': the revisit has neither a validator nor a digest that could confirm the response;
    * 'mismatch': the revisit refers to a version other than the latest earlier one in the archive;
    * 'no_original': there is no earlier full response;
    * 'unplaceable': the revisit's URL or date is null or unparseable.

    Resolved rows also have the merged ``headers`` and the original's ``payload``; both are null for other outcomes.
    Duplicate revisits each produce a row, responses are deduplicated, and other records and columns are ignored.
    Payloads of any size, including empty ones, are returned intact. Empty input returns no rows.
    """
    warc_type = lower("warc_type")
    is_not_modified = (warc_type == "revisit") & (
        col("profile").contains("server-not-modified") | (col("status") == 304)
    )
    is_full_response = (
        (warc_type == "response") & (col("status") == 200) & col("payload").isNotNull()
    )
    capture_hash = xxhash64(
        "record_id", "url", "date", "headers", "payload_digest", "payload"
    )
    # Classify records in a column instead of filtering, because predicate pushdown would repeat the parsing.
    captures_df = records.select(
        *["record_id", "url", "date", "headers", "payload_digest", "payload"],
        when(is_full_response, True).when(is_not_modified, False).alias("is_full"),
        capture_hash.alias("capture"),
    )
    capture_index = materialize(
        captures_df.drop("payload").withColumns(
            {
                "canonical_url": canonical_url("url"),
                "headers": when(~col("is_full"), col("headers")),
            }
        )
    ).where("is_full IS NOT NULL")

    has_url_and_date = "canonical_url IS NOT NULL AND date IS NOT NULL"
    candidate = when(
        expr(f"is_full AND {has_url_and_date}"), struct("date", "record_id", "capture")
    )
    timeline_df = with_window_measures(
        capture_index,
        ["date", "is_full", "capture"],
        "canonical_url",
        latest=running_max(candidate),
    )
    revisits = timeline_df.where("NOT is_full").withColumn(
        "latest", when(expr(has_url_and_date), col("latest"))
    )
    revisits = checkpoint_table(revisits.withColumn("capture", col("latest.capture")))

    original_struct = struct(
        "capture",
        "payload",
        *named_exprs(kept_headers="headers", kept_digest="payload_digest"),
    )
    originals = captures_df.select(inline(when(col("is_full"), array(original_struct))))
    originals = deduplicate_by_key(
        originals, "capture", capture_index.df.where("is_full")
    )
    pairs_df = _with_merged_headers(salted_join(revisits, originals, "capture", "left"))
    is_match = least(
        _validators_match("headers", "kept_headers"),
        col("payload_digest") == col("kept_digest"),
    )
    outcome = f"""CASE WHEN NOT ({has_url_and_date}) THEN 'unplaceable' WHEN latest IS NULL THEN 'no_original'
        WHEN agreed THEN 'resolved' WHEN NOT agreed THEN 'mismatch' ELSE 'unvalidated' END"""
    classified_df = pairs_df.withColumn("agreed", is_match).withColumn(
        "outcome", expr(outcome)
    )
    return classified_df.select(
        *["record_id", "url", "canonical_url", "date"],
        *named_exprs(original_id="latest.record_id", original_date="latest.date"),
        "outcome",
        *named_exprs(
            headers="if(outcome = 'resolved', merged, NULL)",
            payload="if(outcome = 'resolved', payload, NULL)",
        ),
    )
