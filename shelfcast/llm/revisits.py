"""Resolve the "not modified" revisit records of a web archive (WARC) to their original responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    nullif,
    pmod,
    regexp_replace,
    sequence,
    spark_partition_id,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from shelfcast.llm.expressions import align_key_type, make_struct
from shelfcast.llm.urls import canonical_url
from shelfcast.operators.columns import alias_columns, union_by_name, with_columns_once
from shelfcast.operators.joins import MAX_HOT_KEYS
from shelfcast.sources.folders import materialize

RECORD_SCHEMA = (
    "record_id string, warc_type string, target_uri string, warc_date timestamp_ntz, profile string, "
    "truncated string, payload_digest string, status int, headers array<struct<name: string, value: string>>, "
    "payload binary"
)
NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers a 304 response may update (RFC 9110, section 15.4.5). Headers that describe the stored body never change.
UPDATABLE_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
# Approximate limit on one response's revisits per task, since each revisit expands to a full page.
REVISITS_PER_TASK = 50_000


def resolve_revisits(
    records: DataFrame, updatable_headers: Sequence[str] = UPDATABLE_HEADERS
) -> DataFrame:
    """Join each not-modified revisit to the latest earlier full response for the same canonical URL.

    ``records`` has the columns of ``RECORD_SCHEMA``; others are ignored. A revisit qualifies if it has the not-modified
    profile or status 304. A full response has status 200 and a (possibly empty) payload, and is not truncated. It must
    be strictly earlier than the revisit; timestamp ties are broken by the greatest ``record_id``.

    Returns one row per revisit, including duplicates, with its ``record_id``, ``canonical_url`` and ``warc_date``,
    the ``original_id`` and ``original_date`` of the response, and a ``resolution``:

    - ``resolved``: the strongest shared validator matches. In order of precedence, the validators are the payload
      digest, the ETag (weak comparison) and Last-Modified.
    - ``unverified``: the records have no validator in common.
    - ``mismatch``: the strongest shared validator differs, so the archive lacks the version the server referred to.
    - ``no_original``: there is no such response, or the revisit has no parseable URL or no date.

    ``resolved`` and ``unverified`` rows include the response's ``payload`` and ``headers``, with any
    ``updatable_headers`` overridden by the revisit's values. Both columns are null for other rows. Empty input
    produces empty output.
    """
    warc_type = lower("warc_type")
    status = col("status")
    is_full_response = (
        (warc_type == "response")
        & (status == 200)
        & isnull("truncated")
        & isnotnull("payload")
    )
    is_revisit = (warc_type == "revisit") & (
        col("profile").endswith(NOT_MODIFIED_PROFILE) | (status == 304)
    )
    record_key = struct(
        "warc_date",
        "record_id",
        "target_uri",
        "payload_digest",
        xxhash64("headers").alias("hash"),
    )
    events = {
        "is_response": warc_type == "response",
        "own": make_struct(identity=record_key, headers=coalesce("headers", array())),
        "warc_date": col("warc_date"),
        "url": col("target_uri"),
    }
    events = records.filter(
        is_revisit | (is_full_response & isnotnull("warc_date"))
    ).select(*alias_columns(events))
    events = with_columns_once(events, {"url": canonical_url(col("url"))})
    joined = _join_originals(events.filter(isnotnull("url") | ~col("is_response")))

    revisit = col("own")
    original = col("original")
    joined = joined.withColumn("resolution", _resolution_status(revisit, original))
    is_usable = col("resolution").isin("resolved", "unverified")
    output_columns = {
        "record_id": revisit["identity"]["record_id"],
        "canonical_url": col("url"),
        "warc_date": col("warc_date"),
        "original_id": original["identity"]["record_id"],
        "original_date": original["identity"]["warc_date"],
        "resolution": col("resolution"),
        "headers": when(
            is_usable,
            _merged(original["headers"], revisit["headers"], updatable_headers),
        ),
        "wanted": when(is_usable, original["identity"]),
    }
    resolved = materialize(joined.select(*alias_columns(output_columns)), "revisits")
    return _join_payloads(
        resolved,
        records.filter(is_full_response).select(record_key.alias("wanted"), "payload"),
    )


def _join_originals(events: DataFrame) -> DataFrame:
    """As-of join revisits to their original responses, without payloads.

    Each URL's history is range-partitioned into slices, however long or skewed it is. A slice needs only the latest
    response from the preceding slices, and a URL has at most one slice per partition.
    """
    partitioned = materialize(events, "events").repartitionByRange(
        "url", "warc_date", "is_response", "own"
    )
    partitioned = materialize(
        partitioned.withColumn(
            "slice", make_struct(url=col("url"), number=spark_partition_id())
        ),
        "history",
    )
    response = when(col("is_response"), col("own"))

    preceding_window = (
        Window.partitionBy("slice.url")
        .orderBy("slice.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_per_slice = partitioned.groupBy("slice").agg(F.max(response).alias("last"))
    carried_forward = latest_per_slice.select(
        "slice", F.max("last").over(preceding_window).alias("carried")
    )
    # Revisits sort before responses with the same timestamp.
    running_window = (
        Window.partitionBy("slice")
        .orderBy("warc_date", "is_response")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    joined = partitioned.join(carried_forward, "slice").withColumn(
        "original", coalesce(F.max(response).over(running_window), "carried")
    )
    return joined.filter(~col("is_response"))


def _join_payloads(revisits: DataFrame, payloads: DataFrame) -> DataFrame:
    """Deduplicate payloads and join them to revisits in a single shuffle, since payloads are most of an archive.

    Payloads with many revisits are salted across several tasks. At most ``MAX_HOT_KEYS`` keys are broadcast for this.
    """
    matched = revisits.filter(isnotnull("wanted"))
    num_salts = coalesce("ways", lit(1))
    hot_keys = matched.groupBy("wanted").agg(
        ceil(count("*") / REVISITS_PER_TASK).alias("ways")
    )
    hot_keys = broadcast(
        hot_keys.filter(col("ways") > 1)
        .orderBy(desc("ways"), "wanted")
        .limit(MAX_HOT_KEYS)
    )
    payloads = align_key_type(payloads, revisits, "wanted")
    salted_payloads = payloads.join(hot_keys, "wanted", "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    salted_payloads = salted_payloads.groupBy("wanted", "salt").agg(
        F.max("payload").alias("payload")
    )
    salt = pmod(xxhash64(spark_partition_id(), "record_id", "warc_date"), num_salts)
    joined = (
        matched.join(hot_keys, "wanted", "left")
        .withColumn("salt", salt)
        .join(salted_payloads, ["wanted", "salt"], "left")
    )
    return union_by_name(
        [joined.drop("ways", "salt"), revisits.filter(isnull("wanted"))]
    ).drop("wanted")


def _resolution_status(revisit: Column, original: Column) -> Column:
    def get_validators(record: Column) -> list[Column]:
        etag = regexp_replace(_get_header_value(record["headers"], "etag"), r"\AW/", "")
        return [
            lower(record["identity"]["payload_digest"]),
            etag,
            _get_header_value(record["headers"], "last-modified"),
        ]

    is_match = coalesce(
        *(
            left == right
            for left, right in zip(get_validators(revisit), get_validators(original))
        )
    )
    resolution = (
        when(original.isNull(), "no_original")
        .when(is_match, "resolved")
        .when(~is_match, "mismatch")
    )
    return resolution.otherwise("unverified")


def _get_header_value(headers: Column, name: str) -> Column:
    return nullif(
        trim(
            get(
                F.filter(
                    headers, lambda header: _normalise_header_name(header) == name
                ),
                0,
            )["value"]
        ),
        lit(""),
    )


def _merged(
    original_headers: Column, revisit_headers: Column, updatable_headers: Sequence[str]
) -> Column:
    names = [name.lower() for name in updatable_headers]
    updates = F.filter(
        revisit_headers,
        lambda header: _normalise_header_name(header).isin(names)
        & header["value"].isNotNull(),
    )
    unchanged = F.filter(
        original_headers,
        lambda header: ~array_contains(
            transform(updates, _normalise_header_name), _normalise_header_name(header)
        ),
    )
    return concat(unchanged, updates)


def _normalise_header_name(header: Column) -> Column:
    return lower(trim(header["name"]))
