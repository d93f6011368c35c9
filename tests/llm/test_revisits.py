"""Test WARC revisit resolution against a brute-force search. All captures are synthetic."""

import random
import re
from datetime import datetime, timedelta

from pyspark.sql.functions import lit

from shelfcast.llm import jobs
from shelfcast.llm.revisits import RECORD_SCHEMA, resolve_revisits
from tests.support import get_query_plan, rows, table

REVISIT_PROFILE = "warc/1.1/revisit/server-not-modified"


def make_capture(
    name,
    kind,
    url,
    hour,
    status,
    headers,
    payload=None,
    truncated=None,
    digest=None,
    profile=None,
):
    date = None if hour is None else datetime(2024, 1, 1) + timedelta(hours=hour)
    headers = headers and [{"name": key, "value": value} for key, value in headers]
    return (
        name,
        kind,
        url and f"http://a.test/{url}",
        date,
        profile,
        truncated,
        digest,
        status,
        headers,
        payload,
    )


def make_response(name, url, hour, headers=None, status=200, **overrides):
    return make_capture(
        name,
        "response",
        url,
        hour,
        status,
        headers,
        **{"payload": str(name).encode(), **overrides},
    )


def make_revisit(name, url, hour, headers=None, **overrides):
    return make_capture(
        name,
        "revisit",
        url,
        hour,
        None,
        headers,
        **{"profile": REVISIT_PROFILE, **overrides},
    )


def test_job_matches_brute_force_when_history_spans_many_slices(
    spark, settings, monkeypatch, tmp_path
):
    monkeypatch.setattr("shelfcast.llm.revisits.REVISITS_PER_TASK", 20)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "9",
        }
    )
    rng = random.Random(0)
    urls = ["hot"] * 12 + ["a", "b", "c"]
    responses = [
        make_response(f"r{n:02}", rng.choice(urls), rng.choice([9, 9, 10, 50, 90]))
        for n in range(25)
    ]
    revisits = [
        make_revisit(f"v{n:03}", rng.choice(urls), rng.choice([50, rng.randrange(100)]))
        for n in range(600)
    ]

    def find_original_id(revisit):
        candidates = [
            (response[3], response[0])
            for response in responses
            if response[2] == revisit[2] and response[3] < revisit[3]
        ]
        return max(candidates)[1] if candidates else None

    expected = [
        (
            revisit[0],
            find_original_id(revisit),
            find_original_id(revisit) and find_original_id(revisit).encode(),
        )
        for revisit in revisits
    ]
    table(spark, revisits + responses, RECORD_SCHEMA).write.parquet(
        str(tmp_path / "warc_records.parquet")
    )
    result = jobs.resolved_revisits(spark, str(tmp_path))
    assert rows(result, "record_id", "original_id", "payload") == expected


def test_cache_validators_header_merging_and_edge_case_records(spark):
    original_headers = [
        ("Content-Length", "9"),
        ("ETag", '"1"'),
        ("Vary", "a"),
        ("vary", "b"),
        ("Last-Modified", "Monday"),
    ]
    revisit_headers = [
        ("content-length", "0"),
        ("etag", ' W/"1"'),
        ("VARY", "c"),
        ("Date", "today"),
    ]
    revisit_headers += [(None, "x"), ("Expires", None)]
    large_payload = b"x" * 3_000_000
    records = [
        *[
            make_response(
                "full", "p?utm_source=x", 1, original_headers, digest="sha1:AB"
            )
        ]
        * 2,
        make_response("cut", "p", 2, truncated="length"),
        make_response("error", "p", 3, status=500),
        make_response("no body", "p", 3, payload=None),
        make_response("no date", "p", None),
        make_response("no url", None, 1),
        make_response(None, "long", 1, payload=large_payload),
        make_response("empty", "empty", 1, payload=b""),
        *[make_revisit("by tag", "p#top", 5, revisit_headers)] * 2,
        make_revisit("by time", "p", 5, [("last-modified", "Monday")]),
        make_revisit("by digest", "p", 5, [("ETag", '"2"')], digest="SHA1:ab"),
        make_revisit(
            "other tag", "p", 5, [("ETag", '"2"'), ("Last-Modified", "Monday")]
        ),
        make_revisit("too early", "p", 1),
        make_revisit("undated", "p", None),
        make_revisit("nowhere", None, 5),
        make_revisit(None, "long", 5),
        make_revisit("of empty", "empty", 5),
        make_revisit(
            "another profile",
            "p",
            5,
            profile="warc/1.1/revisit/identical-payload-digest",
        ),
        (None,) * 10,
    ]
    result = resolve_revisits(
        table(spark, records, RECORD_SCHEMA).withColumns(
            {"url": lit(1), "wanted": lit(2)}
        )
    )
    actual = sorted(result.collect(), key=lambda row: row.record_id or "")
    assert [
        (row.record_id, row.resolution, row.original_id, row.payload) for row in actual
    ] == [
        (None, "unverified", None, large_payload),
        ("by digest", "resolved", "full", b"full"),
        *[("by tag", "resolved", "full", b"full")] * 2,
        ("by time", "resolved", "full", b"full"),
        ("nowhere", "no_original", None, None),
        ("of empty", "unverified", "empty", b""),
        ("other tag", "mismatch", "full", None),
        ("too early", "no_original", None, None),
        ("undated", "no_original", None, None),
    ]
    assert (
        actual[2].headers
        == [original_headers[0], original_headers[4], *revisit_headers[1:4]]
        and actual[7].headers is None
    )


def test_payloads_are_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(
        resolve_revisits(
            table(
                spark,
                [make_response("r", "p", 1), make_revisit("v", "p", 2)],
                RECORD_SCHEMA,
            )
        )
    )
    # One shuffle for each side of the last join.
    assert len(re.findall("Exchange hashpartitioning.*salt", plan)) == 2, plan


def test_empty_table(spark):
    assert resolve_revisits(table(spark, [], RECORD_SCHEMA)).collect() == []
