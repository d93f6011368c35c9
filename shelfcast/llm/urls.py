"""Parse URLs and match them against block and allow rules, using built-in Spark functions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    when,
)

from shelfcast.llm.expressions import lower_ascii, make_struct

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class Rule:
    """Blocks or allows URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    block: bool

    def __str__(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text between the first ``://`` and the next ``/``, ``?`` or ``#``; empty if none."""
    return lower_ascii(coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 1), lit("")))


def extract_path(url: Column) -> Column:
    """Return the path without the query or fragment, or an empty string if the URL is null or lacks ``://``."""
    return coalesce(regexp_extract(url, HOST_AND_PATH_PATTERN, 2), lit(""))


def match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``name`` and ``block`` flag of the longest matching rule, or null. Blocking rules win ties."""
    matches = [lit(None).cast("struct<name: string, block: boolean>")]
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), not rule.block, str(rule))
    ):
        host_matches = concat(lit("."), host).endswith(f".{rule.host.lower()}")
        matches.append(
            when(
                host_matches & path.startswith(rule.path),
                make_struct(name=str(rule), block=rule.block),
            )
        )
    return coalesce(*matches)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it lacks a scheme or host.

    Lowercases the scheme and host, and strips angle brackets, user info, the host's trailing dot, the default port,
    the fragment and tracking parameters. An empty path becomes ``/``, and the remaining query parameters are sorted.
    """
    pattern = r"\A\s*<?([A-Za-z][A-Za-z0-9+.-]*)://(?:[^/?#]*@)?([^/?#>\s]+)([^?#>\s]*)\??([^#>\s]*)"
    scheme, host, path, query = (
        regexp_extract(url, pattern, group) for group in range(1, 5)
    )
    origin = regexp_replace(
        lower_ascii(concat(scheme, lit("://"), host)), r"\.(:\d*)?\z", "$1"
    )
    origin = regexp_replace(origin, r"\A(?:(http:.*):80|(https:.*):443)\z", "$1$2")
    query_params = F.filter(
        split(query, "&"),
        lambda param: ~param.rlike(r"\A(?:\z|utm_|(?:gclid|fbclid)=)"),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(origin, when(path == "", "/").otherwise(path)), query),
    )
