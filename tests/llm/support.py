"""Synthetic text generation and reference implementations for the corpus tests."""

from __future__ import annotations

import random
import re

import duckdb

from tests.support import get_query_plan, table

DOCUMENT_SCHEMA = "doc_id long, text string"
LARGE_TABLE_CONFIG = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SYLLABLES = {
    "en": "th er on an ing the st ou ea wh".split(),
    "de": "sch ein ung ü ä ch keit ver ge ß".split(),
    "el": "κα το μη λο σις να πε ρι δε ου".split(),
}


def generate_text(num_words: int, seed: object, language: str = "en") -> str:
    """Generate random words from the syllables of the given language."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def create_documents_df(spark, texts):
    return table(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def count_shuffles_with_column(df, column: str) -> int:
    """Count the exchanges in a non-adaptive plan that shuffle ``column``, including as a struct field."""

    def count_exchanges(node) -> int:
        children = node.children()
        shuffles_column = (
            node.nodeName() == "Exchange"
            and f"{column}:" in node.schema().catalogString()
        )
        return shuffles_column + sum(
            count_exchanges(children.apply(i)) for i in range(children.size())
        )

    return count_exchanges(df._jdf.queryExecution().executedPlan())


def has_no_python_udfs(df) -> bool:
    return not re.search("Python|Pandas|InArrow", get_query_plan(df))


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def run_on_documents(data_dir: str, sql: str):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()
