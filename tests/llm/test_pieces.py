"""Test chunk-table encoding against SentencePiece run on whole texts. All texts are synthetic."""

import hashlib
import io
import os
import pickle
import random
import re
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.serializers import CloudPickleSerializer
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from shelfcast.llm import jobs, pieces
from shelfcast.llm.pieces import ChunkTable, SentencePieceCodec
from shelfcast.llm.tables import read_corpus_table
from tests.llm.support import (
    LARGE_TABLE_CONFIG,
    DOCUMENT_SCHEMA,
    create_documents_df,
    generate_text,
    count_shuffles_with_column,
)
from tests.support import get_query_plan, rows, table

TEXT_FRAGMENTS = [
    " ",
    " ",
    "   ",
    " " * 19,
    "▁",
    "\n",
    "\t",
    "\0",
    "of",
    "the",
    "The",
    "1234",
    "<s>",
    "語",
    "😀",
    "ﬁ",
    "�",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "▁",
    "a",
    " a",
    "a ",
    "a▁ b",
    "x" * 30_000,
    generate_text(20_000, 0, "el"),
]
RANDOM_TEXTS = [
    "".join(random.Random(seed).choices(TEXT_FRAGMENTS, k=30)) for seed in range(150)
]


@pytest.fixture(scope="module")
def model() -> bytes:
    return (Path(os.environ["TOKENIZER_DIR"]) / jobs.PIECE_MODEL).read_bytes()


def test_token_ids_and_decoded_texts_match_sentencepiece(spark, model):
    input_rows = [
        *enumerate([*EDGE_CASE_TEXTS, *RANDOM_TEXTS]),
        *[(None, "of the"), (4, "a")] * 2,
    ]
    documents = table(spark, input_rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(["ids", "id", "block"], lit("x"))
    )
    codec = SentencePieceCodec(model, True, True, block_bytes=2000)
    processor = SentencePieceProcessor(model_proto=model)
    expected = [
        (doc_id, processor.encode(text or "", add_bos=True, add_eos=True))
        for doc_id, text in input_rows
    ]
    expected = Counter(
        (doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in expected
    )
    for result in (codec.decode(codec.encode(documents)), codec.round_trip(documents)):
        assert (
            Counter(
                (doc_id, tuple(ids), text) for doc_id, ids, text in result.collect()
            )
            == expected
        )
    assert codec.keeps_words_apart and spark.catalog.listTables() == []


def test_task_processes_multiple_shards_when_shards_exceed_buckets(
    spark, model, monkeypatch
):
    monkeypatch.setattr(pieces, "MAX_BUCKETS", 3)
    encoded = SentencePieceCodec(model, block_bytes=200).encode(
        create_documents_df(spark, RANDOM_TEXTS)
    )
    assert re.search(r"hashpartitioning\(shard#\d+L, 3\)", get_query_plan(encoded))
    assert rows(encoded) == [
        *enumerate(SentencePieceProcessor(model_proto=model).encode(RANDOM_TEXTS))
    ]


def add_top_priority_piece(model: bytes, piece: str) -> bytes:
    """Return the serialized model with an extra piece that has the highest merge priority."""
    fields = (
        bytes([0x0A, len(piece.encode())])
        + piece.encode()
        + b"\x15"
        + struct.pack("<f", 1.0)
    )
    return model + bytes([0x0A, len(fields)]) + fields


@pytest.mark.parametrize(
    "change, by_word",
    [
        (lambda model: add_top_priority_piece(model, "▁of▁the"), False),
        (lambda model: model + bytes([0x1A, 4, 0x18, 0, 0x20, 1]), True),
    ],
    ids=["a piece across words", "trimming without a dummy prefix"],
)
def test_model_variants_match_sentencepiece(spark, model, change, by_word):
    texts = ["end of the  road ", *RANDOM_TEXTS]
    codec = SentencePieceCodec(change(model))
    expected = SentencePieceProcessor(model_proto=change(model)).encode(texts)
    assert expected[0] != SentencePieceProcessor(model_proto=model).encode(texts[0])
    assert codec.keeps_words_apart == by_word and rows(
        codec.encode(create_documents_df(spark, texts))
    ) == [*enumerate(expected)]


def test_each_distinct_chunk_is_segmented_once(model, monkeypatch):
    original_segment = pieces._segment
    chunk_counts = Counter()

    def segment_spy(processor, chunks):
        chunk_counts.update(chunks.to_pylist())
        return original_segment(processor, chunks)

    monkeypatch.setattr(pieces, "_segment", segment_spy)
    chunk_table = ChunkTable(model, True, 3, np.dtype(np.uint32))
    texts = [f" {generate_text(500, seed)}" for seed in range(8)]
    requests = pa.concat_tables(
        chunk_table.ask(pa.table({"block": [0], "text": [text]})) for text in texts
    )
    list(chunk_table.answer(requests.sort_by("shard").to_batches(5)))
    assert chunk_counts == {
        f" {word}".encode(): 1 for text in texts for word in text.split()
    }


def test_texts_are_never_shuffled(spark, model, settings):
    settings(LARGE_TABLE_CONFIG)
    encoded = SentencePieceCodec(model).encode(create_documents_df(spark, RANDOM_TEXTS))
    assert (
        count_shuffles_with_column(encoded, "text") == 0
        and count_shuffles_with_column(encoded, "content") == 2
    )


def test_executors_do_not_need_shelfcast_installed(spark, model, monkeypatch):
    class RestrictedUnpickler(pickle.Unpickler):
        def find_class(self, module, name):
            assert not module.startswith("shelfcast"), name
            return super().find_class(module, name)

    original_dumps = CloudPickleSerializer.dumps
    payloads = []
    codec = SentencePieceCodec(model)
    monkeypatch.setattr(
        CloudPickleSerializer,
        "dumps",
        lambda *args: payloads.append(original_dumps(*args)) or payloads[-1],
    )
    codec.decode(codec.round_trip(create_documents_df(spark, ["a"])))
    assert (
        len([RestrictedUnpickler(io.BytesIO(payload)).load() for payload in payloads])
        >= 5
    )


def test_decode_handles_edge_case_token_ids(spark, model):
    input_df = table(
        spark,
        list(enumerate([None, [], [2], [None], [-1], [32_000]])),
        "decoded int, ids array<int>",
    )
    unk_text = SentencePieceProcessor(model_proto=model).decode([0])
    assert rows(SentencePieceCodec(model).decode(input_df), "decoded") == [
        (None,),
        ("",),
        ("",),
        *[(unk_text,)] * 3,
    ]


def test_empty_table_and_null_or_empty_texts(spark, model):
    codec = SentencePieceCodec(model, add_end=True)
    assert codec.decode(codec.encode(create_documents_df(spark, []))).collect() == []
    assert rows(codec.encode(create_documents_df(spark, [None, ""]))) == [
        (0, [2]),
        (1, [2]),
    ]


def test_job_digests_match_sentencepiece(spark, model, small_dir):
    processor = SentencePieceProcessor(model_proto=model)
    expected = []
    for doc_id, text in rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = processor.encode(text or "", add_eos=True)
        digest_inputs = " ".join(map(str, ids)), processor.decode(ids)
        expected.append(
            (
                doc_id,
                len(ids),
                *(
                    hashlib.sha256(value.encode()).hexdigest()
                    for value in digest_inputs
                ),
            )
        )
    assert rows(jobs.piece_round_trips(spark, small_dir)) == expected
