"""SentencePiece encoding (Kudo and Richardson 2018) that tokenizes each distinct word in a corpus only once."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length
from sentencepiece import SentencePieceProcessor

from shelfcast.llm.words import TextBuffer, Texts, rebatch_by_bytes, hash_binary_array
from shelfcast.session import register_pickle_by_value
from shelfcast.sources.folders import make_unique_folder

WHITESPACE_MARKER = "▁"
# Appending this protobuf field to a model disables its normaliser: no character map, dummy prefix or trimming.
NO_NORMALISER = bytes([0x1A, 6, 0x12, 0, 0x18, 0, 0x20, 0])
SHARD_MESSAGE_SCHEMA = "block long, shard long, content binary"
TOKEN_IDS_TYPE = pa.list_(pa.int32())
CHUNKS_PER_CALL = 1 << 14
TEXTS_PER_BATCH = 256
BLOCKS_PER_SHARD = 4
# Spark's default maximum number of buckets per table. Above this many shards, a task processes several sequentially.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class SentencePieceCodec:
    """Encode and decode text with a serialized SentencePiece ``model``, matching the library's output exactly.

    If no piece has a whitespace marker after a non-marker character, tokens cannot cross word boundaries. Texts are
    then split into word chunks, and each distinct chunk in the corpus is tokenized once. For other models each text is
    a single chunk, which is still correct but only saves work on duplicate texts.

    Normalised texts are stored in blocks of about ``block_bytes`` and are never shuffled. Each block deduplicates its
    chunks, hash-partitions them across the shards of the chunk table, and maps the returned token ids back to the
    original chunk positions. The number of shards scales with the corpus size, and only the model is broadcast.
    """

    model: bytes = field(repr=False)
    add_start: bool = False
    add_end: bool = False
    block_bytes: int = 8 << 20
    id: str = "doc_id"
    text: str = "text"

    def __post_init__(self) -> None:
        if any(special_id < 0 for ids in self._frame() for special_id in ids):
            raise ValueError(
                "the model has no id for the start or end that is to be added"
            )

    @classmethod
    def load(cls, path: str | Path, **settings: object) -> SentencePieceCodec:
        """Load a model file on the driver. Executors do not need access to the file."""
        return cls(Path(path).read_bytes(), **settings)

    @property
    def keeps_words_apart(self) -> bool:
        """Whether all of the model's pieces stay within word boundaries."""
        processor = SentencePieceProcessor(model_proto=self.model)
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        return WHITESPACE_MARKER in pieces and not any(
            map(re.compile(f"[^{WHITESPACE_MARKER}]{WHITESPACE_MARKER}").search, pieces)
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return each row's id and the token ``ids`` of its text, without truncation.

        Null text is treated as empty and gets only the configured BOS and EOS ids. Rows with null or duplicate ids are
        preserved. Other columns are ignored, and empty input produces empty output.
        """
        return self._encoded(documents, and_decoded=False)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Compute ``decode(encode(documents))`` using one Python worker per task instead of two."""
        return self._encoded(documents, and_decoded=True)

    def decode(self, encoded: DataFrame, ids: str = "ids") -> DataFrame:
        """Decode the ``ids`` column, adding or overwriting ``decoded``. All rows and other columns are preserved.

        A null array decodes to null. Null and out-of-vocabulary ids are treated as the unknown token.
        """
        register_pickle_by_value()
        model = self.model

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _decode_batches(batches, model)

        return encoded.withColumn("decoded", decode_ids(ids))

    def _encoded(self, documents: DataFrame, and_decoded: bool) -> DataFrame:
        register_pickle_by_value()
        rows = documents.select(col(self.id).alias("id"), col(self.text).alias("text"))
        id_type = rows.schema["id"].dataType.simpleString()
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        (total_bytes,) = rows.agg(F.sum(octet_length("text"))).first()
        num_shards = max(
            math.ceil((total_bytes or 0) / (BLOCKS_PER_SHARD * self.block_bytes)),
            2 * parallelism,
        )
        token_dtype = np.min_scalar_type(
            SentencePieceProcessor(model_proto=self.model).get_piece_size()
        )
        chunk_table = ChunkTable(
            self.model + NO_NORMALISER, self.keeps_words_apart, num_shards, token_dtype
        )

        model = self.model
        id_col = self.id
        special_ids = self._frame()
        normalise = partial(
            _normalise_batches, model=model, block_bytes=self.block_bytes
        )
        blocks = rows.mapInArrow(normalise, f"block long, id {id_type}, text binary")
        num_partitions = min(num_shards, MAX_BUCKETS)
        blocks = _materialize_bucketed(blocks, "block", num_partitions).groupBy("block")
        requests = blocks.applyInArrow(
            lambda block: chunk_table.ask(block), SHARD_MESSAGE_SCHEMA
        )
        responses = (
            requests.repartition(num_partitions, "shard")
            .sortWithinPartitions("shard")
            .mapInArrow(chunk_table.answer, SHARD_MESSAGE_SCHEMA)
        )

        def assemble_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            columns = {
                id_col: block["id"],
                "ids": chunk_table.join(block["text"], block_responses, *special_ids),
            }
            if and_decoded:
                columns["decoded"] = pa.chunked_array(
                    _decode_batches(columns["ids"].chunks, model)
                )
            return pa.table(columns)

        output_schema = (
            f"`{self.id}` {id_type}, ids array<int>" + ", decoded string" * and_decoded
        )
        return blocks.cogroup(responses.groupBy("block")).applyInArrow(
            assemble_block, output_schema
        )

    def _frame(self) -> tuple[list[int], list[int]]:
        """Return the BOS ids to prepend and the EOS ids to append. Each list is empty if disabled."""
        processor = SentencePieceProcessor(model_proto=self.model)
        return [processor.bos_id()] * self.add_start, [
            processor.eos_id()
        ] * self.add_end


class Chunks(NamedTuple):
    """Dictionary-encoded chunks: ``codes[bounds[i]:bounds[i + 1]]`` holds text ``i``'s indices into ``distinct``."""

    distinct: pa.Array
    shards: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ChunkTable:
    """Sharded lookup of token ids for the distinct chunks in normalised text blocks: request, respond, then join.

    Each message between a block and a shard is one row of concatenated chunks or token ids. The ids are serialized as
    ``id_type``, an unsigned type whose maximum value is reserved as a terminator.
    """

    model: bytes = field(repr=False)
    by_word: bool
    shards: int
    id_type: np.dtype

    def chunks_of(self, texts: Texts) -> Chunks:
        """Split texts before each run of whitespace markers. Distinct chunks are sorted by shard, then by bytes."""
        buffer = TextBuffer.of(texts)
        is_start = buffer.run_starts((buffer.data == ord(" ")) & self.by_word)
        is_start[buffer.firsts()] = True
        starts = np.flatnonzero(is_start)
        chunks = (
            TextBuffer(buffer.data, np.append(starts, len(buffer.data)))
            .texts()
            .dictionary_encode()
        )
        shard_ids = (hash_binary_array(chunks.dictionary) % self.shards).astype(
            np.int64
        )
        order = pc.array_sort_indices(chunks.dictionary).to_numpy()
        order = order[np.argsort(shard_ids[order], kind="stable")]
        codes = np.argsort(order).astype(np.int32)[chunks.indices.to_numpy()]
        return Chunks(
            chunks.dictionary.take(order),
            shard_ids[order],
            codes,
            np.searchsorted(starts, buffer.offsets),
        )

    def ask(self, block: pa.Table) -> pa.Table:
        """Build one lookup request for each shard that holds any of the block's chunks."""
        chunks = self.chunks_of(block["text"])
        shard_ids, shard_starts = np.unique(chunks.shards, return_index=True)
        content = _packed(
            *TextBuffer.of(chunks.distinct),
            np.append(shard_starts, len(chunks.distinct)),
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shard_ids)),
                "shard": shard_ids,
                "content": content,
            }
        )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stream responses to requests sorted by shard, caching only the current shard's distinct chunks and ids."""
        processor = SentencePieceProcessor(model_proto=self.model)
        current_shard = None
        for batch in batches:
            for shard in pc.unique(batch["shard"]).to_pylist():
                if shard != current_shard:
                    current_shard = shard
                    cached_chunks = pa.array([], pa.large_binary())
                    cached_ids = pa.array([], TOKEN_IDS_TYPE)
                requests = batch.filter(pc.equal(batch["shard"], shard))
                data, offsets, bounds = _unpack_messages(
                    requests["content"], np.dtype(np.uint8)
                )
                chunks = pa.concat_arrays(
                    [cached_chunks, TextBuffer(data, offsets).texts()]
                ).dictionary_encode()
                cached_ids = pa.concat_arrays(
                    [
                        cached_ids,
                        *_segment(processor, chunks.dictionary[len(cached_chunks) :]),
                    ]
                )
                cached_chunks, ids = chunks.dictionary, cached_ids.take(
                    chunks.indices[len(cached_chunks) :]
                )
                content = _packed(
                    ids.values.to_numpy().astype(self.id_type),
                    ids.offsets.to_numpy(),
                    bounds,
                )
                yield requests.drop_columns("content").append_column("content", content)

    def join(
        self, texts: Texts, responses: pa.Table, start: list[int], end: list[int]
    ) -> pa.ChunkedArray:
        """Assemble each text's token ids between ``start`` and ``end``, matching chunks to responses by position."""
        values, offsets, _ = _unpack_messages(
            responses.sort_by("shard")["content"], self.id_type
        )
        ids_by_code = pa.concat_arrays(
            [_build_list_array(offsets, values), pa.array([start, end], TOKEN_IDS_TYPE)]
        )
        chunks = self.chunks_of(texts)
        special_codes = np.resize(
            [len(ids_by_code) - 2, len(ids_by_code) - 1], 2 * len(texts)
        )
        codes = np.insert(
            chunks.codes, np.repeat(chunks.bounds, 2)[1:-1], special_codes
        )
        text_bounds = chunks.bounds + 2 * np.arange(len(texts) + 1)
        encoded_batches = []
        for batch_start in range(0, len(texts), TEXTS_PER_BATCH):
            bounds = text_bounds[batch_start : batch_start + TEXTS_PER_BATCH + 1]
            ids = ids_by_code.take(codes[bounds[0] : bounds[-1]])
            encoded_batches.append(
                _build_list_array(
                    ids.offsets.to_numpy()[bounds - bounds[0]], ids.values
                )
            )
        return pa.chunked_array(encoded_batches)


def _normalise_batches(
    batches: Iterator[pa.RecordBatch], model: bytes, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Group rows into numbered blocks, apply the model's normaliser and replace whitespace markers with spaces."""
    processor = SentencePieceProcessor(model_proto=model)
    for block_id, block in enumerate(
        rebatch_by_bytes(batches, block_bytes), TaskContext.get().partitionId() << 32
    ):
        raw_texts = (
            text.as_py().decode(errors="replace")
            for text in TextBuffer.of(block["text"]).texts()
        )
        texts = pa.array(
            [
                processor.normalize(text).replace(WHITESPACE_MARKER, " ")
                for text in raw_texts
            ],
            pa.binary(),
        )
        yield from pa.table(
            {"block": np.full(len(block), block_id), "id": block["id"], "text": texts}
        ).to_batches()


def _decode_batches(batches: Iterable[pa.Array], model: bytes) -> Iterator[pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    vocab_size = processor.get_piece_size()
    unk_id = processor.unk_id()

    def decode_row(row: pa.ListScalar) -> str:
        ids = row.values.to_numpy(zero_copy_only=False)
        return processor.decode(
            np.where((ids >= 0) & (ids < vocab_size), ids, unk_id).astype(int).tolist()
        )

    for batch in batches:
        yield pa.array(
            (decode_row(row) if row.is_valid else None for row in batch),
            pa.string(),
            size=len(batch),
        )


def _packed(values: np.ndarray, offsets: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack lists into messages split at ``bounds``, terminating each list with the dtype's maximum (never in UTF-8)."""
    terminated = np.insert(values, offsets[1:], np.iinfo(values.dtype).max)
    return (
        TextBuffer(
            terminated.view(np.uint8), (offsets[bounds] + bounds) * values.itemsize
        )
        .texts()
        .cast(pa.binary())
    )


def _unpack_messages(
    messages: Texts, kind: np.dtype
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Invert ``_packed``, returning the original values, offsets and bounds."""
    data, offsets = TextBuffer.of(messages)
    terminated = data.view(kind)
    ends = np.flatnonzero(terminated == np.iinfo(kind).max)
    bounds = np.searchsorted(ends, offsets // kind.itemsize)
    return (
        np.delete(terminated, ends),
        np.append(0, ends - np.arange(len(ends))),
        bounds,
    )


def _segment(processor: SentencePieceProcessor, chunks: pa.Array) -> Iterator[pa.Array]:
    for start in range(0, len(chunks), CHUNKS_PER_CALL):
        yield pa.array(
            processor.encode(
                chunks[start : start + CHUNKS_PER_CALL].to_pylist(), num_threads=1
            ),
            TOKEN_IDS_TYPE,
        )


def _build_list_array(
    bounds: np.ndarray, values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(bounds, pa.array(values, pa.int32()))


def _materialize_bucketed(df: DataFrame, key: str, num_buckets: int) -> DataFrame:
    """Materialize a DataFrame bucketed by ``key`` so that grouping and joining on that key avoid a shuffle.

    Bucketing requires a catalog entry. It is dropped immediately; the table is external, so its files remain.
    """
    spark = df.sparkSession
    table_name = f"blocks_{uuid.uuid4().hex}"
    writer = (
        df.write.format("parquet")
        .option("compression", "zstd")
        .bucketBy(num_buckets, key)
    )
    make_unique_folder(spark, "blocks").write_temporary(
        lambda path: writer.saveAsTable(table_name, path=path)
    )
    bucketed = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed
