"""Spark jobs for encoding documents to token ids and decoding them back to text."""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipwise.llm.bpe.chunks import (
    CHUNK_BYTES,
    chunk_by_content,
    build_repeated_chunk_filter,
)
from clipwise.llm.bpe.codec import Codec
from clipwise.llm.documents import KEY, KEY_TYPE, select_keyed_texts
from clipwise.llm.text.arrays import lengths_to_offsets, to_list_array
from clipwise.llm.text.blocks import map_blocks, prepare_workers
from clipwise.llm.text.sieve import BLOOM_CELLS, might_contain
from clipwise.operators.tables import chunk_duplicate_indices

_ENCODED_SCHEMA = "doc_id long, token_ids array<int>"
_POSITION_SCHEMA = f"{KEY} {KEY_TYPE}, position long"


def encode_documents(
    docs_df: DataFrame,
    codec: Codec,
    chunk_bytes: int = CHUNK_BYTES,
    sieve_cells: int = BLOOM_CELLS,
) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, identical to encoding each text in full.

    Texts are split into content-defined chunks. Duplicate chunks across the table are sorted
    together and encoded once, then each text is reassembled and re-encoded at the boundaries.
    Range partitioning mitigates skew: a chunk that makes up a third of the table is spread over
    several tasks, each of which encodes it once. Texts with no repeated chunks skip the shuffle.

    Null or empty text yields no ids, and duplicate rows are preserved. ``chunk_bytes`` and
    ``sieve_cells`` (the Bloom filter size) affect reuse and shuffle volume, never the result.
    """
    texts_df = select_keyed_texts(docs_df)
    sc = docs_df.sparkSession.sparkContext
    broadcast_codec = sc.broadcast(codec)
    split_segments = partial(
        _split_into_segments,
        sc.broadcast(build_repeated_chunk_filter(texts_df, chunk_bytes, sieve_cells)),
        chunk_bytes,
    )

    def encode_unshared(block: pa.RecordBatch) -> dict:
        unshared_docs = split_segments(block, sharing=False)
        ids = map(broadcast_codec.value.encode, unshared_docs["text"].to_pylist())
        return {
            "doc_id": unshared_docs[KEY].field("doc_id"),
            "token_ids": _to_token_id_array(ids),
        }

    grouped_df = (
        map_blocks(
            texts_df,
            partial(split_segments, sharing=True),
            f"{_POSITION_SCHEMA}, hash long, text string",
        )
        .repartitionByRange("hash", KEY)
        .sortWithinPartitions("hash", "text")
        .mapInArrow(
            partial(_encode_sorted_segments, broadcast_codec),
            f"{_POSITION_SCHEMA}, ids binary",
        )
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_set(F.struct("position", "ids"))).ids.alias(
                "pieces"
            ),
            F.count_if(F.col("position") == 0).alias("repeats"),
        )
    )
    reassembled_df = (
        chunk_duplicate_indices(grouped_df, "repeats", "run")
        .mapInArrow(
            partial(_concat_segments, broadcast_codec),
            f"{_ENCODED_SCHEMA}, run array<long>",
        )
        .withColumn("run", F.explode("run"))
        .drop("run")
    )
    return map_blocks(texts_df, encode_unshared, _ENCODED_SCHEMA).union(reassembled_df)


def decode_documents(encoded_df: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into the ``text`` column, including special tokens.

    Null or empty id lists decode to an empty string, and out-of-vocabulary ids are skipped.
    """
    prepare_workers(encoded_df.sparkSession)
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_df.withColumn("text", decode_udf("token_ids"))


def _split_into_segments(
    sieve: Broadcast, chunk_bytes: int, block: pa.RecordBatch, sharing: bool
) -> dict:
    """Return the segments of texts with repeated chunks if ``sharing``, else of the other texts.

    A segment is either a repeated chunk, according to the Bloom filter ``sieve``, or a maximal run
    of unique chunks.
    """
    chunks = chunk_by_content(block["text"], chunk_bytes)
    is_repeated = might_contain(sieve.value, chunks.hashes)
    doc_offsets = chunks.offsets[:-1]
    is_start = is_repeated | np.roll(is_repeated, 1)
    is_start[doc_offsets] = True
    is_selected = (np.logical_or.reduceat(is_repeated, doc_offsets) == sharing)[
        chunks.owners
    ]
    first_idx = np.flatnonzero(is_start & is_selected)
    last_idx = np.flatnonzero(np.roll(is_start, -1) & is_selected)
    return {
        KEY: block[KEY].take(chunks.owners[first_idx]),
        "position": first_idx - doc_offsets[chunks.owners[first_idx]],
        "hash": chunks.hashes[first_idx].view(np.int64),
        "text": chunks.texts.strings(chunks.starts[first_idx], chunks.ends[last_idx]),
    }


def _encode_sorted_segments(
    codec: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each run of identical segments once, packing the ids in the smallest dtype."""
    previous_text, packed_ids = None, b""
    for batch in batches:
        ids = []
        for text in batch["text"].to_pylist():
            if text != previous_text:
                packed_ids = np.array(
                    codec.value.encode(text), codec.value.id_type
                ).tobytes()
                previous_text = text
            ids.append(packed_ids)
        yield batch.select([KEY, "position"]).append_column(
            "ids", pa.array(ids, pa.binary())
        )


def _concat_segments(
    codec: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    unpack = partial(np.frombuffer, dtype=codec.value.id_type)
    for batch in batches:
        ids = (
            codec.value.join(list(map(unpack, segments)))
            for segments in batch["pieces"].to_pylist()
        )
        columns = [batch[KEY].field("doc_id"), _to_token_id_array(ids), batch["run"]]
        yield pa.record_batch(columns, ["doc_id", "token_ids", "run"])


def _to_token_id_array(id_lists: Iterable[list[int]]) -> pa.Array:
    arrays = [np.fromiter(ids, np.int32, len(ids)) for ids in id_lists]
    values = np.concatenate([np.empty(0, np.int32), *arrays])
    return to_list_array(values, lengths_to_offsets([len(ids) for ids in arrays]))
