"""Read and write a corpus as Huffman-coded token ids, sorted by ascending document id.

    FOLDER/blocks/part-….parquet   independently decodable blocks of whole documents
    FOLDER/index.json              code lengths, checkpoint stride, and the starting token offset of each partition

The index is written last, so a folder without one is incomplete. Parquet serves only as a container for the encoded
bits: it lets Spark commit, retry and split the files on any file system.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from starledger.functions import typed_literal, evaluate_once
from starledger.llm.huffman import HuffmanCode, compute_limited_code_lengths
from starledger.llm.token_ids import ID_TYPE, TextEncoder
from starledger.llm.workers import (
    sizes_to_offsets,
    pack_binary,
    prepare_workers,
    iter_batch_ranges,
    unpack_binary,
)
from starledger.sources.files import Folder
from starledger.sources.scratch import Workspace

INDEX_FILE = "index.json"
BLOCKS_DIR = "blocks"

# `first` is the token offset of a block within its partition.
_BLOCK_SCHEMA = "part long, first long, doc_ids array<long>, doc_tokens array<long>, checkpoints array<long>, bits binary"


def write_token_files(
    docs_df: DataFrame,
    encoder: TextEncoder,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    max_bits: int = 18,
    block_tokens: int = 16_384,
    stride: int = 512,
) -> None:
    """Tokenize all texts and write them to a new folder, using one Huffman code built from corpus-wide token counts.

    Every row is a document, including duplicates. Null ids sort first, and ties on id are broken by a content hash.
    Null and empty texts contain only the end id. A text longer than `block_tokens` gets its own block. Other columns
    are ignored, and empty input produces a folder that reads as empty. `path` must not already exist.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark, path)
    sort_cols = ("doc_id", "content", "row")
    tokenized_df = docs_df.select(
        col(doc_id).cast("long").alias("doc_id"),
        evaluate_once(encoder.ids(spark, text)).alias("ids"),
    )
    with Workspace(spark) as workspace:
        tiebreakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
        tokenized_df = workspace.keep(
            tokenized_df.withColumns(tiebreakers), compression="zstd"
        )
        code = HuffmanCode(
            compute_limited_code_lengths(
                _count_token_ids(tokenized_df, encoder), max_bits
            ),
            stride,
        )
        partitioned_df = tokenized_df.repartitionByRange(
            *sort_cols
        ).sortWithinPartitions(*sort_cols)
        partitioned_df = partitioned_df.select(
            spark_partition_id().alias("part"), "doc_id", "ids"
        )
        _encode_blocks(partitioned_df, encoder.dtype, code, block_tokens).write.parquet(
            folder / BLOCKS_DIR
        )

    block_token_count = aggregate(
        "doc_tokens", lit(0).cast("long"), lambda acc, x: acc + x
    )
    part_sizes = dict(
        _read_blocks(folder).groupBy("part").agg(F.sum(block_token_count)).collect()
    )
    part_starts = accumulate(
        (part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))),
        initial=0,
    )
    index = {
        "code_lengths": code.lengths.tolist(),
        "stride": stride,
        "part_starts": list(part_starts),
    }
    folder.create_text(INDEX_FILE, json.dumps(index))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` as `ID_TYPE`, without a shuffle."""
    prepare_workers(spark)
    folder = Folder(spark, path)
    index = json.loads(folder.read_text(INDEX_FILE))
    broadcast_code = spark.sparkContext.broadcast(
        HuffmanCode(index["code_lengths"], index["stride"])
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_decode_blocks(batch, broadcast_code.value) for batch in batches)

    global_offset = typed_literal(index["part_starts"], "array<long>")[
        col("part").cast("int")
    ] + col("first")
    blocks_df = _read_blocks(folder).withColumn("first", global_offset)
    return blocks_df.mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_blocks(folder: Folder) -> DataFrame:
    return folder.spark.read.schema(_BLOCK_SCHEMA).parquet(folder / BLOCKS_DIR)


def _count_token_ids(tokenized_df: DataFrame, encoder: TextEncoder) -> np.ndarray:
    """Count the occurrences of each token id. Each task, and the final aggregation, emits at most one row per id."""
    dtype, id_limit = encoder.dtype, encoder.id_limit

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            local_counts += np.bincount(
                unpack_binary(batch["ids"], dtype)[0], minlength=id_limit
            )
        yield pa.record_batch(
            {
                "id": np.flatnonzero(local_counts),
                "count": local_counts[local_counts > 0],
            }
        )

    partial_counts_df = tokenized_df.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = (
        partial_counts_df.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(id_limit, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _encode_blocks(
    partitioned_df: DataFrame, dtype: np.dtype, code: HuffmanCode, block_tokens: int
) -> DataFrame:
    broadcast_code = partitioned_df.sparkSession.sparkContext.broadcast(code)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = unpack_binary(batch["ids"], dtype)
            doc_tokens = np.diff(offsets)
            block_ranges = list(iter_batch_ranges(doc_tokens, block_tokens))
            bits, checkpoints = zip(
                *(
                    broadcast_code.value.encode(ids[offsets[start] : offsets[end]])
                    for start, end in block_ranges
                )
            )
            block_row_offsets = np.array(
                [0, *(end for _, end in block_ranges)], np.int32
            )
            yield pa.record_batch(
                {
                    "part": np.full(len(block_ranges), batch["part"][0].as_py()),
                    "first": tokens_written + offsets[block_row_offsets[:-1]],
                    "doc_ids": pa.ListArray.from_arrays(
                        block_row_offsets, batch["doc_id"]
                    ),
                    "doc_tokens": pa.ListArray.from_arrays(
                        block_row_offsets, doc_tokens
                    ),
                    "checkpoints": pa.array(checkpoints),
                    "bits": pa.array(bits),
                }
            )
            tokens_written += len(ids)

    return partitioned_df.mapInArrow(encode_partition, _BLOCK_SCHEMA)


def _decode_blocks(blocks: pa.RecordBatch, code: HuffmanCode) -> pa.RecordBatch:
    bits, byte_offsets = unpack_binary(blocks["bits"], np.uint8)
    doc_tokens, checkpoints = (
        blocks[name].flatten().to_numpy() for name in ("doc_tokens", "checkpoints")
    )
    n_docs, n_checkpoints = (
        blocks[name].value_lengths().to_numpy()
        for name in ("doc_tokens", "checkpoints")
    )
    doc_offsets = sizes_to_offsets(doc_tokens)
    block_offsets = doc_offsets[sizes_to_offsets(n_docs)]
    tokens_per_checkpoint = np.full(len(checkpoints), code.stride)
    tokens_per_checkpoint[np.cumsum(n_checkpoints) - 1] = (
        np.diff(block_offsets) - 1
    ) % code.stride + 1
    ids = code.decode(
        bits,
        checkpoints + np.repeat(8 * byte_offsets[:-1], n_checkpoints),
        tokens_per_checkpoint,
    )
    return pa.record_batch(
        {
            "doc_id": blocks["doc_ids"].flatten(),
            "start": doc_offsets[:-1]
            + np.repeat(blocks["first"].to_numpy() - block_offsets[:-1], n_docs),
            "n_tokens": doc_tokens,
            "ids": pack_binary(ids.astype(ID_TYPE, copy=False), doc_offsets),
        }
    )
