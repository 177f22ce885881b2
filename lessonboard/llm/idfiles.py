"""Token-id files of patched frame-of-reference blocks.

A block holds 256 ids. Its smallest id is subtracted, the differences are
packed at the width that fits nine tenths of them, and the rest, whose high
bits do not fit, stand in exception lists. Files are Parquet, written by
Spark's own committer, with one row per segment of some documents:

- ``part``, ``part_start``: the file's place in the order, and the ids of the
  part before this segment;
- ``doc_ids``, ``doc_lengths``: the documents of the segment in order;
- ``n_ids``: ids in the segment, which fill its blocks but for the last one;
- ``low``, ``width``: each block's smallest id and bit width;
- ``block_starts``: where each block begins in ``packed``, in 32-bit words;
- ``packed``: the blocks, in eight interleaved lanes of 32 differences each;
- ``patch_at``, ``patch_value``: exceptions as position in the segment and
  difference.

Documents stand in ascending ``doc_id`` order over all files, null first and
repeated ids in text order. A null or empty text gives the end id alone. An
empty table gives files without rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lessonboard.llm.encoding import share_tokenizer, word_encoder
from lessonboard.llm.words import slices

BLOCK = 256
LANES = 8
FITTING_SHARE = 0.9

FILE_SCHEMA = (
    "part INT, part_start BIGINT, doc_ids ARRAY<BIGINT>, doc_lengths ARRAY<BIGINT>, n_ids BIGINT, "
    "low BINARY, width BINARY, block_starts BINARY, packed BINARY, patch_at BINARY, patch_value BINARY"
)


def _shifts(width: int) -> Iterator[tuple[int, int, int]]:
    """For each of a lane's values: its first word, the shift there, and the bits left over."""
    for i in range(BLOCK // LANES):
        word, shift = divmod(i * width, 32)
        yield word, shift, max(0, shift + width - 32)


def pack(ids: np.ndarray) -> dict[str, np.ndarray]:
    """Packs unsigned 32-bit ids; :func:`unpack` restores them."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.empty(n_blocks * BLOCK, np.uint32)
    values[: len(ids)] = ids
    values[len(ids) :] = ids[-1] if len(ids) else 0
    values = values.reshape(n_blocks, BLOCK)
    low = values.min(axis=1, initial=np.uint32(0xFFFFFFFF))
    values = values - low[:, None]
    rank = int(FITTING_SHARE * (BLOCK - 1))
    fitting = np.partition(values, rank, axis=1)[:, rank]
    width = np.ceil(np.log2(fitting.astype(np.float64) + 1)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(width.astype(np.int64) * LANES)))
    packed = np.zeros(starts[-1], np.uint32)
    over = (values >> np.minimum(width, 31)[:, None]) >> (width == 32)[:, None]
    patch_at = np.flatnonzero(over)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        lanes = (values[at] & np.uint32((1 << w) - 1)).reshape(len(at), -1, LANES)
        out = np.zeros((len(at), w, LANES), np.uint32)
        for i, (word, shift, left) in enumerate(_shifts(w)):
            out[:, word] |= lanes[:, i] << np.uint32(shift)
            if left:
                out[:, word + 1] |= lanes[:, i] >> np.uint32(w - left)
        packed[starts[at][:, None] + np.arange(w * LANES)] = out.reshape(len(at), -1)
    return {
        "low": low, "width": width, "block_starts": starts[:-1].astype(np.uint32), "packed": packed,
        "patch_at": patch_at.astype(np.uint32), "patch_value": values.reshape(-1)[patch_at],
    }


def unpack(blocks: dict[str, np.ndarray], n_ids: int) -> np.ndarray:
    """The ids of :func:`pack`."""
    width, starts = blocks["width"], blocks["block_starts"].astype(np.int64)
    values = np.zeros((len(width), BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        at = np.flatnonzero(width == w)
        words = blocks["packed"][starts[at][:, None] + np.arange(w * LANES)].reshape(len(at), w, LANES)
        lanes = np.empty((len(at), BLOCK // LANES, LANES), np.uint32)
        for i, (word, shift, left) in enumerate(_shifts(w)):
            lanes[:, i] = words[:, word] >> np.uint32(shift)
            if left:
                lanes[:, i] |= words[:, word + 1] << np.uint32(w - left)
        values[at] = lanes.reshape(len(at), BLOCK) & np.uint32((1 << w) - 1)
    flat = values.reshape(-1)
    flat[blocks["patch_at"]] = blocks["patch_value"]
    return (values + blocks["low"][:, None]).reshape(-1)[:n_ids]


_KINDS = {"low": "u4", "width": "u1", "block_starts": "u4", "packed": "u4", "patch_at": "u4", "patch_value": "u4"}


def write_ids(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encodes every whole text and writes the ids to a new folder."""
    tokenizer = share_tokenizer(docs.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = word_encoder(tokenizer), TaskContext.get().partitionId(), 0
        schema = pa.schema(
            [("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
             ("doc_lengths", pa.list_(pa.int64())), ("n_ids", pa.int64()), *((k, pa.binary()) for k in _KINDS)]
        )
        for batch in slices(batches):
            ids, lengths = encoder.encode(batch["text"], end_id)
            row = {
                "part": part, "part_start": done, "doc_ids": batch["doc_id"].to_pylist(),
                "doc_lengths": lengths, "n_ids": len(ids),
            } | {k: v.astype(f"<{_KINDS[k]}").tobytes() for k, v in pack(ids).items()}
            yield pa.RecordBatch.from_pylist([row], schema)
            done += len(ids)

    # The ids come out in order because range partitions are numbered in order.
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    ordered = ordered.sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, FILE_SCHEMA).write.parquet(path)


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, the ids as little-endian binary."""
    return _read(spark, path, "ids BINARY", lambda ids: ids)


def read_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As :func:`read_ids`, with ``ids_crc32`` of that binary instead."""
    return _read(spark, path, "ids_crc32 BIGINT", zlib.crc32)


def _read(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    name = column.split()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                ids = unpack({k: np.frombuffer(row[k], f"<{kind}") for k, kind in _KINDS.items()}, row["n_ids"])
                n = np.array(row["doc_lengths"], np.int64)
                ends = np.cumsum(n)
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(n), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(row["part_start"] + ends - n),
                    "n_tokens": pa.array(n),
                    name: pa.array([value(data[4 * (b - k) : 4 * b]) for k, b in zip(n.tolist(), ends.tolist(), strict=True)]),
                })

    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    rows = files.mapInArrow(run, f"part INT, doc_id BIGINT, start BIGINT, n_tokens BIGINT, {column}")
    # One row per part: its ids, and those of all parts before it.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = files.groupBy(F.col("part").alias("_part")).agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    joined = rows.join(parts, F.col("part") == F.col("_part"))
    return joined.select("doc_id", (F.col("start") + F.col("_before")).alias("start"), "n_tokens", name)
