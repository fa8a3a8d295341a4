"""Token ids of a corpus in blocks: one id array, and document bounds in Elias-Fano code.

A dataset is a Parquet folder with one row for each block of documents in ascending id order:
``file`` and ``block`` give the order of the blocks, ``ids`` the token ids of all documents one after
the other (little-endian, two or four bytes each), ``bounds`` where each document ends, ``start`` the
ids of the file before the block. A reader finds a document's ids by selecting two bounds, without a
table of 64-bit offsets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidewater.llm.parcels import partitions, source
from tidewater.llm.texts import NULL_ID, chunks
from tidewater.llm.tokens import ENCODED_BYTES, Spaces, encoder

#: Numbers between two of which the place is stored.
STRIDE = 256
#: Files of which the first token's number is sent to every executor; beyond that they are joined.
SENT_FILES = 1 << 19
BLOCK_TOKENS = 1 << 20
_BLOCK = pa.schema([("file", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()),
                    ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary()), ("bounds", pa.binary())])
_BLOCK_SQL = "file int, block int, doc_ids array<long>, width int, start long, n_tokens long, ids binary, bounds binary"


class EliasFano:
    """A sequence of ascending numbers in about 2 + log2(largest / count) bits each.

    The lower bits of each number are stored as they are. The upper bits set one bit each, at
    upper + index, so that the place of the i-th set bit gives the i-th number's upper bits. The
    place of every ``STRIDE``-th set bit is stored too, so a number is found without the ones before.
    """

    def __init__(self, count: int, low_bits: int, samples: np.ndarray, low: np.ndarray, high: np.ndarray):
        self.count, self.low_bits, self.samples, self.low, self.high = count, low_bits, samples, low, high

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        values, n = values.astype(np.uint64), len(values)
        low_bits = max(0, int(int(values[-1]) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64) & np.uint64(1)).astype(np.uint8)
        ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, ones[::STRIDE].astype("<u4"), np.packbits(low.ravel(), bitorder="little"), np.packbits(high, bitorder="little"))

    def to_bytes(self) -> bytes:
        head = np.array([self.count, self.low_bits, len(self.low)], "<u4")
        return b"".join(part.tobytes() for part in (head, self.samples, self.low, self.high))

    @classmethod
    def from_bytes(cls, body: bytes) -> EliasFano:
        count, low_bits, size = (int(x) for x in np.frombuffer(body, "<u4", 3))
        samples = np.frombuffer(body, "<u4", -(-count // STRIDE), 12)
        low = 12 + samples.nbytes
        return cls(count, low_bits, samples, np.frombuffer(body[low:low + size], np.uint8), np.frombuffer(body[low + size:], np.uint8))

    def select(self, first: int, count: int) -> np.ndarray:
        """``count`` numbers from index ``first`` on, found from the nearest stored place."""
        if not 0 <= first <= first + count <= self.count:
            raise IndexError(first)
        if not count:
            return np.zeros(0, np.int64)
        skipped, at = first % STRIDE, int(self.samples[first // STRIDE])
        byte, ones, seen = at >> 3, [], 0
        while seen < skipped + count:
            found = byte * 8 + np.flatnonzero(np.unpackbits(self.high[byte:byte + STRIDE], bitorder="little"))
            ones.append(found[found >= at])
            seen, byte = seen + len(ones[-1]), byte + STRIDE
        index = np.arange(first, first + count)
        return (np.concatenate(ones)[skipped:skipped + count] - index << self.low_bits) + self._low(index)

    def _low(self, index: np.ndarray) -> np.ndarray:
        bit = index[:, None] * self.low_bits + np.arange(self.low_bits)
        return ((self.low[bit >> 3] >> (bit & 7) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)

    def __getitem__(self, index: int) -> int:
        return int(self.select(index, 1)[0])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaces: Spaces = "kept",
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids in ascending document order.

    ``tokenizer`` is the content of a tokenizers file. A null text is empty and gets only the end
    id; null ids come first. Rows that repeat an id follow each other. Files follow ranges of ids,
    so a hot source or long documents only make more blocks.
    """
    ordered = source(docs, id_column, text_column).repartitionByRange(partitions(docs), "id").sortWithinPartitions("id")
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)
    ordered.mapInArrow(partial(_blocks, tokenizer=sent, end_id=end_id, spaces=spaces), _BLOCK_SQL) \
        .write.option("compression", "zstd").parquet(path)


def _blocks(batches: Iterable[pa.RecordBatch], tokenizer, end_id: int, spaces: Spaces) -> Iterator[pa.RecordBatch]:
    own, number, start = encoder(tokenizer.value, spaces), 0, 0
    kind = np.dtype("<u2") if max(own.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16 else np.dtype("<u4")

    def block(held: list) -> pa.RecordBatch:
        docs, ids, counts = (np.concatenate(c) for c in zip(*held))
        body = {"file": TaskContext.get().partitionId(), "block": number, "doc_ids": docs, "width": kind.itemsize,
                "start": start, "n_tokens": len(ids), "ids": ids.astype(kind).tobytes(), "bounds": EliasFano.of(np.cumsum(counts)).to_bytes()}
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(body.values(), _BLOCK)], schema=_BLOCK)

    held, size = [], 0
    for c in chunks(batches, ENCODED_BYTES):
        ids, counts = own.encode(c)
        held.append((c.ids, np.insert(ids, np.cumsum(counts), end_id), counts + 1))
        size += len(held[-1][1])
        if size >= BLOCK_TOKENS:
            yield block(held)
            held, size, number, start = [], 0, number + 1, start + size
    if held:
        yield block(held)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a dataset: doc_id, start (ids of all documents before it) and ids.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """
    blocks = spark.read.schema(_BLOCK_SQL).parquet(path)
    sizes = blocks.groupBy("file").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("file_start"))
    if len(blocks.inputFiles()) <= SENT_FILES:
        files = F.broadcast(files)
    return blocks.join(files, "file").select((F.col("file_start") + F.col("start")).alias("start"), "doc_ids", "width", "ids", "bounds") \
        .mapInArrow(_documents, "doc_id long, start long, ids binary")


def _documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for i in range(b.num_rows):
            start, docs, width, body, bounds = (c[i] for c in b.columns)
            ends, kind = EliasFano.from_bytes(bounds.as_py()), np.dtype(f"<u{width.as_py()}")
            ids, last = np.frombuffer(body.as_buffer(), kind), 0
            for at in range(0, ends.count, STRIDE):
                found = docs.values[at:at + STRIDE]
                places = np.append(last, ends.select(at, len(found)))
                last = int(places[-1])
                yield pa.RecordBatch.from_arrays([
                    pc.if_else(pc.equal(found, int(NULL_ID)), None, found), pa.array(places[:-1] + start.as_py()),
                    pa.array([ids[x:y].astype("<u4").tobytes() for x, y in zip(places, places[1:])], pa.binary())], ["doc_id", "start", "ids"])
