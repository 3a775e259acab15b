"""Token files: entropy-coded token ids with an index of documents.

A file is a sequence of records: magic (4 bytes), size of the body (8), body,
CRC-32 of the body (4), line break. A table record holds the token frequencies
shared by the block records after it. A block holds whole documents, coded by
a range asymmetric numeral system in many interleaved lanes; numpy codes one
token of every lane at a time. Blocks decode independently, and from any of
the checkpoints within them. All numbers are little-endian."""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txledger.llm.byte_text import portions, utf8
from txledger.llm.packing import with_end
from txledger.llm.tokens import encoder, tokenizer_json
from txledger.session import checkpointed

TABLE, BLOCK = b"TXLT", b"TXLB"
BROADCAST_FILES = 100_000  # a folder of more files has its index joined by a shuffle
SCALE_BITS = 18  # frequencies sum to 2 ** 18
LOWEST = np.uint64(1 << 31)  # states lie in 2 ** 31 .. 2 ** 63, refilled by 32 bits
_32 = np.uint64(32)
_BITS = np.uint64(SCALE_BITS)


class FrequencyTable:
    """Frequencies of the tokens that occur, scaled to a power of two."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols, self.frequencies = symbols.astype(np.uint32), frequencies.astype(np.uint64)
        self.begins = np.cumsum(self.frequencies) - self.frequencies
        self.of_slot = np.repeat(np.arange(len(symbols), dtype=np.int32), frequencies.astype(np.int64))

    @classmethod
    def of(cls, ids: np.ndarray) -> "FrequencyTable":
        counts = np.bincount(ids)
        symbols = np.flatnonzero(counts)
        counts = counts[symbols]
        if len(symbols) > 1 << SCALE_BITS:
            raise ValueError("more distinct tokens than frequency slots")
        scaled = np.maximum(1, counts * (1 << SCALE_BITS) // counts.sum())
        while (over := int(scaled.sum()) - (1 << SCALE_BITS)) > 0:  # rare tokens were rounded up
            spare = scaled - 1
            scaled -= np.minimum(spare, -(-spare * over // spare.sum()))
        scaled[np.argmax(scaled)] += -over
        return cls(symbols, scaled)

    def body(self) -> bytes:
        return self.symbols.astype("<u4").tobytes() + self.frequencies.astype("<u4").tobytes()

    @classmethod
    def read(cls, body: bytes) -> "FrequencyTable":
        values = np.frombuffer(body, "<u4")
        return cls(values[: len(values) // 2], values[len(values) // 2:])


def encode(ids: np.ndarray, table: FrequencyTable, lanes: int = 1024, checkpoint_steps: int = 256) -> bytes:
    """Code ids in `lanes` interleaved lanes (fewer for short inputs)."""
    lanes = max(1, min(lanes, len(ids) // 128))
    steps = -(-len(ids) // lanes)
    symbols = np.zeros(steps * lanes, np.int64)
    symbols[: len(ids)] = np.searchsorted(table.symbols, ids)
    symbols = symbols.reshape(steps, lanes)
    state, words, written, points = np.full(lanes, LOWEST), [], 0, []
    for step in range(steps - 1, -1, -1):
        frequency = table.frequencies[symbols[step]]
        full = state >= frequency << np.uint64(63 - SCALE_BITS)
        words.append(state[full].astype(np.uint32))
        written += len(words[-1])
        state = np.where(full, state >> _32, state)
        whole, rest = np.divmod(state, frequency)
        state = (whole << _BITS) + rest + table.begins[symbols[step]]
        if step % checkpoint_steps == 0:
            points.append((step, written, state))
    stream = np.concatenate([np.zeros(0, np.uint32), *words[::-1]]).astype("<u4")
    head = struct.pack("<QIII", len(ids), lanes, checkpoint_steps, len(points))
    return head + b"".join(struct.pack("<Q", written - w) + s.astype("<u8").tobytes() for _, w, s in points[::-1]) + stream.tobytes()


def decode(code: bytes, table: FrequencyTable, checkpoint: int = 0) -> np.ndarray:
    """The ids from a checkpoint on (0: all of them)."""
    count, lanes, every, points = struct.unpack_from("<QIII", code)
    if not count:
        return np.zeros(0, np.uint32)
    at = 20 + checkpoint * (8 + 8 * lanes)
    position, = struct.unpack_from("<Q", code, at)
    state = np.frombuffer(code, "<u8", lanes, at + 8).astype(np.uint64)
    words = np.frombuffer(code, "<u4", offset=20 + points * (8 + 8 * lanes)).astype(np.uint64)
    first, steps = checkpoint * every, -(-count // lanes)
    out = np.empty((steps - first, lanes), np.int32)
    # Words are taken after each step; a checkpoint's position is that of its own first step.
    for step in range(steps - first):
        slot = state & np.uint64((1 << SCALE_BITS) - 1)
        symbol = out[step] = table.of_slot[slot.astype(np.int64)]
        state = table.frequencies[symbol] * (state >> _BITS) + slot - table.begins[symbol]
        low = np.flatnonzero(state < LOWEST)
        state[low] = state[low] << _32 | words[position: position + len(low)]
        position += len(low)
    return table.symbols[out.ravel()[: count - first * lanes]]


def record(magic: bytes, body: bytes) -> bytes:
    return magic + struct.pack("<Q", len(body)) + body + struct.pack("<I", zlib.crc32(body))


def records(content: bytes) -> Iterator[tuple[bytes, bytes]]:
    """Magic and body of each record of a file, with its checksum verified."""
    view, at = memoryview(content), 0
    while at < len(view):
        size, = struct.unpack_from("<Q", view, at + 4)
        body = view[at + 12: at + 12 + size]
        if zlib.crc32(body) != struct.unpack_from("<I", view, at + 12 + size)[0]:
            raise ValueError(f"damaged record at byte {at} of a token file")
        yield bytes(view[at: at + 4]), body
        at += size + 17


def block(doc_ids: list[int | None], counts: np.ndarray, ids: np.ndarray, table: FrequencyTable) -> bytes:
    """A block record: number of documents, which of them have an id, their
    ids and token counts, and the coded tokens."""
    known = np.array([x is not None for x in doc_ids], np.uint8)
    numbers = np.array([x or 0 for x in doc_ids], "<i8")
    return record(BLOCK, struct.pack("<Q", len(doc_ids)) + known.tobytes() + numbers.tobytes() + counts.astype("<u8").tobytes() + encode(ids, table))


def _index(body: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    count, = struct.unpack_from("<Q", body)
    return (np.frombuffer(body, np.uint8, count, 8), np.frombuffer(body, "<i8", count, 8 + count),
            np.frombuffer(body, "<u8", count, 8 + 9 * count).astype(np.int64), 8 + 17 * count)


def write_tokens(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 0,
                 file_bytes: int = 32 << 20, table_ids: int = 4 << 20, block_ids: int = 1 << 18, special_text: bool = False) -> None:
    """Write all documents' token ids to a new folder in ascending doc_id order.

    Takes `doc_id` (an integer; null sorts first) and `text` (null: empty);
    other columns are left out; repeated rows are each written. Each document
    ends with `end_id`. A file takes about `file_bytes` of text; a frequency
    table serves about `table_ids` ids, which bounds a task's memory."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def coded(held: list[tuple[list, np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        table = FrequencyTable.of(np.concatenate([ids for _, _, ids in held]))
        yield pa.RecordBatch.from_pydict({"record": pa.array([record(TABLE, table.body())], pa.binary())})
        for doc_ids, counts, ids in held:
            ends = np.cumsum(counts)
            first = 0
            while first < len(counts):
                before = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, before + block_ids, "right")))
                made = block(doc_ids[first:last], counts[first:last], ids[before: ends[last - 1]], table)
                yield pa.RecordBatch.from_pydict({"record": pa.array([made], pa.binary())})
                first = last

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts, held, total = encoder(definition.value, special_text).encode, [], 0
        for batch in portions(batches, "text", 1 << 20):
            ids, bounds = with_end(*encode_texts(*utf8(batch.column("text"))), end_id)
            held.append((batch.column("doc_id").to_pylist(), np.diff(bounds), ids))
            total += len(ids)
            if total >= table_ids:
                yield from coded(held)
                held, total = [], 0
        if held:
            yield from coded(held)

    ordered = docs.repartitionByRange(max(1, -(-size // file_bytes)), "doc_id").sortWithinPartitions("doc_id", "text")
    made = ordered.mapInArrow(write, "record binary")
    # The text writer appends a line break to each value and changes nothing else.
    made.select(F.col("record").cast("string")).write.mode("errorifexists").text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Decode a folder of token files: doc_id, start (ids of all documents
    before it), n_tokens and ids (unsigned 32-bit) of every document."""
    files = spark.read.format("binaryFile").load(path).where("length > 0").select("path", "content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                blocks = [_index(body) for magic, body in records(content.as_buffer()) if magic == BLOCK]
                known, numbers = blocks[0][0][0], blocks[0][1][0]
                yield pa.RecordBatch.from_pydict({"path": [name], "first_id": pa.array([int(numbers) if known else None], pa.int64()),
                                                  "ids": [int(sum(b[2].sum() for b in blocks))]})

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                table, start = None, 0
                for magic, body in records(content.as_buffer()):
                    if magic == TABLE:
                        table = FrequencyTable.read(body)
                        continue
                    known, numbers, counts, at = _index(body)
                    ids = decode(body[at:], table)
                    edges = np.concatenate([[0], np.cumsum(counts)])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(counts)), pa.array(numbers, pa.int64(), mask=known == 0), pa.array(start + edges[:-1]), pa.array(counts),
                         pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer((edges * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                        ["path", "doc_id", "start", "n_tokens", "ids"])
                    start += int(edges[-1])

    # One row per file: files hold ascending ranges of doc_id.
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = files.mapInArrow(totals, "path string, first_id long, ids long").select(
        "path", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("base"))
    documents = files.mapInArrow(decoded, "path string, doc_id long, start long, n_tokens long, ids binary")
    bases = checkpointed(bases)
    if bases.count() <= BROADCAST_FILES:
        bases = F.broadcast(bases)
    return documents.join(bases, "path").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids")
