"""Pack token pieces of documents into fixed-length training sequences.

Best-fit decreasing puts each piece, longest first, into the open sequence
with the least room that still holds it. Pieces of equal length are alike to
it, so the decisions depend only on how many pieces there are of each length:
at most `capacity` counts, whatever the size of the corpus. The plan is made
from these counts, and every piece then looks up its place by its rank among
the pieces of its length."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txledger.llm.byte_text import portions, utf8
from txledger.llm.tokens import encoder, tokenizer_json
from txledger.session import checkpointed, run_folder

CAPACITY = 2048


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append the end id to each text's ids."""
    return np.insert(ids, bounds[1:], np.uint32(end_id)), bounds + np.arange(len(bounds))


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None, end_id: int = 0, special_text: bool = False) -> DataFrame:
    """Token ids of every document, cut into pieces that fit a sequence.

    Takes `doc_id` and `text`; other columns are left out. A null or empty text
    has only the end id. A longer document is cut into pieces of `capacity`
    ids, the first of which may be shorter. Returns doc_id, piece (from 0),
    start (ids of the document before it), length and ids (little-endian
    unsigned 32-bit). A special token's string in a text gives that token, or
    with `special_text` ordinary ones."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition.value, special_text).encode
        for batch in portions(batches, "text", 1 << 20):
            ids, bounds = with_end(*encode(*utf8(batch.column("text"))), end_id)
            counts = -(-np.diff(bounds) // capacity)
            rows = np.repeat(np.arange(len(counts)), counts)
            piece = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = np.diff(bounds) - (counts - 1) * capacity
            start = np.where(piece == 0, 0, first[rows] + (piece - 1) * capacity)
            length = np.where(piece == 0, first[rows], capacity)
            edges = np.concatenate([[0], np.cumsum(length)]) * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
                 pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])],
                ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


class OpenRoom:
    """The open sequences by remaining room, with a segment tree that finds the
    least room of at least some size in logarithmic time. Sequences of equal
    room are kept as ranges of their numbers."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = np.zeros(2 * self.leaves, bool)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int, there: bool) -> None:
        node = room + self.leaves
        self.any[node] = there
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] or self.any[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        if room and count:
            self.ranges[room].append((first, count))
            self._mark(room, True)

    def take(self, need: int) -> tuple[int, int, int] | None:
        """Remove and return (room, first, count) of the tightest fit."""
        node = need + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing to its right under this parent
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        first, count = self.ranges[room].pop()
        if not self.ranges[room]:
            self._mark(room, False)
        return room, first, count


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Plan the packing of counts[length] pieces of each length.

    Returns runs of equal pieces, longest first: `rank` of the run's first
    piece among those of its `length`, the run's first `sequence`, how many
    pieces `each` sequence takes, and the first one's `offset` there."""
    room, used, runs = OpenRoom(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            space, first, count = room.take(length) or (capacity, used, -(-left // (capacity // length)))
            if first == used:
                used += count
            each = min(space // length, left)
            filled = min(count, left // each)
            runs.append((length, rank, first, each, capacity - space))
            room.put(space - each * length, first, filled)
            if first + count == used and space == capacity:
                used = first + filled  # no sequence is opened before it is needed
            else:
                room.put(space, first + filled, count - filled)
            rank += filled * each
    return pd.DataFrame(runs, columns=["length", "rank", "sequence", "each", "offset"])


def pack(pieces: DataFrame, capacity: int = CAPACITY, order: tuple[str, ...] = ("doc_id", "piece"), group_rows: int = 20_000) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces that have a `length` from 1 to
    `capacity`; all other columns stay. `pieces` is read twice, so it should be
    a stored table. Repeated rows are each packed. Ranks are taken in groups of
    about `group_rows` pieces, so no length, however common, meets in one task."""
    spark = pieces.sparkSession
    groups = max(1, -(-pieces.count() // group_rows))
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    sizes = dealt.groupBy("length", "_group").count()
    totals = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit_decreasing(totals, capacity)
    base = {length: i << 48 for i, length in enumerate(sorted(totals, reverse=True))}
    plan["key"] = plan["length"].map(base) + plan["rank"] if len(plan) else plan["rank"]
    shared = spark.sparkContext.broadcast((plan, base))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, bases = shared.value
        at = np.searchsorted(runs["key"].to_numpy(), (length.map(bases) + rank).to_numpy(), "right") - 1
        run = runs.iloc[at]
        within = rank.to_numpy() - run["rank"].to_numpy()
        each = run["each"].to_numpy()
        return pd.DataFrame({"sequence_id": run["sequence"].to_numpy() + within // each,
                             "offset": run["offset"].to_numpy() + within % each * length.to_numpy()})

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    ranked = dealt.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_group").orderBy(*order)) - 1)
    placed = ranked.join(starts, ["length", "_group"]).withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents. One row per piece with its place and the checksum of
    its ids, by which a loader finds and verifies them in a token file."""
    pieces = token_pieces(docs, capacity, tokenizer)
    return pack(checkpointed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))), capacity)


def packed_tokens(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents, like `packed_documents`, with the `ids` of each piece:
    a training set that `sequences` reads. Repeated rows are each packed."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "pieces")
    token_pieces(docs, capacity, tokenizer).withColumn("number", F.monotonically_increasing_id()).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    placed = pack(pieces.select("number", "length"), capacity, ("number",)).drop("length")
    return pieces.join(placed, "number").select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


def sequences(packed: DataFrame) -> DataFrame:
    """sequence_id, length and ids (little-endian unsigned 32-bit) of each training
    sequence of `packed_tokens`, its pieces in order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(pieces, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
