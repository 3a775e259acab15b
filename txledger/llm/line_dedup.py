"""Remove passages that repeat earlier ones, word by word.

A passage is any run of `min_words` words; lines and the amount of white space
do not matter. Of the half-passage runs within each passage, the one with the
smallest hash is its print, so equal passages always share one wherever they
stand. Neighbouring passages with the same print form a stretch. Stretches that
equal an earlier one go whole; where the stretches of a print differ, the first
of each kind are compared passage by passage, so no repeated one is missed."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txledger.llm.byte_text import _INVERSE, _MULTIPLIER, mixed, portions, powers, span_hashes, utf8, words
from txledger.session import checkpointed

_U64 = np.uint64
TEXT_KEY = ["doc_id", "text_hash"]
SLOTS, _BITS = 1 << 25, 1 << 15  # 4 MB of bits, in rows of 4 KB


def maybe_among(keys: DataFrame) -> Column:
    """Whether a row's doc_id and text_hash may be among the `keys`, a stored
    table: false only if they are not. Keeps rows that match nothing out of a
    shuffle. Each key sets one of SLOTS bits, whatever the number of keys, and
    the bits reach the executors as one constant of at most 4 MB."""
    slot = F.pmod(F.xxhash64(*TEXT_KEY), F.lit(SLOTS))
    rows = keys.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / _BITS).alias("row")).agg(F.bitmap_construct_agg(F.col("slot") % _BITS).alias("bits"))
    bits = np.zeros((SLOTS // _BITS, _BITS // 8), np.uint8)
    for r in rows.collect():
        bits[r["row"]] = np.frombuffer(r["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())

    @F.pandas_udf("boolean")
    def is_set(slot: pd.Series) -> pd.Series:
        slot = slot.to_numpy()
        return pd.Series((shared.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool))

    return F.coalesce(is_set(slot), F.lit(False))


def run_hashes(hashes: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from the first and after-last index of runs of `hashes` to a
    hash of each run, equal for equal runs wherever they stand."""
    sums = np.concatenate([np.zeros(1, _U64), np.cumsum(hashes * powers(_MULTIPLIER, len(hashes)))])
    inverse = powers(_INVERSE, len(hashes) + 1)
    return lambda first, after: mixed((sums[after] - sums[first]) * inverse[first] + (after - first).astype(_U64))


def stretches(hashes: np.ndarray, ranges: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of each stretch: its print, the hash of all its words, the index of its
    first word, and the number of passages that start in it."""
    unit = -(-min_words // 2)
    if len(hashes) < min_words:
        return np.zeros(0, _U64), np.zeros(0, _U64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    run, units = run_hashes(hashes), np.arange(len(hashes) - unit + 1)
    prints = run(units, units + unit)
    best, width = units, 1
    while width <= min_words - unit:  # the first smallest of `width` neighbours
        step = min(width, min_words - unit + 1 - width)
        left, right = best[:-step], best[step:]
        best = np.where(prints[right] < prints[left], right, left)
        width += step
    text_end = np.repeat(ranges[1:], np.diff(ranges))[: len(best)]
    at = np.flatnonzero(np.arange(len(best)) + min_words <= text_end)
    best = best[at]
    opens = np.flatnonzero(np.diff(best, prepend=-1))
    first, passages = at[opens], np.diff(opens, append=len(at))
    return prints[best[opens]], run(first, first + passages + min_words - 1), first, passages


def without_words(text: bytes, starts: np.ndarray, ends: np.ndarray, runs: list[tuple[int, int]]) -> bytes:
    """The text without some runs of its words (first, after last). Lines that
    lose all their words go with their line break."""
    left, at = [], 0
    for first, after in runs:
        before, behind = int(ends[first - 1]) if first else 0, int(starts[after]) if after < len(starts) else len(text)
        low, high = int(starts[first]), int(ends[after - 1])
        opens, closes = text.rfind(b"\n", before, low), text.find(b"\n", high, behind)
        line_start, line_end = opens >= 0 or not first, closes >= 0 or after == len(starts)
        if line_start and line_end:
            low, high = (opens + 1, closes + 1) if closes >= 0 else (max(opens, 0), len(text))
        elif line_end:
            low, high = before, closes if closes >= 0 else len(text)
        else:
            high = behind
        left.append(text[at:low])
        at = high
    return b"".join([*left, text[at:]])


def repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, text_hash and repeats (first word and number of neighbouring
    passages) of texts with passages of `min_words` words that also stand in a
    smaller doc_id, or earlier in the text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            starts, ends, ranges = words(data, bounds)
            prints, hashes, first, passages = stretches(span_hashes(data, starts, ends), ranges, min_words)
            edges = np.searchsorted(first, ranges)
            first = first - np.repeat(ranges[:-1], np.diff(edges))
            lists = (prints.view(np.int64), hashes.view(np.int64), first.astype(np.int32), passages.astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), *(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(x)) for x in lists)],
                ["doc_id", "text_hash", "print", "hash", "first", "passages"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every passage of the given stretches by itself."""
        for batch in portions(batches, "text", 1 << 20):
            data, bounds = utf8(batch.column("text"))
            starts, ends, ranges = words(data, bounds)
            given, rows = batch.column("stretches").flatten(), pc.list_parent_indices(batch.column("stretches")).to_numpy()
            first, passages = (pc.struct_field(given, name).to_numpy().astype(np.int64) for name in ("first", "passages"))
            rows, before = np.repeat(rows, passages), np.cumsum(passages) - passages
            first = np.repeat(first - before, passages) + np.arange(passages.sum())
            at = first + ranges[rows]
            hashes = run_hashes(span_hashes(data, starts, ends))(at, at + min_words)
            edges = pa.array(np.searchsorted(rows, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = (pa.ListArray.from_arrays(edges, pa.array(x)) for x in (hashes.view(np.int64), first.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *lists], ["doc_id", "text_hash", "hash", "first"])

    text, spot = TEXT_KEY, F.struct("doc_id", "text_hash", "first")
    repeated = lambda places, sources: places.join(sources, "hash").where(spot > F.struct(*(f"source.{c}" for c in (*text, "first"))))
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    lists = texts.mapInArrow(read, "doc_id long, text_hash long, print array<long>, hash array<long>, first array<int>, passages array<int>")
    known = checkpointed(lists).select(*text, F.inline(F.arrays_zip("print", "hash", "first", "passages")))
    # A stored side leaves the join free to split a print that many documents hold.
    shared = checkpointed(known.groupBy("print").count().where("count > 1").select("print"))
    found = checkpointed(known.join(shared, "print"))
    kinds = found.groupBy("print", "hash").agg(F.min(F.struct(*text, "first", "passages")).alias("source"), F.count("*").alias("copies"))
    whole = repeated(found, kinds.where("copies > 1").select("hash", "source"))

    several = kinds.groupBy("print").count().where("count > 1").select("print")
    differing = checkpointed(kinds.join(several, "print").select("source.*").groupBy(*text).agg(F.collect_set(F.struct("first", "passages")).alias("stretches")))
    named = texts.withColumn("maybe", maybe_among(differing)).where("maybe").drop("maybe")
    singles = checkpointed(named.join(differing, text).mapInArrow(single, "doc_id long, text_hash long, hash array<long>, first array<int>"))
    singles = singles.select(*text, F.inline(F.arrays_zip("hash", "first"))).withColumn("passages", F.lit(1))
    earliest = singles.groupBy("hash").agg(F.min(spot).alias("source"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    later = whole.select(*text, "first", "passages").union(repeated(singles, earliest).select(*text, "first", "passages"))
    return later.groupBy(*text).agg(F.collect_set(F.struct("first", "passages")).alias("repeats"))


def _deleted(docs: DataFrame, min_words: int) -> DataFrame:
    """The documents with repeated passages deleted and one more column, the
    number of words deleted. Columns go by their places, so they may have any
    names. Only texts that may hold a repeated passage are shuffled."""
    place, width = {name: i for i, name in enumerate(docs.columns)}, len(docs.columns)
    repeats = checkpointed(repeated_passages(docs, min_words))
    names = [f"c{i}" for i in range(width)]
    rows = docs.toDF(*names)
    doc_id, text = F.col(f"c{place['doc_id']}"), F.col(f"c{place['text']}")
    keyed = rows.withColumns({"doc_id": doc_id.cast("long"), "text_hash": F.xxhash64(text)})
    marked = keyed.withColumn("maybe", maybe_among(repeats))
    clean = marked.where("not maybe").select(*names, F.lit(0).cast("long").alias("removed"))
    joined = marked.where("maybe").join(repeats, TEXT_KEY, "left").select(*names, "repeats")

    def delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, names[place["text"]]):
            removed = np.zeros(batch.num_rows, np.int64)
            rows = np.flatnonzero(batch.column("repeats").is_valid().to_numpy(zero_copy_only=False))
            columns = batch.columns[:-1]
            if len(rows):
                texts = columns[place["text"]].to_pylist()
                data, bounds = utf8(columns[place["text"]].take(pa.array(rows)))
                starts, ends, ranges = words(data, bounds)
                for i, row in enumerate(rows):
                    own, runs = slice(ranges[i], ranges[i + 1]), []
                    for first, passages in sorted((r["first"], r["passages"]) for r in batch.column("repeats")[int(row)].as_py()):
                        after = first + passages + min_words - 1
                        if runs and first <= runs[-1][1]:
                            runs[-1] = runs[-1][0], max(after, runs[-1][1])
                        else:
                            runs.append((first, after))
                    removed[row] = sum(after - first for first, after in runs)
                    texts[row] = without_words(data[bounds[i]: bounds[i + 1]].tobytes(), starts[own] - bounds[i], ends[own] - bounds[i], runs).decode()
                columns[place["text"]] = pa.array(texts, columns[place["text"]].type)
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, "removed"])

    kinds = ", ".join(f"{name} {f.dataType.simpleString()}" for name, f in zip(names, docs.schema))
    return clean.union(joined.mapInArrow(delete, f"{kinds}, removed long"))


def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """All documents with repeated passages deleted from `text`, and
    removed_words, which replaces an input column of that name. The copy in the
    smallest doc_id stays. Null and empty texts, and rows without a doc_id, are
    returned as they are; rows that share a doc_id count as one document if
    their texts are equal, and otherwise as documents of their own. Other
    columns are kept."""
    docs = docs.drop("removed_words")
    return _deleted(docs, min_words).toDF(*docs.columns, "removed_words")


def documents_left(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with repeated passages deleted, in their own columns;
    those that held nothing else are left out."""
    rows = _deleted(docs, min_words)
    text = F.col(rows.columns[docs.columns.index("text")])
    return rows.where((F.col("removed") == 0) | text.rlike(r"[^\s]")).drop("removed").toDF(*docs.columns)
