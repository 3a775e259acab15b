"""Near-duplicate documents by the word shingles they share.

Documents with equal shingle sets form one class. Classes that agree in a band
of MinHash minima are candidates; connecting these gives groups that hold every
link between their members. Within a group, packed low bits of the minima
estimate the similarity of all pairs, and those that may be links are compared
on their full sets."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txledger.llm.byte_text import LOWER, mixed, portions, span_hashes, utf8, window_hashes, words
from txledger.llm.components import connected_components
from txledger.session import checkpointed

MINIMA = 168
LOW_BITS = 2  # kept of each minimum: 32 minima in a 64-bit word
_U64 = np.uint64
_random = np.random.default_rng(77)
_XOR = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)
_TIMES = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64) * _U64(2) + _U64(1)


def band_rows(percent: int, missed: float = 1e-5) -> int:
    """The most minima for a band with which a pair of just `percent` similarity
    agrees in no band with a chance below `missed`."""
    return max(r for r in range(1, 20) if r == 1 or (1 - (percent / 100) ** r) ** (MINIMA // r) < missed)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct `size`-word shingles, A-Z lower-cased, and
    the range of each text. A text of fewer words has them all as one shingle."""
    data = LOWER[data]
    starts, ends, ranges = words(data, bounds)
    hashes, counts = span_hashes(data, starts, ends), np.diff(ranges)
    owner = np.repeat(np.arange(len(counts)), counts)
    found = []
    for length in range(1, size + 1):
        if length == size or (counts == length).any():
            keys, first = window_hashes(hashes, ranges, length)
            whole = slice(None) if length == size else counts[owner[first]] == length
            found.append((keys[whole], owner[first][whole]))
    keys, owner = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    keys, owner = keys[order], owner[order]
    once = ~pd.Series(keys ^ mixed(owner.astype(_U64) + _U64(1))).duplicated().to_numpy()
    return keys[once], np.searchsorted(owner[once], np.arange(len(counts) + 1))


def signatures(keys: np.ndarray, ranges: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each non-empty set: hashes of the bands of minima, and packed low bits."""
    starts = ranges[:-1][np.diff(ranges) > 0]
    bands = np.zeros((len(starts), MINIMA // rows), _U64)
    packed = np.zeros((len(starts), -(-MINIMA * LOW_BITS // 64)), _U64)
    for k in range(MINIMA):
        least = np.minimum.reduceat((keys ^ _XOR[k]) * _TIMES[k], starts) if len(starts) else np.zeros(0, _U64)
        if k // rows < bands.shape[1]:
            bands[:, k // rows] = mixed(bands[:, k // rows] ^ least) + _U64(k)
        packed[:, k // 32] |= (least & _U64(3)) << _U64(k % 32 * LOW_BITS)
    return bands, packed


def _sketch(docs: DataFrame, size: int, rows: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 1 << 20):
            keys, ranges = shingle_sets(*utf8(batch.column("text")), size)
            some = np.diff(ranges) > 0
            bands, packed = signatures(keys, ranges, rows)
            sums, mixes = np.zeros((2, len(some)), _U64)
            if some.any():  # together they tell sets apart, whatever the order
                sums[some] = np.add.reduceat(mixed(keys), ranges[:-1][some])
                mixes[some] = np.bitwise_xor.reduceat(mixed(keys + _U64(9)), ranges[:-1][some])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(some * bands.shape[1])]).astype(np.int32)), pa.array(bands.ravel().view(np.int64)))
            low = iter(packed)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(ranges)), pa.array(sums.view(np.int64)), pa.array(mixes.view(np.int64)), lists,
                 pa.array([next(low).tobytes() if s else None for s in some], pa.binary())],
                ["doc_id", "n_shingles", "sum", "mix", "bands", "low_bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n_shingles long, sum long, mix long, bands array<long>, low_bits binary")


def linked_pairs(keys: np.ndarray, ranges: np.ndarray, packed: np.ndarray, percent: int, side: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of sets with at least `percent` similarity, as many as connect all
    that are linked. With `side`, only pairs of different sides are compared."""
    sizes, share = np.diff(ranges), percent / 100
    codes = np.unique(keys, return_inverse=True)[1]
    inside = np.zeros(len(keys), bool)
    # Unequal sets' low bits agree by chance in a quarter of the minima. Five
    # standard deviations below the expected number of equal ones are let in.
    equal = share + (1 - share) / 4
    most = MINIMA * (1 - equal) + 5 * (MINIMA * equal * (1 - equal)) ** 0.5
    group, links = np.arange(len(sizes)), []
    for i in range(len(sizes) - 1):
        other = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        if side is not None:
            other = other[side[other] != side[i]]
        other = other[np.minimum(sizes[other], sizes[i]) >= share * np.maximum(sizes[other], sizes[i]) - 1e-9]
        if not len(other):
            continue
        differ = packed[other] ^ packed[i]
        differ = (differ | differ >> _U64(1)) & _U64(0x5555555555555555)
        other = other[np.bitwise_count(differ).sum(1) <= most]
        if not len(other):
            continue
        own = codes[ranges[i]: ranges[i + 1]]
        inside[own] = True
        common = np.add.reduceat(inside[np.concatenate([codes[ranges[j]: ranges[j + 1]] for j in other])], np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
        inside[own] = False
        for j in other[100 * common >= percent * (sizes[i] + sizes[other] - common)]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, block_sets: int = 2000, block_shingles: int = 1_000_000) -> DataFrame:
    """Link documents whose shingle sets have an intersection of at least
    `percent` hundredths of their union, and find the connected groups.

    Takes `doc_id` (an integer) and `text`; other columns are left out. Returns
    doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (whether that is the document itself), one row per input row.
    Texts that are null or have no words are linked with nothing; rows without
    a doc_id are returned unlinked; repeated rows are in one component.

    Groups of more than `block_sets` different sets, or `block_shingles`
    shingles, are cut into blocks, and every two blocks are compared in a task
    of their own: memory stays bounded and no link is lost."""
    sketches = checkpointed(_sketch(docs, shingle_words, band_rows(percent)))
    key = ["n_shingles", "sum", "mix"]
    classes = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(F.min("doc_id").alias("first_id"))
    firsts = sketches.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])

    banded = checkpointed(firsts.select("doc_id", F.explode("bands").alias("band")))
    heads = banded.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    candidates = banded.join(heads, "band").select("a", F.col("doc_id").alias("b")).where("a != b")
    groups = connected_components(candidates)

    members = checkpointed(groups.withColumnRenamed("node", "doc_id").join(firsts.select("doc_id", "n_shingles", "low_bits"), "doc_id"))
    blocks = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / block_sets), F.ceil(F.sum("n_shingles") / block_shingles)).cast("int").alias("blocks"))
    placed = members.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    tasks = placed.join(texts, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right"), "block", "doc_id", "low_bits", "text")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> list[tuple[int, int]]:
            ids, (keys, ranges) = rows.column("doc_id").to_numpy(), shingle_sets(*utf8(rows.column("text")), shingle_words)
            packed = np.frombuffer(b"".join(rows.column("low_bits").to_pylist()), _U64).reshape(len(ids), -1)
            task = np.stack([rows.column(c).to_numpy() for c in ("component", "left", "right")], 1)
            edges = [0, *(1 + np.flatnonzero((task[1:] != task[:-1]).any(1))), len(ids)]
            found = []
            for low, high in zip(edges, edges[1:]):
                side = rows.column("block").to_numpy()[low:high] if task[low, 1] != task[low, 2] else None
                part = slice(ranges[low], ranges[high])
                found += [(ids[low + i], ids[low + j]) for i, j in linked_pairs(keys[part], ranges[low: high + 1] - ranges[low], packed[low:high], percent, side)]
            return found

        held = []
        for batch in portions(batches, "text"):
            held.append(batch)
            table = pa.Table.from_batches(held)
            task = np.stack([table.column(c).to_numpy() for c in ("component", "left", "right")], 1)
            whole = int(np.flatnonzero((task != task[-1]).any(1))[-1]) + 1 if (task != task[-1]).any() else 0
            if whole:  # the last task may go on in the next batch
                yield _links(links(table.slice(0, whole)))
                held = table.slice(whole).to_batches()
        if held:
            yield _links(links(pa.Table.from_batches(held)))

    order = ["component", "left", "right"]
    links = tasks.repartition(*order).sortWithinPartitions(*order, "doc_id").mapInArrow(compare, "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "first_id")
    labels = classes.join(linked, "first_id", "left").select(*key, F.coalesce("component", "first_id").alias("component_id"))
    found = sketches.join(labels, key, "left").withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def one_of_each_group(docs: DataFrame, **options) -> DataFrame:
    """The documents that `near_duplicates` keeps, with all their columns. Of
    repeated rows (equal doc_id and text) one stays. Rows without a doc_id
    can't be linked and all stay."""
    names = [f"c{i}" for i in range(len(docs.columns))]  # by place, as columns may have any names
    doc_id, text = (F.col(names[docs.columns.index(c)]) for c in ("doc_id", "text"))
    rows = docs.toDF(*names)
    kept = near_duplicates(docs, **options).where("kept").select("doc_id").distinct()
    copies = Window.partitionBy(doc_id, F.xxhash64(text)).orderBy(doc_id)
    found = rows.join(kept, doc_id == F.col("doc_id"), "left_semi").withColumn("copy", F.row_number().over(copies))
    return found.where("copy = 1").drop("copy").union(rows.where(doc_id.isNull())).toDF(*docs.columns)


def _links(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])
