"""Ranked lexical search: the documents that share the weightiest terms with each item.

Documents are first reduced to the terms that any item holds. Each task then puts
its documents into a tree by these terms, rarest first, so that documents with
the same rare terms share a path. Every node knows the most often that a
document below it holds each term, and the smallest length penalty there. This
bounds the score of all of them, and a search goes down only where the bound
reaches the item's k-th best score so far."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txledger.llm.byte_text import LOWER, places, portions, runs, span_hashes, utf8
from txledger.session import run_folder

PREFIXES = (1, 2, 4)  # terms that the documents of a node share, level by level
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = np.zeros(256, bool)
TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def term_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each term of the texts, and per text the range of its terms."""
    data, bounds = utf8(column)
    starts, ends = runs(TERM[data], bounds)
    return span_hashes(LOWER[data], starts, ends), np.searchsorted(starts, bounds)


def saturated(weight: np.ndarray, count: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term adds to a score: more for more occurrences, up to a limit,
    and less in longer documents."""
    return weight * ((1_000_000_000 * count) // (1000 * count + 20 * penalty))


@dataclass
class Level:
    """Nodes of one level (the last: documents). Node i has the entries
    edges[i]:edges[i + 1] of `terms` and `counts`, and its children are the
    nodes below[i]:below[i + 1] of the next level."""
    edges: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    penalties: np.ndarray
    below: np.ndarray

    def scores(self, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Exact scores of documents, upper bounds of other nodes."""
        sizes = self.edges[nodes + 1] - self.edges[nodes]
        entries, owner = places(self.edges[nodes], sizes), np.repeat(np.arange(len(nodes)), sizes)
        weight = weights[self.terms[entries]]
        hit = np.flatnonzero(weight)
        added = saturated(weight[hit], self.counts[entries[hit]].astype(np.int64), self.penalties[nodes[owner[hit]]])
        return np.bincount(owner[hit], weights=added, minlength=len(nodes)).astype(np.int64)  # far below 2 ** 53


class TermTree:
    """Documents by their terms; term 0 is the rarest."""

    def __init__(self, ids: np.ndarray, edges: np.ndarray, terms: np.ndarray, counts: np.ndarray, penalties: np.ndarray):
        rows = np.repeat(np.arange(len(ids)), np.diff(edges))
        order = np.lexsort((terms, rows))
        terms, counts = terms[order], counts[order]
        heads = np.full((len(ids), max(PREFIXES)), -1, np.int64)
        for k in range(heads.shape[1]):
            has = np.flatnonzero(np.diff(edges) > k)
            heads[has, k] = terms[edges[has] + k]
        order = np.lexsort(heads.T[::-1])
        entries, sizes = places(edges[order], np.diff(edges)[order]), np.diff(edges)[order]
        self.ids, heads = ids[order], heads[order]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        self.levels = [Level(edges, terms[entries], counts[entries], penalties[order], np.zeros(0, np.int64))]
        first = np.arange(len(ids) + 1)  # of each node of the level below, its first document
        for prefix in reversed(PREFIXES):
            opens = np.concatenate([[True], (heads[1:, :prefix] != heads[:-1, :prefix]).any(1)])
            starts = np.append(np.flatnonzero(opens), len(ids))
            below, lower = np.searchsorted(first, starts), self.levels[0]
            node = np.repeat(np.arange(len(starts) - 1), lower.edges[below[1:]] - lower.edges[below[:-1]])
            order = np.lexsort((lower.terms, node))
            node, terms, counts = node[order], lower.terms[order], lower.counts[order]
            new = np.flatnonzero(np.concatenate([[True], (node[1:] != node[:-1]) | (terms[1:] != terms[:-1])]))
            self.levels.insert(0, Level(np.searchsorted(node[new], np.arange(len(starts))), terms[new], np.maximum.reduceat(counts, new),
                                        np.minimum.reduceat(lower.penalties, below[:-1]), below))
            first = starts

    def best(self, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores above 0 of the k best documents, ties by smaller id."""
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        top = np.arange(len(self.levels[0].penalties))
        stack = [(0, top, self.levels[0].scores(top, weights))]
        while stack:
            depth, nodes, bounds = stack.pop()
            least = max(1, scores[-1] if len(scores) == k else 0)
            near = np.flatnonzero(bounds >= least)
            near = near[np.argsort(-bounds[near], kind="stable")]
            if len(near) > k:  # go down the most promising branches first
                stack.append((depth, nodes[near[k:]], bounds[near[k:]]))
                near = near[:k]
            if not len(near):
                continue
            below = self.levels[depth].below
            children = places(below[nodes[near]], below[nodes[near] + 1] - below[nodes[near]])
            found = self.levels[depth + 1].scores(children, weights)
            if depth + 2 < len(self.levels):
                stack.append((depth + 1, children, found))
                continue
            ids, scores = np.concatenate([ids, self.ids[children]]), np.concatenate([scores, found])
            order = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[order], scores[order]
        return ids[scores > 0], scores[scores > 0]


def _terms_of(items: pa.Table) -> dict[object, np.ndarray]:
    """The different terms (as hashes) of each item_id; rows that share one count together."""
    hashes, ranges = term_hashes(items["text"])
    found: dict[object, np.ndarray] = {}
    for i, item in enumerate(items["item_id"].to_pylist()):
        found[item] = np.union1d(found.get(item, np.zeros(0, np.uint64)), hashes[ranges[i]: ranges[i + 1]])
    return found


def _search(docs: DataFrame, items: pa.Table, k: int, tree_entries: int) -> DataFrame:
    """The k best documents of each of some items."""
    spark, wanted = docs.sparkSession, _terms_of(items)
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *wanted.values()]))
    known = spark.sparkContext.broadcast(vocabulary)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in portions(batches, "text"):
            hashes, ranges = term_hashes(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
            hit = np.flatnonzero(vocabulary[at] == hashes) if len(vocabulary) else np.zeros(0, np.int64)
            rows = np.searchsorted(ranges, hit, "right") - 1
            held, counts = np.unique(rows << 32 | at[hit], return_counts=True)
            edges = pa.array(np.searchsorted(held, np.arange(batch.num_rows + 1) << 32).astype(np.int32))
            lists = (pa.ListArray.from_arrays(edges, pa.array(x.astype(np.int32))) for x in (held & 0xFFFFFFFF, counts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(ranges)), *lists], ["doc_id", "n", "terms", "counts"])

    folder = run_folder(spark, "lexical-search")
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(reduce, "doc_id long, n long, terms array<int>, counts array<int>").write.parquet(folder)
    reduced = spark.read.parquet(folder)
    documents, length = reduced.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = {r["term"]: r["count"] for r in reduced.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    frequency = np.array([held.get(i, 0) for i in range(len(vocabulary))], np.int64)
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    rarity = np.empty(len(vocabulary), np.int64)
    rarity[np.argsort(frequency, kind="stable")] = np.arange(len(vocabulary))
    queries = [np.searchsorted(vocabulary, hashes) for hashes in wanted.values()]
    shared = spark.sparkContext.broadcast((rarity, weight, queries, pa.array(list(wanted), items["item_id"].type)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, weight, queries, names = shared.value

        def rank(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = pa.Table.from_batches(held).combine_chunks()
            terms, sizes = rows["terms"].combine_chunks(), rows["n"].to_numpy()
            edges = np.concatenate([[0], np.cumsum(terms.value_lengths().to_numpy())])
            tree = TermTree(rows["doc_id"].to_numpy(), edges, rarity[terms.flatten().to_numpy()], rows["counts"].combine_chunks().flatten().to_numpy(),
                            50 + (50 * sizes * documents) // length)
            weights = np.zeros(len(rarity), np.int64)
            for i, query in enumerate(queries):
                weights[rarity[query]] = weight[query]
                ids, scores = tree.best(weights, k)
                weights[rarity[query]] = 0
                yield pa.RecordBatch.from_arrays([names.take(pa.array(np.full(len(ids), i))), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])

        held, size = [], 0
        for batch in portions(batches, "terms", tree_entries):
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= tree_entries:
                yield from rank(held)
                held, size = [], 0
        if held:
            yield from rank(held)

    kind = spark.createDataFrame(items.slice(0, 0)).schema["item_id"].dataType.simpleString()
    return reduced.where("size(terms) > 0 and doc_id is not null").mapInArrow(search, f"item_id {kind}, doc_id long, score long")


def best_documents(items: DataFrame, docs: DataFrame, k: int = 50, block_bytes: int = 8 << 20, tree_entries: int = 1 << 21) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of each item's k best documents.

    Takes `item_id` and `text` of items, `doc_id` (an integer) and `text` of
    documents; other columns are left out. Only scores above 0 are listed,
    equal ones by ascending doc_id. Items without terms, and null, empty or
    blank documents, give nothing; rows that share an item_id count as one
    item; repeated documents are each listed; rows without a doc_id are not.

    Items are searched in blocks of about `block_bytes` of text, which bounds
    what a task is sent; a tree takes documents with about `tree_entries`
    different terms."""
    items = items.select("item_id", "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for i in range(blocks):
        part = _search(docs, items.where(block == i).toArrow(), k, tree_entries)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
