"""Exact top-k search by inner product, pruned with segment statistics."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = (2, 8)  # coarse to fine


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the product of two
    vectors' statistics is at least their inner product: over a segment of n
    components, x.y <= n (mean x mean y + deviation x deviation y)."""
    parts = np.array_split(vectors, min(segments, vectors.shape[1]), axis=1)
    return np.hstack([np.stack([p.mean(1), p.std(1)], 1) * p.shape[1] ** 0.5 for p in parts])


class TopK:
    """The best k scores so far of a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.statistics = [segment_statistics(vectors, s) for s in SEGMENTS]
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare with a block of candidates. A pair's exact score is computed
        only if no bound puts it below the query's k-th best score."""
        least = self.scores[:, -1:]
        query, candidate = np.nonzero(self.statistics[0] @ segment_statistics(vectors, SEGMENTS[0]).T * (1 + 1e-9) + 1 >= least)
        for own, segments in zip(self.statistics[1:], SEGMENTS[1:]):
            if 4 * len(query) < len(self.ids) * len(ids):  # few are left: pair by pair
                bound = np.einsum("ij,ij->i", own[query], segment_statistics(vectors, segments)[candidate])
            else:
                bound = (own @ segment_statistics(vectors, segments).T)[query, candidate]
            near = bound * (1 + 1e-9) + 1 >= least[query, 0]
            query, candidate = query[near], candidate[near]
        if 8 * len(query) < len(self.ids) * len(ids):
            score = np.einsum("ij,ij->i", self.vectors[query], vectors[candidate])
        else:
            score = (self.vectors @ vectors.T)[query, candidate]
        near = (score >= least[query, 0]) & (self.ids[query] != ids[candidate])
        query, candidate, score = query[near], candidate[near], score[near]
        order = np.lexsort((ids[candidate], -score, query))
        query, candidate, score = query[order], candidate[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        query, candidate, score = query[place < self.k], candidate[place < self.k], score[place < self.k]
        place = place[place < self.k]
        touched, rows = np.unique(query, return_inverse=True)
        scores = np.full((len(touched), self.k), -np.inf)
        found = np.full((len(touched), self.k), np.iinfo(np.int64).max)
        scores[rows, place], found[rows, place] = score, ids[candidate]
        scores, found = np.hstack([self.scores[touched], scores]), np.hstack([self.found[touched], found])
        order = np.lexsort((found, -scores), axis=1)[:, : self.k]
        self.scores[touched], self.found[touched] = np.take_along_axis(scores, order, 1), np.take_along_axis(found, order, 1)


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, block_rows: int = 1024) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both inputs have `vec_id` (integer) and `vector` (array of integers); other
    columns are left out. Rows that hold a null are left out; shorter vectors
    count as padded with zeros; a query never finds rows of its own id; repeated
    queries are asked once, repeated vectors are found each; equal scores go by
    smaller vec_id. Returns query_id, rank (from 1), vec_id, score.

    Queries and vectors are laid out in blocks, and every block of queries
    meets every block of vectors, so neither side needs to fit one task. Sums
    are exact while they stay below 2 ** 53."""
    whole = lambda df: df.where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)").select("vec_id", F.col("vector").cast("array<double>"))
    queries, vectors = whole(queries).distinct(), whole(vectors)
    dims = vectors.union(queries).agg(F.max(F.size("vector"))).first()[0] or 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, block_rows):
                part = batch.slice(at, block_rows)
                lists = part.column("vector")
                sizes = lists.value_lengths().to_numpy()
                matrix = np.zeros((part.num_rows, dims))
                matrix[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_pydict({"ids": pa.array([part.column("vec_id").to_numpy().tobytes()], pa.binary()), "matrix": pa.array([matrix.tobytes()], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, TopK] = {}
        read = lambda row, ids, matrix: (np.frombuffer(row[ids], np.int64), np.frombuffer(row[matrix]).reshape(-1, dims))
        for batch in batches:
            for i in range(batch.num_rows):
                row = {n: batch.column(n)[i].as_py() for n in batch.schema.names}
                if row["query_ids"] not in best:
                    best[row["query_ids"]] = TopK(*read(row, "query_ids", "query_matrix"), k)
                best[row["query_ids"]].add(*read(row, "ids", "matrix"))
        for top in best.values():
            query, place = np.nonzero(top.scores > -np.inf)
            yield pa.RecordBatch.from_pydict({"query_id": top.ids[query], "vec_id": top.found[query, place], "score": top.scores[query, place].astype(np.int64)})

    as_block = "ids binary, matrix binary"
    asked = queries.select(F.col("vec_id").cast("long"), "vector").mapInArrow(blocks, as_block).toDF("query_ids", "query_matrix")
    there = vectors.select(F.col("vec_id").cast("long"), "vector").mapInArrow(blocks, as_block)
    found = there.crossJoin(asked).mapInArrow(search, "query_id long, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
