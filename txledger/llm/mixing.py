"""Mix sources to target weights: how many times to take each document."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txledger.llm.byte_text import portions, utf8, words
from txledger.llm.repetition import SYMBOLS
from txledger.session import checkpointed

WEIGHTS = (5, 2, 1)
LEAST_WEIGHT = 1e-100  # of documents with a quality weight of 0 or none, which are drawn last


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words of the text; null: 0) and weight, a quality
    weight from 1 down to 0.1 as the share of markup symbols grows."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            symbols = np.diff(np.concatenate([[0], np.cumsum(SYMBOLS[data])])[bounds])
            weight = 1 / (1 + 9 * np.minimum(1, 5 * symbols / np.maximum(np.diff(bounds), 1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(np.diff(words(data, bounds)[2])), pa.array(weight)],
                                             ["doc_id", "source", "size", "weight"])

    kinds = {f.name: f.dataType.simpleString() for f in docs.schema}
    return docs.select("doc_id", "source", "text").mapInArrow(measure, f"doc_id {kinds['doc_id']}, source {kinds['source']}, size long, weight double")


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0) -> dict[str | None, float]:
    """Words to take of each source. Sources by code point, null last, have the
    repeating `weights` and share `total` times all words; none gets over
    `most` times its size, and what is over goes to the others by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    open_weights = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets = total * sum(sizes.values()), {}
    while open_weights:
        share = left / sum(open_weights.values())
        above = [s for s, w in open_weights.items() if share * w > most * sizes[s]]
        if not above:
            return targets | {s: share * w for s, w in open_weights.items()}
        for s in above:
            targets[s] = most * sizes[s]
            left -= targets[s]
            del open_weights[s]
    return targets


def mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = 1.5, most: float = 2.0, seed: int = 17, group_rows: int = 5000) -> DataFrame:
    """Add source_size, target and copies to a stored table of doc_id, source,
    size and weight.

    Every document of a source is taken once for each time that the whole
    source fits the target. For the rest of the target, documents are drawn
    without replacement by weight: each gets an exponential random key divided
    by its weight, and those with the smallest keys are taken until the rest is
    used up (one that no longer fits is passed over for later ones, so that small
    sources meet their targets too). Keys come from a hash of the row, so reruns
    agree.

    Keys are cut into ranges whose sums are added up first; only the one range
    of each source in which the rest runs out is gone through row by row, so
    one source may hold most rows. Ranges are even steps of the key's logarithm:
    whatever the weights are, a step holds at most its width / e of a source's
    rows. Repeated rows count each. Only one row for each source reaches the
    driver."""
    spark, columns = sizes.sparkSession, sizes.columns
    ranges = max(1, -(-sizes.count() // group_rows))
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size", "weight"), 11) + 0.5) / float(1 << 53)
    weight = F.when(F.col("weight") > 0, F.greatest("weight", F.lit(LEAST_WEIGHT))).otherwise(LEAST_WEIGHT)
    keyed = sizes.withColumn("_key", -F.log(chance) / weight)
    keyed = keyed.withColumn("_range", F.floor(F.log("_key") * (ranges / math.e)))
    sums = checkpointed(keyed.groupBy("source", "_range").agg(F.sum("size").alias("words")))
    source_sizes = {r["source"]: r["n"] for r in sums.groupBy("source").agg(F.sum("words").alias("n")).collect()}
    if not source_sizes:
        return sizes.select(*columns, F.lit(0).cast("long").alias("source_size"), F.lit(0.0).alias("target"), F.lit(0).alias("copies"))
    targets = source_targets(source_sizes, weights, total, most)
    plan = [(s, n, targets[s], int(targets[s] // n) if n else 0) for s, n in source_sizes.items()]
    kind = sizes.schema["source"].dataType.simpleString()
    plan = spark.createDataFrame([(*p, p[2] - p[3] * p[1]) for p in plan], f"source {kind}, source_size long, target double, epochs int, rest double")

    before = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    running = sums.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    last = running.join(plan, same(running, plan)).where("before <= rest").groupBy(running["source"]).agg(F.max_by(F.struct("_range", "before"), "_range").alias("last"))
    plan = plan.join(last, same(plan, last)).select(plan["*"], F.col("last._range").alias("_last"), F.col("last.before").alias("_before"))
    known = keyed.join(F.broadcast(plan), same(keyed, plan)).select(*(keyed[c] for c in keyed.columns), "source_size", "target", "epochs", "rest", "_last", "_before")
    result = [*columns, "source_size", "target", "copies"]
    clear = known.where("_range != _last").withColumn("copies", F.col("epochs") + ((F.col("_range") < F.col("_last")) & (F.col("rest") > 0)).cast("int")).select(*result)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_key", "size"], kind="stable")
        left, taken = float(rows["rest"].iloc[0] - rows["_before"].iloc[0]), np.zeros(len(rows), np.int32)
        for i, size in enumerate(rows["size"].tolist()):
            if size <= left and left > 0:
                taken[i], left = 1, left - size
        over = np.where(taken == 0, rows["size"], np.inf)
        if left > 0 and over.min() - left < left:  # one more comes nearer than none
            taken[int(np.argmin(over))] = 1
        return rows.assign(copies=(rows["epochs"] + taken).astype("int32"))[result]

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in sizes.schema) + ", source_size long, target double, copies int"
    return clear.unionByName(known.where("_range = _last").groupBy("source").applyInPandas(fill, schema))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is
    taken. Rows with equal doc_id and text are drawn together. Null, empty and
    blank texts have no words and are never needed for a target; they come as
    often as their whole source does."""
    names = [f"c{i}" for i in range(len(docs.columns))]  # by place, as columns may have any names
    column = {c: F.col(name) for c, name in zip(docs.columns, names)}
    rows = docs.toDF(*names).withColumn("id", F.concat_ws(":", column["doc_id"].cast("string"), F.xxhash64(column["text"])))
    sizes = document_sizes(rows.select(F.col("id").alias("doc_id"), column["source"].alias("source"), column["text"].alias("text")))
    together = sizes.groupBy("doc_id", "source").agg(F.sum("size").alias("size"), F.max("weight").alias("weight"))
    plan = mix(checkpointed(together)).where("copies > 0").select(F.col("doc_id").alias("taken"), F.col("source").alias("from"), "copies")
    taken = rows.join(plan, (rows["id"] == plan["taken"]) & column["source"].eqNullSafe(F.col("from")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(*names).toDF(*docs.columns)
