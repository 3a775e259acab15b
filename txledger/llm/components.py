"""Connected components of a graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txledger.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node that it is connected with) of every
    node in `links`, a table of pairs a, b.

    Alternates two steps until nothing changes: link each node's larger
    neighbours to its smallest one, then link its smaller neighbours and itself
    to the smallest. The links become stars around the smallest nodes after a
    few rounds, also on long chains. Each step only needs a node's smallest
    neighbour, so a node may have any number of links."""
    pairs = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = pairs.union(pairs.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        smaller = smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
        pairs = checkpointed(smaller.where("a != b").distinct())
        now = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first()
        if now == state:
            break
        state = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).union(pairs.select("b", "b").distinct())
