import math
import random
import re
from collections import Counter

from txledger.llm import jobs
from txledger.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def plain(items, docs, k):
    """Score every document for every item."""
    terms = lambda text: Counter(TERM.findall((text or "").translate(CAPITALS)))
    held = {i: terms(text) for i, text in docs.items()}
    n = {i: sum(t.values()) for i, t in held.items()}
    count, length = sum(x > 0 for x in n.values()), sum(n.values())
    df = Counter(t for h in held.values() for t in h)
    rows = []
    for item, text in items.items():
        scores = []
        for i, h in held.items():
            m = 50 + (50 * n[i] * count) // length if length else 50
            scores.append((sum(math.floor(1000 * math.log((2 * count + 2) / (2 * df[t] + 1))) * ((1_000_000_000 * h[t]) // (1000 * h[t] + 20 * m)) for t in terms(text) if t in h), i))
        best = sorted((-s, i) for s, i in scores if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows, key=str)


def ranked(found):
    return sorted(map(tuple, found.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_all_documents_scored_by_hand(spark, documents):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "The", "the", "a-b", "x_y"]
    weights = [1 / (i + 1) for i in range(len(words))]
    make = lambda most: " ".join(rng.choices(words, weights, k=rng.randint(0, most)))
    texts = [make(40) for _ in range(700)]
    texts += texts[:100] + [texts[5]] * 60  # copies tie
    items = {i: make(15) for i in range(25)}
    table = spark.createDataFrame(list(items.items()), "item_id int, text string")
    want = plain(items, dict(enumerate(texts)), 7)
    assert ranked(best_documents(table, documents(texts), 7)) == want
    assert ranked(best_documents(table, documents(texts).repartition(3), 7, block_bytes=200, tree_entries=500)) == want


def test_odd_rows(spark, documents, odd_texts):
    items = [("a", "same TEXT"), ("a", "words"), (None, "b c"), ("none", None), ("blank", " -- "), ("new", "qqq")]
    table = spark.createDataFrame(items, "item_id string, text string")
    want = plain({"a": "same text words", None: "b c"}, dict(enumerate(odd_texts)), 50)
    assert ranked(best_documents(table, documents(odd_texts))) == want
    assert ranked(best_documents(table, documents(["a"]).limit(0))) == []
    assert ranked(best_documents(table.limit(0), documents(odd_texts))) == []


def test_benchmark_of_a_folder(spark, small_dir):
    items, docs = (dict(map(tuple, spark.read.parquet(f"{small_dir}/{name}.parquet").select(key, "text").collect())) for name, key in (("benchmark", "item_id"), ("documents", "doc_id")))
    assert ranked(jobs.benchmark_documents(spark, small_dir)) == plain(items, docs, 50)
