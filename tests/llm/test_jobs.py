"""Corpus jobs over a folder of small tables, compared with plain Python."""

import math
import re
import zlib

import numpy as np
import pytest

from txledger.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remainder(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_nearest_of_whole_steps(spark, scratch):
    random = np.random.default_rng(9)
    vectors = {i: random.normal(size=6).astype(np.float32).tolist() for i in range(250)}
    vectors |= {7: None, 8: [1.0, None, 0.0, 0.0, 0.0, 0.0], 9: [math.nan] * 6, 11: [math.inf] * 6, 100: [-math.inf] * 6, 12: vectors[13]}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    steps = {i: [math.floor(1024 * x) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for query in (0, 200):
        scores = sorted((-sum(map(int.__mul__, steps[query], v)), i) for i, v in steps.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, scratch).collect())) == want


def test_groups_share_85_percent_of_3_word_shingles(spark, scratch, odd_texts):
    random = np.random.default_rng(5)
    texts = list(odd_texts)
    for group in range(12):
        words = [f"g{group}w{k}" for k in range(60)]
        texts.append(" ".join(words))
        for changed in range(1, 7):  # from clearly above the limit to clearly below it
            copy = list(words)
            for place in random.choice(60, changed, replace=False):
                copy[place] = f"other{random.integers(10**9)}"
            texts.append(" ".join(copy).upper() if changed % 2 else " ".join(copy))
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k: k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    smallest = list(range(len(texts)))
    for _ in texts:  # until every chain of links has its smallest id
        before = list(smallest)
        for a, one in enumerate(sets):
            for b in range(a):
                if one and sets[b] and 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                    smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    found = jobs.near_duplicate_groups(spark, scratch).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, found)) == [(i, len(s), smallest[i], smallest[i] == i) for i, s in enumerate(sets)]
    assert 12 < len(set(smallest[len(odd_texts):])) < 12 * 7  # some are linked, some are not


@pytest.fixture
def graded(spark, scratch):
    """Documents of two made-up languages, good and bad, and their labels. Held-out
    documents carry a third language and, if `flipped`, the wrong quality."""

    def make(flipped):
        random, folder = np.random.default_rng(3), f"{scratch}/{flipped}"
        parts = {"aa": "the and with ing tion her that".split(), "bb": "der und nicht ung keit ein sch".split()}
        rows, labels = [], []
        for i in range(400):
            lang, good = "ab"[i % 2] * 2, i // 2 % 2
            text = " ".join("".join(random.choice(parts[lang], 2)) + ("" if good else "!!") for _ in range(50))
            rows.append((i, text, "cc" if remainder(i, 4) == 2 else lang, "s"))
            labels.append((i, 1 - good if flipped and remainder(i, 5) == 0 else good, 0))
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        return folder

    return make


def test_held_out_languages_are_not_learned(spark, graded):
    for r in jobs.document_languages(spark, graded(False)).collect():
        assert (r["held_out"], r["lang_pred"]) == (remainder(r["doc_id"], 4) == 2, "ab"[r["doc_id"] % 2] * 2)


def test_held_out_labels_do_not_change_scores(spark, graded):
    scores = [{r["doc_id"]: tuple(r) for r in jobs.document_quality(spark, graded(flipped)).collect()} for flipped in (False, True)]
    assert len(scores[0]) == 400
    for i, (_, held_out, score, predicted) in scores[0].items():
        assert held_out == (remainder(i, 5) == 0) and predicted == (score >= 0.3) == i // 2 % 2
        assert scores[1][i][2] == pytest.approx(score, abs=1e-6)


def test_a_mix_of_three_sources(spark, scratch):
    words = lambda count: " ".join(["w"] * count)
    rows = [(i, words(1 + i % 9), source) for i, source in enumerate(["a"] * 900 + ["b"] * 300 + [None] * 600)] + [(5000, None, "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    size = {s: sum(len((t or "").split()) for _, t, source in rows if source == s) for s in ("a", "b", None)}
    # 5 : 2 : 1 of 150 % of all words; a and b reach twice their size, the last source gets the rest.
    share = 1.5 * sum(size.values())
    assert share * 5 / 8 < 2 * size["a"] and share * 2 / 8 > 2 * size["b"]
    rest = share - 2 * size["b"]
    target = {"a": rest * 5 / 6, "b": 2.0 * size["b"], None: rest / 6}
    found = jobs.source_mix(spark, scratch).collect()
    assert len(found) == len(rows)
    for source in size:
        own = [r for r in found if r["source"] == source]
        assert {(r["source_size"], round(r["target"], 6)) for r in own} == {(size[source], round(target[source], 6))}
        assert abs(sum(r["taken"] for r in own) - target[source]) <= 9 and all(r["taken"] <= 2 * r["size"] for r in own)
