import collections
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from txledger.llm import language, mixing, quality
from txledger.llm.byte_text import utf8
from txledger.llm.near_duplicates import shingle_sets
from txledger.llm.repetition import measures, repetition_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_counts_match_plain_python(documents, odd_texts):
    texts = [*odd_texts, "a line of words\nother\na line of words\n\n", " ".join(f"w{k}" for k in range(80)), "# one $ two\n" * 30]
    for row in repetition_rules(documents(texts)).collect():
        text = texts[row["doc_id"]] or ""
        words, repeated, seen, again = WORD.findall(text), set(), set(), 0
        counts = collections.Counter(zip(words, words[1:], words[2:]))
        for k in range(len(words) - 2):
            if counts[tuple(words[k: k + 3])] > 1:
                repeated |= {k, k + 1, k + 2}
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in seen
            seen.add(line)
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (len(words), sum(map(len, words)), again, len(repeated))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert row["kept"] == (row["doc_id"] == len(odd_texts) + 1)


def test_texts_after_empty_ones_keep_their_first_words():
    long = " ".join(f"w{k}" for k in range(60))
    for first in (None, "", " \n"):
        ranges = shingle_sets(*utf8(pa.array([first, "one two three", long])), 5)[1]
        assert np.diff(ranges).tolist() == [0, 1, 56]
        assert np.diff(shingle_sets(*utf8(pa.array([first, long])), 5)[1]).tolist() == [0, 56]
        assert measures(*utf8(pa.array([first, "a a a a", long])), (5,))["n_repeat_words"].tolist() == [0, 4, 0]


def test_languages_are_told_apart(spark, odd_texts):
    parts = {"aa": "the and with ing tion her that".split(), "bb": "der und nicht ung keit ein sch".split()}
    random = np.random.default_rng(2)
    rows = [(i, " ".join("".join(random.choice(parts[lang], 2)) for _ in range(60)), lang) for i in range(120) for lang in ["ab"[i % 2] * 2]]
    docs = spark.createDataFrame(rows + [(200 + i, t, None) for i, t in enumerate(odd_texts)], "doc_id long, text string, lang string")
    known = language.language_dictionaries(docs.where("doc_id < 60"))
    found = {r["doc_id"]: r for r in language.identify(docs, known).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang in rows)
    assert [found[200 + i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert len(found) == len(rows) + len(odd_texts) and all(0 <= r["score"] <= 1 for r in found.values())
    assert {r["lang_pred"] for r in language.identify(docs, {}).collect()} == {"und"}


def test_long_texts_keep_a_clear_language(spark):
    parts = {"aa": "the and with ing tion her that".split(), "bb": "der und nicht ung keit ein sch".split()}
    random = np.random.default_rng(2)
    text = lambda lang, count: " ".join(map("".join, random.choice(parts[lang], (count, 2)).tolist()))
    known = {lang: "\n".join(text(lang, 60) for _ in range(30)).encode() for lang in parts}
    docs = spark.createDataFrame([(i, text(lang, 200_000)) for i, lang in enumerate(parts)], "doc_id long, text string")
    assert {(r["lang_pred"], r["accepted"]) for r in language.identify(docs, known).collect()} == {("aa", True), ("bb", True)}
    assert language.with_known_language(docs, known).count() == 2


def test_quality_is_learned_from_labels(spark, odd_texts):
    random = np.random.default_rng(4)
    text = lambda good: " ".join(f"w{random.integers(300)}" + ("" if good else "!!") for _ in range(40))
    docs = spark.createDataFrame([(i, text(i % 2)) for i in range(400)] + [(1000 + i, t) for i, t in enumerate(odd_texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(1000, None), (9999, 1)], "doc_id long, label int")
    vectors = quality.context_vectors(docs)
    scores = {r["doc_id"]: r["score"] for r in quality.quality_scores(docs, vectors, quality.train(docs, labels, vectors)).collect()}
    assert all((scores[i] > 0.5) == i % 2 for i in range(300, 400))
    assert len(scores) == 400 + len(odd_texts) and all(0 <= s <= 1 for s in scores.values())
    few = quality.train(docs, labels.limit(3), vectors)
    assert quality.quality_scores(docs, vectors, few).count() == len(scores)


def test_targets_share_what_is_over():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 100})
    assert targets["a"] == 200 and targets[None] == 200 and targets["b"] == 1400


def test_a_mix_comes_near_its_targets(documents, odd_texts):
    texts = [*(t for t in odd_texts if len(t or "") < 100), *(" ".join(["w"] * (1 + k % 40)) for k in range(600))]
    rows = mixing.mix(mixing.document_sizes(documents(texts)), group_rows=50).collect()
    assert len(rows) == len(texts)
    for source in ("s", None):
        own = [r for r in rows if r["source"] == source]
        assert sum(r["size"] for r in own) == own[0]["source_size"] and all(r["copies"] <= 2 for r in own)
        assert abs(sum(r["size"] * r["copies"] for r in own) - own[0]["target"]) <= 20
    assert mixing.mix(mixing.document_sizes(documents(["x"]).limit(0))).count() == 0
    docs = documents(texts)
    assert mixing.mixed_documents(docs).columns == docs.columns
    targets = {r["source"]: r["target"] for r in rows}
    words = collections.Counter()
    for r in mixing.mixed_documents(docs).collect():
        words[r["source"]] += len(WORD.findall(r["text"] or ""))
    assert all(abs(words[s] - targets[s]) <= 20 for s in targets)


def test_rows_without_an_id_are_drawn_one_by_one(documents):
    texts = [" ".join(f"w{k}" for k in range(i, i + 21)) for i in range(2000)]
    docs = documents(texts, [None] * 1000 + list(range(1000))).withColumn("source", F.when(F.col("doc_id").isNull(), "a").otherwise("b"))
    taken = {r["source"]: r["count"] for r in mixing.mixed_documents(docs).groupBy("source").count().collect()}
    assert abs(taken["a"] - 2000) <= 1 and abs(taken["b"] - 1000) <= 1


def test_any_weights_are_respected(spark):
    weights = [0.001, 0.1, 2.0, 50.0, None, 0.0]
    rows = [(i, f"s{i % 2}", 10, weights[i % 12 // 2]) for i in range(24_000)]
    drawn = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, weight double"), weights=(1, 3), total=0.5, group_rows=500)
    found = collections.Counter()
    for r in drawn.where("source = 's0'").collect():
        found[r["weight"]] += r["copies"]
    assert sum(found.values()) == 3000
    # The rarer a weight's exponential keys are passed over, the more of its 2000 documents are taken.
    assert found[50.0] > 1990 and 750 < found[2.0] < 1010 and found[0.1] < 150 and found[None] == found[0.0] == 0


def test_few_texts_and_many_labels_are_learned(spark):
    """Ten long texts fill a dictionary from all their parts, and no label is too rare."""
    long = [" ".join(f"start{i}" for _ in range(3000)) + " " + " ".join(f"final{i}" for _ in range(3000)) for i in range(10)]
    rows = [(i, t, "few") for i, t in enumerate(long)] + [(100 + i, f"label{i} " * 30, f"l{i}") for i in range(300)]
    known = language.language_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert len(known) == 301 and 60_000 < len(known["few"]) <= 65_536
    assert all(f"start{i}".encode() in known["few"] and f"final{i}".encode() in known["few"] for i in range(10))
    docs = spark.createDataFrame([(1, "label299 " * 20)], "doc_id long, text string")
    assert language.identify(docs, known).first()["lang_pred"] == "l299"
