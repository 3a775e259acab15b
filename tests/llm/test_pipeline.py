import corpus_pipeline
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txledger.llm import packing, tokens


@pytest.fixture(scope="module")
def corpus(spark, odd_texts):
    """Documents in two made-up languages: clean ones, a repeated row, a near
    copy, one without an id, and odd texts. Two columns have names that the
    stages use themselves."""
    random = np.random.default_rng(9)
    parts = {"aa": "the and with ing tion her that".split(), "bb": "der und nicht ung keit ein sch".split()}
    text = lambda lang: " ".join("".join(random.choice(parts[lang], 3)) for _ in range(120))
    rows = [(i, text(lang), lang, lang, i, "x") for i in range(60) for lang in ["ab"[i % 2] * 2]]
    rows += [rows[3], (70, rows[4][1] + " end", "aa", None, 1, None), (None, text("bb"), None, None, None, None)]
    rows += [(100 + i, t, None, None, None, None) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, length long, copies string")


def test_stages_keep_clean_documents(spark, corpus):
    clean = {None, *range(60)}
    docs = corpus_pipeline.known_language(spark, corpus, "")
    ids = [r["doc_id"] for r in docs.collect()]
    assert docs.schema == corpus.schema and clean | {70} <= set(ids) and not {100, 101, 102} & set(ids)
    docs = corpus_pipeline.without_repeated_lines(spark, docs, "")
    assert docs.columns == corpus.columns and clean - {4} <= {r["doc_id"] for r in docs.collect()}
    once = [r["doc_id"] for r in corpus_pipeline.one_of_each_group(spark, corpus, "").collect()]
    assert clean <= set(once) and 70 not in once and once.count(3) == 1 and once.count(None) == 1


def test_the_pipeline_runs_on_odd_and_empty_tables(spark, corpus, scratch):
    for name, rows in (("odd", corpus), ("none", corpus.limit(0))):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
        packed = corpus_pipeline.run(spark, f"{scratch}/{name}")
        found = packing.sequences(packed).collect()
        assert all(r["length"] <= 2048 and len(r["ids"]) == 4 * r["length"] for r in found) and bool(found) == (name == "odd")


def test_packed_sequences_hold_the_documents(spark, corpus):
    """Each document's pieces, read back out of the sequences, are its tokens."""
    packed = packing.packed_tokens(corpus).collect()
    ids = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in packing.sequences(packing.packed_tokens(corpus)).collect()}
    assert sum(map(len, ids.values())) == sum(r["length"] for r in packed)
    tokenizer = Tokenizer.from_str(tokens.tokenizer_json())
    for doc_id, text in {r["doc_id"]: r["text"] for r in corpus.where("doc_id != 3").collect()}.items():
        pieces = sorted((r for r in packed if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        assert np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in ids:
        own = sorted((r for r in packed if r["sequence_id"] == sequence), key=lambda r: r["offset"])
        assert b"".join(bytes(r["ids"]) for r in own) == ids[sequence].tobytes()


def test_columns_may_have_any_names(spark, corpus):
    """Names of columns that the stages make for themselves stay as they are."""
    names = ["removed_words", "_repeats", "_repeat", "_copies", "_copy", "id", "copy", "hash", "maybe", "repeats", "c0", "size"]
    docs = corpus.select("doc_id", "text", *(F.col("length").alias(n) for n in names), "lang", "source")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        rows = kept.where("source is not null").select("doc_id", *names).distinct().collect()
        assert len(rows) > 50 and all(set(r[1:]) == {r["doc_id"]} for r in rows)


def test_without_any_known_language_documents_stay(spark, corpus):
    docs = corpus.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, docs, "").count() == corpus.count()
