import hashlib
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from txledger.llm import jobs, lexicon

#: Made up to be awkward: special tokens, marks, odd white space, contractions, capitals.
TEXTS = ["It's <|endoftext|>so<|ENDOFTEXT|> they'll", "é ́x  İstanbul ΟΔΟΣ ß", "a　b\x85c \x1cd\r\n\te", "x" * 5000, "12 345.6,7", "\0 a\0 a", "，。日本 語"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _packed(words):
    ends = np.cumsum([len(w) for w in words])
    return np.frombuffer(b"".join(words), np.uint8), np.concatenate([[0], ends[:-1]]), ends


def test_transducer_numbers_exactly_its_words():
    words = sorted({w.encode() for w in "a ab abc b bc cats rats bats running walking talk talking é éa".split()})
    made = lexicon.Lexicon.of({w: [i, i + 1] for i, w in enumerate(words)})
    assert made.numbers(*_packed(words)).tolist() == list(range(len(words)))
    others = [b"", b"c", b"at", b"cat", b"runnin", b"talkings", b"\xc3", b"ats"]
    assert (made.numbers(*_packed(others)) == -1).all()
    assert len(made.final) < len({w[:k] for w in words for k in range(len(w) + 1)})  # endings are shared


def test_transducer_without_words():
    assert lexicon.Lexicon.of({}).numbers(*_packed([b"a", b""])).tolist() == [-1, -1]


@pytest.mark.parametrize("size", [1, 20, 1 << 18])
def test_ids_and_texts_are_the_tokenizers_own(spark, documents, odd_texts, tokenizer, size):
    texts = [*odd_texts, *TEXTS]
    docs = documents(texts)
    encoded = lexicon.encode_texts(docs, lexicon.ship_lexicon(docs, size=size))
    rows = {r["doc_id"]: r for r in lexicon.decode_ids(encoded).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_no_documents(spark, documents):
    docs = documents(["a"]).limit(0)
    assert lexicon.decode_ids(lexicon.encode_texts(docs, lexicon.ship_lexicon(docs))).count() == 0


def test_checksums_of_a_folder(spark, documents, odd_texts, tokenizer, scratch):
    documents([*odd_texts, *TEXTS]).write.parquet(f"{scratch}/documents.parquet")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in jobs.word_tokens(spark, scratch).collect():
        ids = tokenizer.encode([*odd_texts, *TEXTS][r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), sha(" ".join(map(str, ids))))
        assert r["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))
