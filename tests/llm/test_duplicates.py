import random
import re

import pytest

from txledger.llm.components import connected_components
from txledger.llm.line_dedup import without_repeats
from txledger.llm.near_duplicates import near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(texts, size, percent):
    """Every pair compared on full shingle sets."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets.append({tuple(words[k: k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(s), c) for s, c in zip(sets, label)]


def edited(choose, words, edits):
    words = list(words)
    for _ in range(edits):
        words[choose.randrange(len(words))] = f"e{choose.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size, percent, block_sets", [(3, 85, 2000), (5, 80, 7)])
def test_groups_match_all_pairs(documents, odd_texts, size, percent, block_sets):
    choose = random.Random(5)
    texts = list(odd_texts)
    for _ in range(12):
        words = [f"w{choose.randrange(5000)}" for _ in range(choose.randrange(3, 150))]
        texts += [edited(choose, words, choose.randrange(6)) for _ in range(choose.randrange(1, 12))]
    found = near_duplicates(documents(texts), size, percent, block_sets=block_sets).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == components(texts, size, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_no_documents(documents):
    assert near_duplicates(documents(["x"]).limit(0)).count() == 0
    assert without_repeats(documents(["x"]).limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_later_copies_of_passages_go(documents, odd_texts):
    line = lambda name, count: " ".join(f"{name}{k}" for k in range(count))
    passage = "\n".join(line(f"p{k}-", 20) for k in range(4))
    texts = [f"{line('a', 30)}\n{passage}\nend", f"{line('b', 30)}\n\n{passage}\n{line('c', 9)}", f"{line('q', 60)}\nx\n{line('q', 60)}",
             f"All rights reserved.\n{line('d', 60)}", f"All rights reserved.\n{line('e', 60)}", *odd_texts]
    rows = without_repeats(documents(texts)).orderBy("doc_id").collect()
    once = ["a b c d e f" if t and len(t) > 1000 else t for t in odd_texts]  # a line that repeats itself
    expected = [texts[0], f"{line('b', 30)}\n\n{line('c', 9)}", f"{line('q', 60)}\nx", *texts[3:5], *once]
    assert [r["text"] for r in rows] == expected
    assert [r["removed_words"] for r in rows[:5]] == [0, 80, 60, 0, 0]
    assert rows[0]["length"] == 0 and rows[1]["source"] is None


def test_every_passage_goes_even_if_its_parts_are_common(documents):
    """Lines are drawn from a few, so parts of a passage stand in many texts."""
    choose = random.Random(3)
    lines = [" ".join(f"{name}{k}" for k in range(choose.randrange(3, 35))) for name in "abcdefghijklmnopqrst"]
    texts = [[choose.choice(lines) for _ in range(choose.randrange(1, 9))] for _ in range(150)]
    size = lambda run: sum(len(line.split()) for line in run)
    runs = lambda text: [(i, j, tuple(text[i:j])) for i in range(len(text)) for j in range(i + 1, len(text) + 1) if size(text[i:j]) >= 50]
    seen = {}
    for row in without_repeats(documents(["\n".join(t) for t in texts])).orderBy("doc_id").collect():
        text = texts[row["doc_id"]]
        required, allowed = set(), set()
        for i, j, run in sorted(runs(text)):
            if run in seen:
                allowed.update(range(i, j))
                if size(run[:-1]) < 50:  # no more lines than the passage needs
                    required.update(range(i, j))
            else:
                seen[run] = row["doc_id"]
        removed = row["removed_words"]
        assert size([text[i] for i in required]) <= removed <= size([text[i] for i in allowed])
        assert removed + len((row["text"] or "").split()) == size(text)


def test_passages_go_wherever_they_start(documents):
    """Copies stand inside longer lines, broken differently, and among copies of their parts."""
    choose = random.Random(8)
    phrases = [[f"{name}{k}" for k in range(choose.randrange(20, 80))] for name in "abcdefghijkl"]
    texts = []
    for _ in range(120):
        words = []
        for _ in range(choose.randrange(1, 8)):
            phrase = choose.choice(phrases)
            words += phrase[choose.randrange(5):] + [f"u{choose.randrange(10**6)}"] * choose.randrange(2)
        texts.append("".join(w + choose.choice("     \n") for w in words))
    seen, removed = set(), 0
    for row in without_repeats(documents(texts)).orderBy("doc_id").collect():
        words, gone = texts[row["doc_id"]].split(), set()
        for k in range(len(words) - 49):
            passage = tuple(words[k: k + 50])
            if passage in seen:
                gone.update(range(k, k + 50))
            seen.add(passage)
        assert row["text"].split() == [w for k, w in enumerate(words) if k not in gone]
        assert row["removed_words"] == len(gone)
        removed += len(gone)
    assert removed > 1000


def test_texts_that_share_an_id_lose_their_own_passages(documents):
    line = lambda name, count: " ".join(f"{name}{k}" for k in range(count))
    texts = [line("p", 60), f"start {line('p', 60)} end", line("z", 70)]
    rows = without_repeats(documents(texts, [1, 2, 2])).collect()
    assert sorted(r["text"] for r in rows) == sorted([texts[0], "start end", texts[2]])
