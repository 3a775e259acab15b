import random
import re

from txledger.llm.periodic import collapse_runs


def plain(text):
    """Runs and what is left of a text, by comparing words period by period."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = {}
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(24, 3 * q):
                runs.setdefault((i, j + q - i), q)
            i = j + 1
    runs = sorted((start, length, q) for (start, length), q in runs.items())
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def check(documents, texts):
    found = {r["doc_id"]: ([tuple(x) for x in r["runs"]], r["collapsed"]) for r in collapse_runs(documents(texts)).collect()}
    for i, text in enumerate(texts):
        assert found[i] == plain(text)
    return found


def test_runs_of_random_texts(documents):
    rng = random.Random(3)

    def text():
        words = []
        for _ in range(rng.randint(0, 5)):
            few = rng.choice(["ab", "abc", "abcdefghij"])
            period = [rng.choice(few) for _ in range(rng.randint(1, 25))]
            words += (period * 12)[: rng.randint(0, 150)] if rng.random() < 0.6 else [rng.choice(few) for _ in range(40)]
        return rng.choice([" ", "\n", "  "]).join(words)

    found = check(documents, [text() for _ in range(400)])
    assert sum(len(runs) > 1 for runs, _ in found.values()) > 50


def test_edges_of_a_run(documents):
    once = [str(i) for i in range(8)]
    runs = check(documents, [" ".join(once * 3), " ".join((once * 3)[:-1]), "x " * 23, "x " * 24, " ".join(["a", *once * 3, "b"])])
    assert [len(r) for r, _ in runs.values()] == [1, 0, 0, 1, 1]


def test_odd_texts_and_no_documents(documents, odd_texts):
    long = odd_texts.index("a b c d e f " * 20_000)
    found = {r["doc_id"]: r for r in collapse_runs(documents(odd_texts)).collect()}
    assert [tuple(r) for r in found[long]["runs"]] == [(0, 120_000, 6)] and found[long]["collapsed"] == "a b c d e f"
    for i, text in enumerate(odd_texts):
        if i != long:
            assert ([tuple(x) for x in found[i]["runs"]], found[i]["collapsed"]) == plain(text)
    assert collapse_runs(documents(["a"]).limit(0)).count() == 0
