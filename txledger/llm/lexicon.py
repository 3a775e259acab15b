"""BPE ids of whole texts by a lexicon of frequent words, and texts of ids.

For tokenizers that drop white space and never join words across it. The most
frequent words of the corpus are compiled, with their ids, into a minimal
acyclic transducer: words share their beginnings and their endings, and the
outputs along a word's path add up to its number, under which its ids are kept.
The transducer is one file that every executor fetches once and maps into
memory. Words that it lacks are merged by the tokenizer itself."""

import mmap
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from txledger.llm.byte_text import mixed, places, portions, span_hashes, utf8, words
from txledger.session import checkpointed, run_folder

WORD_BYTES = 48  # longer words are left out of the lexicon
_U64 = np.uint64
_HEAD = 4  # a file begins with the lengths of its four kinds of arrays
_loaded: dict[str, object] = {}


def word_tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default that of word_bpe_49k.json in the
    folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _tokenizer(definition: str) -> Tokenizer:
    """This process's tokenizer, kept between tasks."""
    if _loaded.get("definition") != definition:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded.update(definition=definition, tokenizer=tokenizer)
    return _loaded["tokenizer"]


class Lexicon:
    """A minimal acyclic transducer over the bytes of words."""

    def __init__(self, edges: np.ndarray, targets: np.ndarray, outputs: np.ndarray, final: np.ndarray, bounds: np.ndarray, ids: np.ndarray):
        self.edges = edges  # state * 256 + byte, ascending; the first state is 0
        self.targets, self.outputs, self.final = targets, outputs, final
        self.bounds, self.ids = bounds, ids  # ids of word number i: ids[bounds[i]:bounds[i + 1]]

    @classmethod
    def of(cls, entries: dict[bytes, list[int]]) -> "Lexicon":
        """Compile words and their ids. The tree of all beginnings is made level
        by level; then, from the longest words up, states with the same
        endings become one, known by equal 64-bit hashes of these endings."""
        listed = sorted(entries)
        sizes = np.array([len(w) for w in listed], np.int64)
        letters = np.zeros((len(listed), int(sizes.max(initial=0)) + 1), np.uint8)
        letters[np.repeat(np.arange(len(listed)), sizes), places(np.zeros(len(listed), np.int64), sizes)] = np.frombuffer(b"".join(listed), np.uint8)
        differs = (letters[1:] != letters[:-1]) | (np.arange(letters.shape[1]) >= np.minimum(sizes[1:], sizes[:-1])[:, None])
        shared = np.concatenate([[-1], differs.argmax(1)]) if len(listed) else np.zeros(0, np.int64)

        # A state is a beginning of some length, named by the first word that has it.
        levels = [np.flatnonzero((sizes >= d) & (shared < d)) for d in range(letters.shape[1])]
        levels[0] = np.zeros(1, np.int64)
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in levels])])
        endings, parents, children, labels, skipped = np.zeros(offsets[-1], _U64), [], [], [], []
        final = np.zeros(offsets[-1], bool)
        for d in range(len(levels) - 1, -1, -1):
            here = slice(offsets[d], offsets[d + 1])
            if len(listed):
                final[here] = sizes[levels[d]] == d
            endings[here] = mixed(endings[here] + final[here].astype(_U64) + _U64(1))
            if d:
                above = np.searchsorted(levels[d - 1], levels[d], "right") - 1
                label = letters[levels[d], d - 1].astype(np.int64)
                np.add.at(endings, offsets[d - 1] + above, mixed(endings[here] + mixed(label.astype(_U64) + _U64(7))))
                parents.append(offsets[d - 1] + above)
                children.append(np.arange(offsets[d], offsets[d + 1]))
                labels.append(label)
                skipped.append(levels[d] - levels[d - 1][above])
        _, first, state = np.unique(endings, return_index=True, return_inverse=True)
        number = np.empty(len(first), np.int64)
        number[np.argsort(first)] = np.arange(len(first))  # the empty beginning comes first
        state = number[state]
        kept = np.zeros(len(endings), bool)
        kept[first] = True
        parents, children, labels, skipped = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (parents, children, labels, skipped))
        own = kept[parents]
        edges = state[parents[own]] * 256 + labels[own]
        order = np.argsort(edges)
        counts = np.array([len(entries[w]) for w in listed], np.int64)
        return cls(edges[order].astype(np.uint32), state[children[own]][order].astype(np.uint32), skipped[own][order].astype(np.uint32),
                   final[np.sort(first)].astype(np.uint32), np.concatenate([[0], np.cumsum(counts)]).astype(np.uint32),
                   np.array([i for w in listed for i in entries[w]], np.uint32))

    def content(self) -> bytes:
        """The transducer as a file: the array lengths, then the arrays."""
        head = [len(self.edges), len(self.final), len(self.bounds), len(self.ids)]
        arrays = (self.edges, self.targets, self.outputs, self.final, self.bounds, self.ids)
        return b"".join(np.asarray(x).astype("<u4").tobytes() for x in (head, *arrays))

    @classmethod
    def mapped(cls, path: str) -> "Lexicon":
        """A transducer file, mapped into memory."""
        with open(path, "rb") as file:
            view = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        edges, states, bounds, ids = np.frombuffer(view, "<u4", _HEAD).tolist()
        arrays, at = [], 4 * _HEAD
        for size in (edges, edges, edges, states, bounds, ids):
            arrays.append(np.frombuffer(view, "<u4", size, at))
            at += 4 * size
        return cls(*arrays)

    def numbers(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The number of each word in `data`, or -1. All words take each step
        through the transducer together."""
        found = np.full(len(starts), -1, np.int64)
        rows = np.flatnonzero(ends > starts)
        at, state, number = starts[rows], np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        while len(rows) and len(self.edges):
            wanted = (state * 256 + data[at]).astype(np.uint32)
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            there = self.edges[edge] == wanted
            rows, at, edge = rows[there], at[there] + 1, edge[there]
            state, number = self.targets[edge].astype(np.int64), number[there] + self.outputs[edge]
            done = at == ends[rows]
            whole = done & (self.final[state] == 1)
            found[rows[whole]] = number[whole]
            rows, at, state, number = (x[~done] for x in (rows, at, state, number))
        return found

    def encode(self, data: np.ndarray, bounds: np.ndarray, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, back to back, and the bounds of each text's ids.
        Every different word is looked up once."""
        starts, ends, ranges = words(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        kind, different = pd.factorize(span_hashes(data, starts, ends))
        first = np.empty(len(different), np.int64)
        first[kind[::-1]] = np.arange(len(kind))[::-1]
        number = self.numbers(data, starts[first], ends[first])
        new = np.flatnonzero(number < 0)
        texts = [data[a:b].tobytes().decode() for a, b in zip(starts[first[new]], ends[first[new]])]
        merged = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        begins, counts = self.bounds[number].astype(np.int64), np.zeros(len(number), np.int64)
        known = number >= 0
        counts[known] = self.bounds[number[known] + 1] - begins[known]
        counts[new] = [len(x) for x in merged]
        begins[new] = len(self.ids) + np.cumsum(counts[new]) - counts[new]
        pool = np.concatenate([self.ids, np.array([i for x in merged for i in x], np.uint32)])
        edges = np.concatenate([[0], np.cumsum(counts[kind])])
        return pool[places(begins[kind], counts[kind])], edges[ranges]


def word_counts(docs: DataFrame) -> DataFrame:
    """word and count of all words of `text`, except those over WORD_BYTES."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            data, bounds = utf8(batch.column("text"))
            starts, ends, _ = words(data, bounds)
            short = ends - starts <= WORD_BYTES
            starts, ends = starts[short], ends[short]
            kind, different = pd.factorize(span_hashes(data, starts, ends))
            first = np.empty(len(different), np.int64)
            first[kind[::-1]] = np.arange(len(kind))[::-1]
            sizes = (ends - starts)[first]
            letters = data[places(starts[first], sizes)]
            edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            names = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(edges), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([names, pa.array(np.bincount(kind, minlength=len(first)))], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("count"))


def ship_lexicon(docs: DataFrame, tokenizer: str | None = None, size: int = 1 << 18) -> str:
    """Compile the most frequent words of all documents, up to `size` of those that
    occur at least twice, and have every executor fetch the file; returns its
    name. It is kept in the shared folder, so executors that join later get it
    too. `size` bounds what reaches the driver (about 10 MB) and changes the
    speed only, never the ids.

    Counts go by eighths of a power of two, so that no task has to sort them."""
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(word_tokenizer_json(tokenizer))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            found = [e.ids for e in tokenizer.encode_batch_fast(batch.column("word").to_pylist(), add_special_tokens=False)]
            yield pa.RecordBatch.from_arrays([batch.column("word").cast(pa.binary()), pa.array(found, pa.list_(pa.int32()))], ["word", "ids"])

    counts = checkpointed(word_counts(docs).where("count > 1").withColumn("step", F.floor(8 * F.log2("count"))))
    held, least = 0, None
    for step, words in sorted(counts.groupBy("step").count().collect(), reverse=True):
        held += words
        if held > size:
            break
        least = step
    frequent = counts.where(F.col("step") >= least) if least is not None else counts.limit(0)
    frequent = frequent.select("word")
    entries = frequent.repartition(spark.sparkContext.defaultParallelism).mapInArrow(merge, "word binary, ids array<int>").toArrow()
    lexicon = Lexicon.of(dict(zip(entries["word"].to_pylist(), entries["ids"].to_pylist())))
    folder = run_folder(spark, "lexicon")
    content = spark.createDataFrame(pa.table({"value": pa.array([lexicon.content()], pa.binary())}))
    # The text writer appends a line break, which the array lengths leave out.
    content.coalesce(1).select(F.col("value").cast("string")).write.text(folder)
    path = spark.read.format("binaryFile").load(folder).where("length > 0").select("path").first()[0]
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_texts(docs: DataFrame, lexicon: str, tokenizer: str | None = None) -> DataFrame:
    """doc_id and ids (array<int>) of every whole text, as the tokenizer gives
    them without added special tokens; special tokens that stand in a text are
    recognised. `lexicon` is a name that `ship_lexicon` returned.

    A null, empty or blank text has no ids. Repeated rows are each encoded;
    other columns are left out."""
    definition = docs.sparkSession.sparkContext.broadcast(word_tokenizer_json(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if _loaded.get("name") != lexicon:
            _loaded.update(name=lexicon, lexicon=Lexicon.mapped(SparkFiles.get(lexicon)))
        for batch in portions(batches, "text", 1 << 20):
            ids, bounds = _loaded["lexicon"].encode(*utf8(batch.column("text")), _tokenizer(definition.value))
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """All rows with the text that their `ids` decode to, as `decoded`, special
    tokens included. Null ids give an empty text; an id without a token gives
    nothing. A column `decoded` of the input is replaced."""
    definition = encoded.sparkSession.sparkContext.broadcast(word_tokenizer_json(tokenizer))
    rows = encoded.drop("decoded")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        # Without a decoder of its own, a tokenizer joins the tokens with spaces.
        tokens = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
        plain = tokenizer.decoder is None and None not in tokens
        for batch in portions(batches, "ids", 1 << 19):
            texts = []
            for ids in batch.column("ids"):
                ids = ids.values.to_numpy() if ids.is_valid else np.zeros(0, np.int32)
                if plain and (not len(ids) or 0 <= ids.min() <= ids.max() < len(tokens)):
                    texts.append(" ".join(map(tokens.__getitem__, ids.tolist())))
                else:
                    texts.append(tokenizer.decode([i for i in ids.tolist() if i >= 0], skip_special_tokens=False))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(decode, f"{kinds}, decoded string")
