"""Token ids of whole texts, with each distinct piece of text encoded once.

A byte-level BPE tokenizer that splits text at white space before it merges
never joins a character with white space that follows it. Texts can thus be
cut before white space, and the ids of each distinct piece be reused."""

import os

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from txledger.llm.byte_text import SPACE, span_hashes

_encoders: dict[tuple[int, bool], "PieceEncoder"] = {}


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text; by default that of byte_bpe_50k.json in the
    folder that TOKENIZER_DIR names. It is sent to the executors, which need
    no file of their own."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encoder(definition: str, special_text: bool = False) -> "PieceEncoder":
    """This process's encoder for a tokenizer, kept between tasks."""
    key = hash(definition), special_text
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition, special_text)
    return _encoders[key]


class PieceEncoder:
    """Encodes batches of texts and remembers up to `capacity` pieces. A special
    token's string gives that token, or with `special_text` ordinary ones."""

    def __init__(self, definition: str, special_text: bool = False, capacity: int = 1_000_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = special_text
        self.capacity = capacity
        size = self.tokenizer.get_vocab_size()
        # A byte-level token's string has one character for each of its bytes.
        self.lengths = np.array([len(self.tokenizer.id_to_token(i) or "") for i in range(size)], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)  # ascending
        self.slots = np.zeros(0, np.int64)
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.uint32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, back to back, and the bounds of each text's ids."""
        starts, ends, ranges = pieces(data, bounds)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        codes, distinct = pd.factorize(span_hashes(data, starts, ends))
        order = np.argsort(distinct)
        first = np.empty(len(distinct), np.int64)
        first[codes[::-1]] = np.arange(len(codes))[::-1]
        if len(self.keys) + len(distinct) > self.capacity:
            self._forget()
        at = np.searchsorted(self.keys, distinct[order])
        known = np.zeros(len(order), bool)
        known[at < len(self.keys)] = self.keys[at[at < len(self.keys)]] == distinct[order][at < len(self.keys)]
        new = order[~known]
        if len(new):
            self._learn(data, starts[first[new]], ends[first[new]])
            slots = np.arange(len(self.starts) - len(new), len(self.starts))
            self.keys = np.insert(self.keys, at[~known], distinct[new])
            self.slots = np.insert(self.slots, at[~known], slots)
        slot = self.slots[np.searchsorted(self.keys, distinct)][codes]
        counts = self.counts[slot]
        total = np.concatenate([[0], np.cumsum(counts)])
        return self.pool[np.repeat(self.starts[slot] - total[:-1], counts) + np.arange(total[-1])], total[ranges]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, reach: int = 1 << 16) -> None:
        """Encode new pieces. Most are joined into longer texts, which costs
        far less than a call for each; those that could merge with a
        neighbour are encoded alone."""
        head, tail = data[starts], data[ends - 1]
        closed = _SOLID[tail] | (tail >= 0x80) & _SOLID_LEAD[data[np.maximum(ends - 2, 0)]] & (ends - starts > 1)
        joined = (SPACE[head] | _SOLID[head] | _SOLID_LEAD[head]) & closed
        at_pool, counts, added, size = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), [self.pool], len(self.pool)
        for i in np.flatnonzero(~joined):
            found = np.array(self._ids(data[starts[i]: ends[i]].tobytes().decode()), np.uint32)
            at_pool[i], counts[i] = size, len(found)
            added.append(found)
            size += len(found)
        members = np.flatnonzero(joined)
        bare = ~SPACE[head[members]]  # a line break before such a piece keeps it apart
        sizes = (ends - starts)[members] + bare
        totals = np.cumsum(sizes)
        at = 0
        while at < len(members):
            before = totals[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(totals, before + reach, "right")))
            group, lone, closes = members[at:to], bare[at:to], totals[at:to] - before
            opens = closes - sizes[at:to]
            text = data[np.maximum(np.repeat(starts[group] - lone - opens, sizes[at:to]) + np.arange(closes[-1]), 0)]
            text[opens[lone]] = 10
            found = np.array(self._ids(text.tobytes().decode()), np.uint32)
            last = np.searchsorted(np.cumsum(self.lengths[found]), closes) + 1
            first = np.concatenate([[0], last[:-1]]) + lone
            at_pool[group], counts[group] = size + first, last - first
            added.append(found)
            size += len(found)
            at = to
        self.starts, self.counts = np.concatenate([self.starts, at_pool]), np.concatenate([self.counts, counts])
        self.pool = np.concatenate(added)


#: ASCII bytes that are no white space and no control; first bytes of two-byte
#: characters above U+00FF, none of which is white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID_LEAD = np.zeros(256, bool)
_SOLID_LEAD[0xC3:0xE0] = True


def pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts before each white space that follows a character known to be
    none: starts, ends, and per text the range of its pieces."""
    solid = _SOLID[data]
    solid[1:] |= _SOLID_LEAD[data[:-1]] & (data[1:] >= 0x80)
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = SPACE[data[1:]] & solid[:-1]
    cut[bounds[:-1][bounds[1:] > bounds[:-1]]] = True
    cut[-1] = False
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data))[: len(starts)], np.searchsorted(starts, bounds)
