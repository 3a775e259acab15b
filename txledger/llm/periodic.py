"""Find and collapse periodic runs: stretches of words that repeat over and over.

The words of many texts together are rewritten by a grammar of pairs (Re-Pair):
frequent pairs become symbols, and pairs of symbols do so again. A run either
lies within a symbol or crosses the boundary between the two halves of one, so
runs are looked for at these boundaries only, once for each symbol, and copied
to all places where the symbol stands."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from txledger.llm.byte_text import mixed, portions, span_hashes, utf8, window_hashes, words
from txledger.llm.line_dedup import run_hashes

LEAST_WORDS, LEAST_PERIODS = 24, 3
_U64 = np.uint64


def _pair_rounds(symbols: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rewrite a sequence of symbols until each text is a single one.

    In each round, a pair is replaced where it is more frequent than the pairs
    that overlap it. When no pair stands twice, neighbours are joined anyway,
    so that every boundary belongs to some symbol. Yields per round: the new
    symbol's number, and the first, middle and end word of each place of it."""
    starts, ends = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    made = int(symbols.max(initial=0)) + 1
    while len(symbols) > 1:
        inner = text[1:] == text[:-1]
        if not inner.any():
            return
        pairs = symbols[:-1].astype(_U64) << _U64(32) | symbols[1:].astype(_U64)
        kind, _ = pd.factorize(pairs)
        counts = np.bincount(kind[inner], minlength=kind.max() + 1)[kind]
        # Ties are broken by the pair itself, so equal stretches are cut alike.
        rank = np.where(inner & (counts > 1), np.minimum(counts, (1 << 20) - 1) << 43 | (mixed(pairs) >> _U64(21)).astype(np.int64), -1)
        left, right = np.concatenate([[-2], rank[:-1]]), np.concatenate([rank[1:], [-2]])
        # Of equal neighbours, as in "a a a a", every second one is taken.
        opens = rank != left
        first = np.maximum.accumulate(np.where(opens, np.arange(len(rank)), 0))
        last = np.flatnonzero(rank != right)[np.cumsum(opens) - 1]
        before = np.where(first > 0, rank[first - 1], -1)
        after = np.where(last + 1 < len(rank), rank[np.minimum(last + 1, len(rank) - 1)], -1)
        chosen = (rank >= 0) & (rank > before) & (rank > after) & ((np.arange(len(rank)) - first) % 2 == 0)
        if not chosen.any():
            place = np.arange(len(rank)) - np.searchsorted(text, text[:-1])
            chosen = inner & (place % 2 == 0)
        at = np.flatnonzero(chosen)
        new, _ = pd.factorize(kind[at])
        yield new, starts[at], ends[at], ends[at + 1]
        symbols = symbols.copy()
        symbols[at], ends[at] = made + new, ends[at + 1]
        made += int(new.max()) + 1
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, text, starts, ends = symbols[kept], text[kept], starts[kept], ends[kept]


def _crossing(hashes: np.ndarray, quads: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray, block: int = 1 << 21) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs within start:end that cross the middle: the number of the boundary,
    first word, word after the last, and period.

    On one side of the middle, such a run has so many words that at least four
    next to the middle are equal to the four a period away from them."""
    run = run_hashes(hashes)
    periods = (end - start) // LEAST_PERIODS
    totals = np.cumsum(periods)
    at = 0
    while at < len(start):
        base = totals[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(totals, base + block, "right")))
        which = np.repeat(np.arange(at, to), periods[at:to])
        period = np.arange(len(which)) - np.repeat(totals[at:to] - periods[at:to] - base, periods[at:to]) + 1
        low, mid, high = start[which], middle[which], end[which]
        for anchor in (mid, mid - period - 4):
            fits = np.flatnonzero((anchor >= low) & (anchor + period + 4 <= high))
            fits = fits[quads[anchor[fits]] == quads[anchor[fits] + period[fits]]]
            first, q, lowest, highest = anchor[fits], period[fits], low[fits], high[fits]
            after, step = first.copy(), 1 << int((end[at:to] - start[at:to]).max()).bit_length()
            while step:  # reach as far as the words equal those a period away
                further = np.flatnonzero(after + q + step <= highest)
                same = run(after[further], after[further] + step) == run(after[further] + q[further], after[further] + q[further] + step)
                after[further[same]] += step
                further = np.flatnonzero(first - step >= lowest)
                same = run(first[further] - step, first[further]) == run(first[further] + q[further] - step, first[further] + q[further])
                first[further[same]] -= step
                step //= 2
            length = after + q - first
            long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
            yield which[fits[long]], first[long], (after + q)[long], q[long]
        at = to


def find_runs(hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of the texts whose words have the given hashes: first word, word
    after the last, and smallest period, ascending by first word and period.

    A run is a stretch with a period, of at least 24 words and three periods,
    that no neighbouring word extends."""
    text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    # Two thirds of a run's words repeat a period later, so a text without equal
    # stretches of 16 words has no run.
    windows, first = window_hashes(hashes, ranges, 16)
    twice = pd.Series(windows ^ mixed(text[first].astype(_U64) + _U64(1))).duplicated().to_numpy()
    some = np.zeros(len(ranges) - 1, bool)
    some[text[first[twice]]] = True
    own = np.flatnonzero(some[text])
    text, hashes = text[own], hashes[own]
    found = []
    if len(own):
        quads = np.zeros(len(own), _U64)
        values, places = window_hashes(hashes, np.searchsorted(text, np.arange(len(ranges))), 4)
        quads[places] = values
        for new, start, middle, end in _pair_rounds(pd.factorize(hashes)[0], text):
            # The first place of each symbol stands for all of them.
            order = np.argsort(new, kind="stable")
            counts = np.bincount(new)
            edges = np.cumsum(counts) - counts
            one = order[edges]
            long = np.flatnonzero((end - start)[one] >= LEAST_WORDS)
            one, counts, edges = one[long], counts[long], edges[long]
            for which, low, high, period in _crossing(hashes, quads, start[one], middle[one], end[one]):
                copies = counts[which]
                offset = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                shift = start[order[np.repeat(edges[which], copies) + offset]] - np.repeat(start[one[which]], copies)
                found.append(np.stack([np.repeat(low, copies) + shift, np.repeat(high, copies) + shift, np.repeat(period, copies)]))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    low, high, period = np.hstack(found)
    # A symbol may cut a run short: keep the runs that no other of their period holds.
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reach = period * (len(own) + 1) + high
    kept = reach > np.concatenate([[-1], np.maximum.accumulate(reach)[:-1]])
    low, high, period = low[kept], high[kept], period[kept]
    # Multiples of a run's period give the same stretch once more.
    order = np.lexsort((period, high, low))
    low, high, period = low[order], high[order], period[order]
    smallest = np.ones(len(low), bool)
    smallest[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    low, high, period = low[smallest], high[smallest], period[smallest]
    order = np.lexsort((period, low))
    return own[low[order]], own[high[order] - 1] + 1, period[order]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs (start, length and period, in words) and collapsed: the
    text's words, joined by single spaces, without those that a run contains
    after its first period.

    Takes `doc_id` and `text`; other columns are left out. A null, empty or
    blank text has no runs and an empty `collapsed`. Every row is judged by
    itself, whether its doc_id is null or repeated. Runs are listed by start,
    then period."""

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text", 2 << 20):
            data, bounds = utf8(batch.column("text"))
            starts, ends, ranges = words(data, bounds)
            first, after, period = find_runs(span_hashes(data, starts, ends), ranges)
            edges = np.searchsorted(first, ranges)
            inside = np.zeros(len(starts) + 1, np.int64)
            np.add.at(inside, first + period, 1)
            np.add.at(inside, after, -1)
            kept = np.cumsum(inside)[:-1] == 0
            # Keep the kept words' bytes, and the byte before each but a text's first: that becomes the space.
            text = np.repeat(np.arange(batch.num_rows), np.diff(ranges))[kept]
            later = np.concatenate([[False], text[1:] == text[:-1]]) if len(text) else np.zeros(0, bool)
            low, high = starts[kept] - later, ends[kept]
            marks = np.zeros(len(data) + 1, np.int8)
            np.add.at(marks, low, 1)
            np.add.at(marks, high, -1)
            letters = data.copy()
            letters[low[later]] = 0x20
            sizes = np.bincount(text, weights=high - low, minlength=batch.num_rows).astype(np.int64)
            letters = letters[np.cumsum(marks[:-1], dtype=np.int8) > 0]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            texts = pa.Array.from_buffers(pa.string(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
            base = np.repeat(ranges[:-1], np.diff(edges))
            runs = pa.StructArray.from_arrays([pa.array(first - base), pa.array(after - first), pa.array(period)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), runs), texts], ["doc_id", "runs", "collapsed"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
