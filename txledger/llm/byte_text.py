"""Vectorised work on the UTF-8 bytes of a whole Arrow batch of texts.

Texts lie back to back in one byte array; `bounds[i]:bounds[i + 1]` is text i.
Spans (words, lines) are pairs of start and end positions in that array and
never cross a text's bounds."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U64 = np.uint64
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = {_MULTIPLIER: np.ones(1, _U64), _INVERSE: np.ones(1, _U64)}

#: White space that separates words: space and the controls tab to carriage return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"): ord("Z") + 1] += 32


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string column; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]: bounds[-1]], bounds - bounds[0]


def portions(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into smaller ones of about `size` bytes, or list items,
    of `column` (at least one row each), so that working memory does not grow
    with the number of rows in a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = pc.list_value_length(values) if pa.types.is_list(values.type) else pc.binary_length(values)
        ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(first, last - first)
            first = last


def places(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1 ... of every range, one range after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True in `inside`, cut at text bounds."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = bounds[(bounds > 0) & (bounds < len(inside))]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    opens[cuts] = inside[cuts]
    closes[cuts - 1] = inside[cuts - 1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and per text the range of its words."""
    starts, ends = runs(~SPACE[data], bounds)
    return starts, ends, np.searchsorted(starts, bounds)


def lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all lines split at "\\n" (an empty text has one empty
    line), and per text the range of its lines."""
    breaks = np.flatnonzero(data == 10)
    owner = np.searchsorted(bounds, breaks, "right") - 1
    counts = np.bincount(owner, minlength=len(bounds) - 1) + 1
    ranges = np.concatenate([[0], np.cumsum(counts)])
    starts, ends = np.empty(ranges[-1], np.int64), np.empty(ranges[-1], np.int64)
    first = np.zeros(ranges[-1], bool)
    first[ranges[:-1]] = True
    starts[first], starts[~first] = bounds[:-1], breaks + 1
    last = np.roll(first, -1)
    ends[last], ends[~last] = bounds[1:], breaks
    return starts, ends, ranges


def powers(base: int, length: int) -> np.ndarray:
    """base ** 0, 1, 2 ... modulo 2 ** 64, at least `length` of them."""
    known = _powers[base]
    while len(known) < length:
        known = np.concatenate([known, known * _U64(pow(base, len(known), 1 << 64))])
        _powers[base] = known
    return known[:length]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    values = (values ^ (values >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> _U64(27))) * _U64(0x94D049BB133111EB)
    return values ^ (values >> _U64(31))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, reach: int = 1 << 20) -> np.ndarray:
    """64-bit rolling hashes of ascending spans; equal bytes get equal hashes
    wherever they stand. Spans are taken in groups of about `reach` bytes."""
    out = np.empty(len(starts), _U64)
    at = 0
    while at < len(starts):
        base = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, base + reach, "right")))
        part = _BYTE_CODES[data[base: ends[to - 1]]]
        sums = np.zeros(len(part) + 1, _U64)
        np.cumsum(part * powers(_MULTIPLIER, len(part)), out=sums[1:])
        low, high = starts[at:to] - base, ends[at:to] - base
        out[at:to] = mixed((sums[high] - sums[low]) * powers(_INVERSE, len(part) + 1)[low] + (high - low).astype(_U64))
        at = to
    return out


def window_hashes(hashes: np.ndarray, ranges: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` neighbouring items of the same text, and the
    index of each window's first item."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, _U64), np.zeros(0, np.int64)
    total = np.zeros(count, _U64)
    for k in range(size):
        total = total * _U64(_MULTIPLIER) + hashes[k: k + count]
    inner = np.zeros(len(hashes) + 1, bool)
    for back in range(1, size):  # windows that would reach into the next text
        inner[ranges[1:][ranges[1:] >= back] - back] = True
    whole = np.flatnonzero(~inner[:count])
    return mixed(total[whole]), whole
