"""Quality rules on repetition: how much of a text lies in repeated n-grams and
lines."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from txledger.llm.byte_text import lines, mixed, portions, span_hashes, utf8, window_hashes, words

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

#: Largest share of a text's word characters that may lie in second and later
#: copies of word n-grams of each length, and of lines.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

COLUMNS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "dup_line_share double, dup_ngram_shares array<double>, base_failed boolean, kept boolean")


def _of_each(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    """Sums of values over each text's range."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[ranges])


def _covered(firsts: np.ndarray, size: int, count: int) -> np.ndarray:
    """Which of `count` words lie in a window of `size` words at `firsts`."""
    change = np.zeros(count + 1, np.int64)
    change[firsts] += 1
    change[firsts + size] -= 1
    return np.cumsum(change[:-1]) > 0


def measures(data: np.ndarray, bounds: np.ndarray, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Repetition measures of each text; all are exact counts."""
    starts, ends, ranges = words(data, bounds)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    chars = points[ends] - points[starts]
    word_chars, hashes = _of_each(chars, ranges), span_hashes(data, starts, ends)
    texts = np.arange(len(bounds) - 1, dtype=np.uint64)
    salt = mixed(texts + np.uint64(1))  # keeps equal n-grams of different texts apart
    owner = np.repeat(salt, np.diff(ranges))

    keys, first = window_hashes(hashes, ranges, 3)
    twice = first[pd.Series(keys ^ owner[first]).duplicated(keep=False).to_numpy()]
    repeated = _of_each(_covered(twice, 3, len(starts)), ranges)

    shares, maybe = [], None
    for size in lengths:
        keys, first = window_hashes(hashes, ranges, size)
        if maybe is not None:  # a repeated n-gram starts where a shorter one repeats
            among = maybe[first]
            keys, first = keys[among], first[among]
        keys = pd.Series(keys ^ owner[first])
        maybe = np.zeros(len(starts), bool)
        maybe[first[keys.duplicated(keep=False).to_numpy()]] = True
        later = _covered(first[keys.duplicated().to_numpy()], size, len(starts))
        shares.append(_of_each(chars * later, ranges) / np.maximum(word_chars, 1))

    opens, closes, line_ranges = lines(data, bounds)
    at = np.searchsorted(starts, opens), np.searchsorted(starts, closes)
    line_chars = np.diff(np.concatenate([[0], np.cumsum(chars)])[np.stack(at)], axis=0)[0]
    again = pd.Series(span_hashes(data, opens, closes) ^ np.repeat(salt, np.diff(line_ranges))).duplicated().to_numpy() & (at[1] > at[0])
    return {"n_words": np.diff(ranges), "word_chars": word_chars, "n_symbols": _of_each(SYMBOLS[data], bounds),
            "n_dup_lines": _of_each(again, line_ranges), "n_repeat_words": repeated,
            "dup_line_share": _of_each(line_chars * again, line_ranges) / np.maximum(word_chars, 1), "dup_ngram_shares": np.stack(shares, 1)}


def repetition_rules(docs: DataFrame, min_words: int = 50, max_repeat: float = 0.5, ngram_limits: dict[int, float] = NGRAM_LIMITS,
                     line_limit: float = LINE_LIMIT) -> DataFrame:
    """Judge every document by its repetition.

    Takes `doc_id` (any type, also null) and `text` (null: empty); other columns
    are left out; repeated rows are each judged. `base_failed` marks texts of
    fewer than `min_words` words, or with more than `max_repeat` of the words in
    repeated 3-grams; `kept` is false for these and for texts with more
    repeated n-grams or lines than the limits."""
    lengths = tuple(sorted(ngram_limits))
    limits = np.array([ngram_limits[n] for n in lengths])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "text"):
            found = measures(*utf8(batch.column("text")), lengths)
            failed = (found["n_words"] < min_words) | (found["n_repeat_words"] > max_repeat * found["n_words"])
            kept = ~failed & (found["dup_line_share"] <= line_limit) & (found["dup_ngram_shares"] <= limits).all(1)
            found["dup_ngram_shares"] = list(found["dup_ngram_shares"])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x) for x in (*found.values(), failed, kept))],
                                             ["doc_id", *found, "base_failed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, {COLUMNS}")
