"""Language identification by compression: a text is shortest when compressed
with a dictionary of its own language."""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txledger.llm.byte_text import portions

UNKNOWN = "und"
MIN_MARGIN = 0.005
#: Longer texts are compressed in blocks of so many bytes: a dictionary only helps
#: near its start, so the margin would shrink as a text grows.
BLOCK_BYTES = 64 << 10
#: Short matches matter here: they are the endings and small words of a language.
_SEARCH = {"window_log": 20, "hash_log": 17, "chain_log": 17, "search_log": 4, "min_match": 4, "target_length": 16, "strategy": zstandard.STRATEGY_GREEDY}


def excerpt(text: str, size: int, parts: int = 4) -> str:
    """About `size` bytes of a text, in parts from places spread over all of it."""
    content = text.encode()
    if len(content) <= size:
        return text
    part = max(1, size // parts)
    return " ".join(content[at: at + part].decode(errors="ignore") for at in np.linspace(0, len(content) - part, max(1, size // part)).astype(int))


def language_dictionaries(labelled: DataFrame, texts_per_language: int = 200, dictionary_bytes: int = 64 << 10,
                          total_bytes: int = 32 << 20) -> dict[str, bytes]:
    """Sample text of each language, to be used as compression dictionaries.

    Takes `doc_id`, `text` and `lang`; rows with a null are left out. Learns
    from a fixed sample of every label: the `texts_per_language` documents with
    the smallest hash of their id. They share `dictionary_bytes`, or all labels
    share `total_bytes` where they are so many that this is less."""
    known = labelled.select("lang", "text", F.xxhash64("doc_id").alias("hash"), "doc_id").where("lang is not null and text is not null and doc_id is not null")
    by_hash = Window.partitionBy("lang").orderBy("hash")
    first = known.select("lang", "hash").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= texts_per_language)
    chosen = first.groupBy("lang").agg(F.max("hash").alias("last"), F.count("*").alias("texts")).collect()
    if not chosen:
        return {}
    size = min(dictionary_bytes, total_bytes // len(chosen))
    spark = labelled.sparkSession
    shares = spark.createDataFrame([(r["lang"], r["last"], max(8, size // r["texts"])) for r in chosen], "name string, last long, share int")
    cut = F.pandas_udf(lambda texts, shares: pd.Series(list(map(excerpt, texts, shares)), dtype=object), "string")
    sampled = known.join(F.broadcast(shares), (F.col("lang") == F.col("name")) & (F.col("hash") <= F.col("last")))
    parts: dict[str, list[str]] = {}
    for r in sampled.select("lang", "hash", cut("text", "share").alias("part")).orderBy("lang", "hash", "part").collect():
        parts.setdefault(r["lang"], []).append(r["part"])
    return {lang: "\n".join(p).lower().encode()[:size] for lang, p in parts.items()}


def _predictor(dictionaries: dict[str, bytes]) -> Callable[[pa.Array], tuple[list[str], np.ndarray]]:
    """A function from texts to the language of each and the margin by which it
    beats the second best, as a share of the compressed size."""
    names, compressors = list(dictionaries), []
    parameters = zstandard.ZstdCompressionParameters(**_SEARCH)
    for content in dictionaries.values():
        dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(compression_params=parameters)
        compressors.append(zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters))

    def predict(column: pa.Array) -> tuple[list[str], np.ndarray]:
        texts = column.to_pylist()
        langs, margins = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, text in enumerate(texts):
            if not names or not text or not any(map(str.isalpha, text)):
                continue
            content = text.lower().encode()
            blocks = [content[k: k + BLOCK_BYTES] for k in range(0, len(content), BLOCK_BYTES)]
            sizes = [sum(len(c.compress(block)) for block in blocks) for c in compressors]
            best, *others = sorted(sizes)
            langs[i] = names[sizes.index(best)]
            margins[i] = 1 - best / others[0] if others else 1.0
        return langs, margins

    return predict


def identify(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """Predict the language of every whole text.

    Takes `doc_id` and `text`; other columns are left out. Returns doc_id,
    lang_pred, score (0 to 1) and accepted. The score grows with the margin by
    which the best language's compressed size beats the second best;
    `accepted` is false where that margin, as a share of the size, is under
    `min_margin`. Texts that are null or have no letters, and all texts if no
    language was learned, are `und` with score 0 and not accepted. Of equally
    good languages the first by name is taken."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _predictor(shared.value)
        for batch in portions(batches, "text"):
            langs, margins = languages(batch.column("text"))
            known = np.array([x != UNKNOWN for x in langs])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(langs), pa.array(np.where(known, 1 - 0.5 * np.exp(-20 * margins), 0.0)), pa.array(known & (margins >= min_margin))],
                ["doc_id", "lang_pred", "score", "accepted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def with_known_language(docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> DataFrame:
    """The rows whose language `identify` accepts, with all their columns. Every
    row is judged by its own text, whether its doc_id is null or repeated.
    Null, empty and letterless texts go. If no language was learned, nothing
    speaks against any text, and all rows stay."""
    if not dictionaries:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = _predictor(shared.value)
        for batch in portions(batches, "text"):
            langs, margins = languages(batch.column("text"))
            yield batch.filter(pa.array((np.array(langs) != UNKNOWN) & (margins >= min_margin)))

    return docs.mapInArrow(choose, docs.schema)
