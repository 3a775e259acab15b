"""Turn a corpus of documents into packed training sequences.

Each stage reads the documents that the one before it kept and wrote."""

from pyspark.sql import DataFrame, SparkSession

from txledger.llm import language, line_dedup, mixing, near_duplicates, packing
from txledger.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is identified with a clear margin. Null, empty and
    letterless texts go; rows that are repeated or have no id are judged alike.
    Where no document has a label to learn from, all stay."""
    return language.with_known_language(docs, language.language_dictionaries(docs))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages that earlier ones hold; those that held
    nothing else go. Null and empty texts and rows without an id stay as they are."""
    return line_dedup.documents_left(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates, and one of repeated
    rows. Texts without words and rows without an id have no duplicates and stay."""
    return near_duplicates.one_of_each_group(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them. A null source is
    one of its own; texts without words come as often as their whole source."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents' token pieces with their places in training sequences, which
    `packing.sequences` puts together. Null and empty texts give an end token,
    and a repeated row is packed as often as it is there."""
    return packing.packed_tokens(docs)


STAGES = [
    ("language", known_language),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", one_of_each_group),
    ("source_mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), run_folder(spark, "pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
