"""Corpus jobs over a folder of tables, each (spark, data_dir) -> DataFrame."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.llm import language, lexical_search, lexicon, line_dedup, mixing, near_duplicates, packing, quality, repetition, token_file, vector_search
from txledger.session import checkpointed, run_folder


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens."""
    return packing.packed_documents(table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to token files, read them back, and list
    each document's place and checksum."""
    path = run_folder(spark, "token-files")
    token_file.write_tokens(table(spark, data_dir, "documents"), path)
    return token_file.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the repetition in its text."""
    found = repetition.repetition_rules(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                        "dup_line_share", "dup_ngram_shares")


def _remainder(parts: int) -> Column:
    """Fixed part of a document: CRC-32 of its id's text, modulo `parts`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter is held out of learning."""
    docs = table(spark, data_dir, "documents")
    dictionaries = language.language_dictionaries(docs.where(_remainder(4) != 2))
    return language.identify(docs, dictionaries).select("doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality; a fifth is held out of learning."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").where(_remainder(5) != 0).withColumnRenamed("quality", "label")
    vectors = quality.context_vectors(docs)
    network = quality.train(docs, labels, vectors)
    return quality.quality_scores(docs, vectors, network).select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sizes = checkpointed(mixing.document_sizes(table(spark, data_dir, "documents")))
    return mixing.mix(sizes).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours, by inner product of whole 1/1024 steps, of
    every hundredth embedding."""
    finite = "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    vectors = table(spark, data_dir, "embeddings").where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    return vector_search.top_k(vectors.where("vec_id % 100 = 0"), vectors)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their 3-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=85)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the passages that earlier ones hold."""
    return line_dedup.without_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))


def word_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with the word tokenizer, decode the ids again, and
    list the number of ids and checksums of both."""
    docs = table(spark, data_dir, "documents")
    decoded = lexicon.decode_ids(lexicon.encode_texts(docs, lexicon.ship_lexicon(docs)))
    digits = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(digits, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents most like each benchmark item."""
    return lexical_search.best_documents(table(spark, data_dir, "benchmark"), table(spark, data_dir, "documents"))
