"""Message streams, all in the message columns (msg_id, source_file,
arrived_at, redelivered, payload) so every job reads any of them:

- Parquet files of messages arriving in a folder; each file holds whole
  inbox files, so all messages of an inbox file arrive in the same
  micro-batch;
- a folder where each file is one message, read whole;
- dropped backfill files, each split into its messages;
- a Kafka topic, where Spark's Kafka connector is installed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txledger.schemas import MESSAGE_SCHEMA
from txledger.sources.landing import split_documents


def message_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                   max_files_per_trigger: int | None = None, partitions: int | None = None,
                   max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Messages as a stream with a declared schema (no inference). A batch is
    limited by the number of its files or by their size, not by both.

    `partitions` spreads each micro-batch over that many tasks before
    decoding, for sources that deliver few large splits; left unset, the
    source's own splits are kept."""
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format("parquet")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    messages = reader.load(folder)
    return messages.repartition(partitions) if partitions else messages


def table_stream(spark: SparkSession, data_dir: str, name: str = "tx_messages", max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The deployment's message table, one file or a folder of them, read as a
    stream. (A pattern, since a stream refuses the plain path of one file.)"""
    return message_stream(spark, f"{data_dir}/{name}[.]parquet", max_bytes_per_trigger=max_bytes_per_trigger)


def text_message_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder where every file is one message (a JSON body, possibly over
    several CRLF lines), read whole. The file's path serves as message id
    and inbox file, its modification time as arrival time."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(folder)
    return files.select(
        F.col("_metadata.file_path").alias("msg_id"),
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.lit(False).alias("redelivered"),
        F.col("value").alias("payload"),
    )


def kafka_message_stream(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """Messages from a Kafka topic (needs Spark's Kafka connector on the
    classpath). The record key, or else topic:partition:offset, is the message
    id; topic and partition stand for the inbox file; the broker timestamp is
    the arrival time."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    records = reader.load()
    position = F.concat_ws(":", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return records.select(
        F.coalesce(F.col("key").cast("string"), position).alias("msg_id"),
        F.concat_ws(":", F.col("topic"), F.col("partition").cast("string")).alias("source_file"),
        F.col("timestamp").alias("arrived_at"),
        F.lit(False).alias("redelivered"),
        F.col("value").cast("string").alias("payload"),
    )


def _dropped_messages(files: DataFrame) -> DataFrame:
    """Whole dropped files (file_path, modified_at, content) as messages, one
    for each object or array element, with its `element_no`."""
    elements = files.select("file_path", "modified_at", F.explode(split_documents(F.col("content"))).alias("_e"))
    return elements.select(
        F.concat(F.col("file_path"), F.lit("#"), F.coalesce(F.col("_e.element_no").cast("string"), F.lit("-"))).alias("msg_id"),
        F.col("file_path").alias("source_file"),
        F.col("modified_at").alias("arrived_at"),
        F.lit(False).alias("redelivered"),
        F.col("_e.payload").alias("payload"),
        F.col("_e.element_no").alias("element_no"),
    )


def dropped_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Dropped backfill files as a stream of messages: each file read whole
    and split into its objects or array elements. An element's message id is
    the file path and its position; the file's modification time stands for
    the arrival time. Every job that reads a message stream accepts it."""
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _dropped_messages(reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("content"),
    ))


def dropped_table_stream(spark: SparkSession, data_dir: str, name: str = "landing_files", max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The table of dropped files as a stream of messages, like `dropped_file_stream`."""
    reader = spark.readStream.schema("file_path string, modified_at timestamp, content string").format("parquet")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return _dropped_messages(reader.load(f"{data_dir}/{name}[.]parquet"))
