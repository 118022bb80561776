"""Streaming sources and file-system helpers.

The order and screened topics are read with Structured Streaming. In
production they are Kafka topics; offline the same
messages are Parquet files read as a file stream. Either way each source has
its own checkpoint, so the screener and the drain keep separate positions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTAKE_SCHEMA = "request_id bigint, created_at timestamp, topic_partition int, msg_key string, body string"
SCREENED_SCHEMA = "msg_offset bigint, msg_partition int, msg_key string, published_at timestamp, value string"


def file_glob(path: str) -> str:
    """A glob that matches exactly ``path``: a file stream needs a pattern or a folder."""
    if path.endswith("/") or "*" in path or "[" in path:
        return path
    return f"{path[:-1]}[{path[-1]}]"


def kafka_messages(records: DataFrame, schema: str) -> DataFrame:
    """Kafka's records (key, value, partition, offset, timestamp) as the columns of ``schema``.

    The number of a message joins its offset and partition: it is unique in the
    topic and grows within a partition, so the latest record of a key keeps the
    greatest one.
    """
    number = F.shiftleft(F.col("offset").cast("bigint"), 16).bitwiseOR(F.col("partition").cast("bigint"))
    sent, partition, key, text = (F.col("timestamp"), F.col("partition").cast("int"), F.col("key").cast("string"),
                                  F.col("value").cast("string"))
    columns = {"request_id": number, "created_at": sent, "topic_partition": partition, "body": text,
               "msg_offset": number, "published_at": sent, "msg_partition": partition, "value": text, "msg_key": key}
    return records.select(*[columns[name].alias(name) for name in T.StructType.fromDDL(schema).names])


def read_message_stream(spark: SparkSession, path: str, schema: str, *, max_files_per_trigger: int | None = None,
                        kafka_options: dict | None = None) -> DataFrame:
    """A message topic as a streaming DataFrame with the columns of ``schema``, from the earliest position.

    With ``kafka_options`` (at least ``kafka.bootstrap.servers``) ``path`` names
    a Kafka topic, otherwise a folder or file of Parquet messages.

    An unreadable file, or offsets that Kafka no longer holds, fail the batch,
    which a restart reads again: no record is skipped in silence.
    """
    if kafka_options:
        # Topics may have few partitions; splitting offset ranges spreads the
        # JSON decoding over all cores without a shuffle.
        opts = {"startingOffsets": "earliest", "minPartitions": str(spark.sparkContext.defaultParallelism),
                "subscribe": path, **kafka_options}
        return kafka_messages(spark.readStream.format("kafka").options(**opts).load(), schema)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(file_glob(path))


def _at(spark: SparkSession, path: str):
    """(file system, path) of a path on whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    fs, p = _at(spark, path)
    return bool(fs.exists(p))


def _names(spark: SparkSession, path: str, folders: bool) -> list[str]:
    fs, p = _at(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() == folders]


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    return _names(spark, path, folders=True)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path`` (empty when it does not exist)."""
    return _names(spark, path, folders=False)


def read_text(spark: SparkSession, path: str) -> str | None:
    """A small text file, or None when there is none."""
    fs, p = _at(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that readers see whole or not at all; it must not exist."""
    fs, draft = _at(spark, f"{path}.{uuid.uuid4().hex}.draft")
    target = fs.create(draft, False)
    try:
        target.write(bytearray(text, "utf-8"))
    finally:
        target.close()
    final = _at(spark, path)[1]
    if fs.exists(final) or not fs.rename(draft, final):
        raise FileExistsError(path)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


def write_messages(messages: DataFrame, target: str, *, transport: str = "files",
                   kafka_options: dict | None = None, mode: str = "append") -> None:
    """Write (key, value, ...) messages to a topic (Kafka) or a Parquet folder.

    For Kafka, ``target`` is the topic name and only key and value are sent.
    """
    if transport == "kafka":
        (messages.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka").options(**(kafka_options or {})).option("topic", target).save())
        return
    messages.write.mode(mode).parquet(target)
