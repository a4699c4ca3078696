"""Broker record sources, bounded and streaming.

The broker connector is a format parameter (``kafka`` on a cluster). Offline, any
dataset of the broker-record envelope works in its place: a Parquet folder or file
holding ``key, value, topic, partition, offset, timestamp, timestampType``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatelake.schemas import MESSAGE_SCHEMA


def broker_options(bootstrap_servers: str, topic: str, *, starting_offsets: str = "latest",
                   security_protocol: str = "SASL_SSL", sasl_mechanism: str = "PLAIN",
                   jaas_config: str | None = None, group_id: str | None = None,
                   fail_on_data_loss: bool = False, min_partitions: int | None = None,
                   max_offsets_per_trigger: int | None = None) -> dict[str, str]:
    """Connector options for one topic: SASL over TLS by default, tolerant of data loss.

    ``min_partitions`` lets the connector split the offset range of one topic partition
    over several tasks, so a partition holding most of the records is not read and
    parsed by one task; ``max_offsets_per_trigger`` bounds the records of one
    micro-batch (an ``availableNow`` drain then runs as several bounded batches).
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "kafka.security.protocol": security_protocol,
        "kafka.sasl.mechanism": sasl_mechanism,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if jaas_config:
        options["kafka.sasl.jaas.config"] = jaas_config
    if group_id:
        options["kafka.group.id"] = group_id
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def _split_path(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file-stream source needs a folder; a single file becomes folder plus filter.

    The file system that the path names is asked, so shared storage works like a local disk.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(place) and files.getFileStatus(place).isFile():
        folder, name = path.rsplit("/", 1)
        return folder, name
    return path, None


def message_batch_source(spark: SparkSession, path_or_topic: str, *,
                         fmt: str = "parquet", options: dict[str, str] | None = None,
                         topic: str | None = None) -> DataFrame:
    """Bounded read of every record, earliest to latest; key and value stay bytes."""
    if fmt == "kafka":
        opts = {"startingOffsets": "earliest", "endingOffsets": "latest", **(options or {})}
        opts.setdefault("subscribe", path_or_topic)
        df = spark.read.format("kafka").options(**opts).load()
    else:
        df = (spark.read.format(fmt).options(**(options or {})).load(path_or_topic)
              .select(*MESSAGE_SCHEMA.fieldNames()))
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def message_stream_source(spark: SparkSession, path_or_topic: str, *,
                          fmt: str = "parquet", options: dict[str, str] | None = None,
                          topic: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of broker records.

    With ``fmt="kafka"`` this subscribes to ``path_or_topic`` using ``options``. With a
    file format it streams every file of the envelope schema under the given folder (or
    the single given file), which is how records are replayed offline.
    """
    if fmt == "kafka":
        opts = {"subscribe": path_or_topic, **(options or {})}
        df = spark.readStream.format("kafka").options(**opts).load()
    else:
        folder, name = _split_path(spark, path_or_topic)
        reader = spark.readStream.format(fmt).schema(MESSAGE_SCHEMA).options(**(options or {}))
        if name:
            reader = reader.option("pathGlobFilter", name)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.load(folder)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df
