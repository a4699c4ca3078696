"""Publishing rows as broker messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def message_value(record: Column) -> Column:
    """A record (map or struct) as UTF-8 JSON bytes, NULL fields written as null."""
    return F.encode(F.to_json(record, {"ignoreNullFields": "false"}), "UTF-8")


def publish_messages(df: DataFrame, record: Column, topic: str, *, fmt: str = "kafka",
                     path: str | None = None, options: dict[str, str] | None = None) -> None:
    """Send each row as one unkeyed JSON message to ``topic``.

    With ``fmt="kafka"`` the connector options name the brokers; with a file format
    the messages land at ``path`` in the broker-record shape (key, value, topic).
    """
    messages = df.select(F.lit(None).cast("binary").alias("key"),
                         message_value(record).alias("value"), F.lit(topic).alias("topic"))
    writer = messages.write.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        writer.option("topic", topic).save()
    else:
        writer.mode("append").save(path)
