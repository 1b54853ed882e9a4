"""Topics: append-only message streams such as ``daily-repos``.

Where a Kafka connector is deployed a topic is a Kafka topic; otherwise it is
a folder of Parquet message files partitioned by ``topic``, which batch and
streaming readers consume the same way. Messages carry a JSON ``value``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


#: Messages that jobs derive from landed rows: the row and its element they come from, when that was fetched, the url and owner
#: found there (null where ``value`` has an empty string), and which run sent them.
DERIVED_MESSAGE = "source_id bigint, pos int, ts timestamp, url string, owner string, run string, value string, topic string"


def publish_derived(df: DataFrame, topic: str, sink: str) -> DataFrame:
    """Append messages with the columns of ``DERIVED_MESSAGE`` but run and topic; returns those of this run as the topic holds them."""
    run = uuid.uuid4().hex
    publish_topic(df.select("source_id", "pos", "ts", "url", "owner", F.lit(run).alias("run"), "value"), topic, sink)
    return df.sparkSession.read.schema(DERIVED_MESSAGE).parquet(sink).where((F.col("topic") == topic) & (F.col("run") == run))


def publish_topic(df: DataFrame, topic: str, sink: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append every row of ``df`` (which holds a string ``value``) as a message of ``topic``.

    ``fmt="kafka"`` writes ``value`` to the Kafka topic named ``topic``
    (``sink`` is then unused and ``options`` carries the broker settings);
    any file format appends the rows under ``<sink>/topic=<topic>/``.
    """
    if fmt == "kafka":
        (
            df.select(F.col("value").cast("string"))
            .write.format("kafka")
            .options(**(options or {}))
            .option("topic", topic)
            .save()
        )
        return
    df.withColumn("topic", F.lit(topic)).write.mode("append").partitionBy("topic").format(fmt).options(
        **(options or {})
    ).save(sink)


def read_topic(spark: SparkSession, sink: str, topic: str, fmt: str = "parquet") -> DataFrame:
    """All messages published to ``topic`` under a file sink (partition pruned)."""
    return spark.read.format(fmt).load(sink).where(F.col("topic") == topic)
