"""Kafka source and sink options for the quote topics.

Topics are read from their earliest offset (a job replays the whole topic on
first start and then resumes from its checkpoint). Connection security is
supplied by the caller at run time; nothing here holds credentials. The
Kafka connector (``spark-sql-kafka-0-10``) must be on the classpath, e.g.
via ``spark.jars.packages``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class BusSecurity:
    """SASL credentials and client settings given at run time."""

    username: str
    password: str = field(repr=False)
    protocol: str = "SASL_SSL"
    mechanism: str = "PLAIN"
    dns_lookup: str | None = "use_all_dns_ips"

    def options(self) -> dict[str, str]:
        def quoted(text: str) -> str:
            return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'

        jaas = ("org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={quoted(self.username)} password={quoted(self.password)};")
        opts = {"kafka.security.protocol": self.protocol, "kafka.sasl.mechanism": self.mechanism,
                "kafka.sasl.jaas.config": jaas}
        if self.dns_lookup:
            opts["kafka.client.dns.lookup"] = self.dns_lookup
        return opts


def source_options(servers: str, topic: str, security: BusSecurity | None = None,
                   group_prefix: str | None = None) -> dict[str, str]:
    """Options for ``readStream.format("kafka")`` reading ``topic`` from its earliest offset."""
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": "earliest",
            "failOnDataLoss": "true"}
    if group_prefix:
        opts["groupIdPrefix"] = group_prefix
    if security:
        opts.update(security.options())
    return opts


def sink_options(servers: str, security: BusSecurity | None = None) -> dict[str, str]:
    """Options for writing to Kafka (the topic is given per write)."""
    opts = {"kafka.bootstrap.servers": servers}
    if security:
        opts.update(security.options())
    return opts


def read_topic_stream(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """A topic as a stream of stored records with the feed table's columns."""
    raw = spark.readStream.format("kafka").options(**options).load()
    return raw.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("record_offset"),
                      F.col("timestamp").alias("record_ts"), F.col("value").cast("string").alias("payload"),
                      F.col("key").cast("string").alias("msg_key"))
