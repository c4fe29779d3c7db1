"""Publishing ad-click lines to the ad-click topic or to a text folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class KafkaTopic:
    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)


@dataclass(frozen=True)
class TextFolder:
    path: str


def publish_lines(lines: DataFrame, target: KafkaTopic | TextFolder) -> None:
    """Write a ``value`` column of text lines, unkeyed.

    Kafka needs the spark-sql-kafka connector on the classpath; a text folder
    gets one line per record, added to what the folder already holds, as a
    topic would.
    """
    if isinstance(target, KafkaTopic):
        (
            lines.select("value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target.bootstrap_servers)
            .option("topic", target.topic)
            .options(**target.options)
            .save()
        )
    else:
        lines.select("value").write.mode("append").text(target.path)
