"""Topics that take JSON records: a folder of text files, or a topic on Kafka."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from towerscope.sinks.publish import commit_batch


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on Kafka (needs the Kafka connector jar).  A micro-batch that is run again after a failure is sent again."""

    bootstrap_servers: str
    name: str


def publish_records(records: DataFrame, topic: str | KafkaTopic, batch_id: int) -> None:
    """Send the ``value`` of each record of a micro-batch; to a folder, given by its path, each batch goes once."""
    if isinstance(topic, KafkaTopic):
        (records.select("value").write.format("kafka").option("kafka.bootstrap.servers", topic.bootstrap_servers)
         .option("topic", topic.name).save())
    else:
        commit_batch(records, topic, batch_id, "text")
