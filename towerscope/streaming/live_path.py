"""The live path: all stages from raw telemetry to archive, topics and serving tables, kept running.

Records are decoded and routed once; the other stages follow the routed records.  Every
stage has its own checkpoint below the path's folder, so a stopped path goes on where it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from towerscope.schemas import FEED_COLUMNS
from towerscope.sinks.serving import FileServingTable
from towerscope.sinks.topics import KafkaTopic
from towerscope.streaming import jobs

# Keys of a record on the live alert topic: the feed's, and when the record was written.
LIVE_ALERT_COLUMNS = [*FEED_COLUMNS, "written_at"]


class LivePath:
    """Stages over a stream of topic records and a function that reads the weather replies stored so far.

    Outputs below ``base``: ``routes`` (valid, dead_letter and unclassified records), ``archive`` and
    ``archive_rejects``, the topics ``alerts`` and ``enriched_alerts``, and the serving tables ``realtime`` and
    ``enriched``.  Topics on Kafka and other serving tables can take their place.
    """

    def __init__(self, spark: SparkSession, messages: DataFrame, replies: Callable[[], DataFrame], base: str, *,
                 alert_topic: str | KafkaTopic | None = None, enriched_topic: str | KafkaTopic | None = None,
                 realtime=None, enriched=None, interval: str = "1 second"):
        self.spark, self.messages, self.replies, self.base, self.interval = spark, messages, replies, base, interval
        self.alert_topic = alert_topic or f"{base}/topics/alerts"
        self.enriched_topic = enriched_topic or f"{base}/topics/enriched_alerts"
        self.realtime = realtime or FileServingTable(f"{base}/serving/realtime_alerts")
        self.enriched = enriched or FileServingTable(f"{base}/serving/enriched_alerts")
        self.queries: list[StreamingQuery] = []

    def start(self) -> LivePath:
        """Start every stage; stages that ran before resume from their checkpoints."""
        base, every = self.base, {"interval": self.interval}
        routed = jobs.read_routed_stream(self.spark, f"{base}/routes")
        # The time of the micro-batch that publishes it: how long after its end an outage became known.
        feed = jobs.feed_stream(routed).withColumn("written_at", F.current_timestamp())
        self.queries = [
            jobs.start_quality_routing(self.messages, f"{base}/routes", f"{base}/checkpoints/quality", **every),
            jobs.start_archive(routed, f"{base}/archive", f"{base}/archive_rejects", f"{base}/checkpoints/archive",
                               stored=True, **every),
            jobs.start_alert_outputs(feed, LIVE_ALERT_COLUMNS, self.alert_topic, self.realtime,
                                     f"{base}/checkpoints/alerts", **every),
            jobs.start_enrichment(jobs.tower_alert_stream(routed), self.replies, self.enriched_topic,
                                  f"{base}/checkpoints/enrichment", self.enriched, **every),
        ]
        return self

    def catch_up(self) -> None:
        """Wait until every record that has arrived is in all outputs; a failed stage raises its error."""
        for query in self.queries:  # the first one feeds the others
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all stages.  What a stage was working on is done again after the next start."""
        for query in self.queries:
            query.stop()
        self.queries = []

    def __enter__(self) -> LivePath:
        return self.start()

    def __exit__(self, *_) -> None:
        self.stop()
