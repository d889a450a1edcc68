"""Count of what streaming queries leave out because it came too late."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class LateRows(StreamingQueryListener):
    """Adds up the late rows in every progress report of a session's queries, however long they run.

    Rows are counted as they reach the state: readings of one group that arrive late in one
    micro-batch were summed up before, and count as one for each task that read them at most.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._rows = spark, Counter()

    def __enter__(self) -> LateRows:
        self._spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self._spark.streams.removeListener(self)

    def of(self, query: StreamingQuery) -> int:
        """Late rows of a query since the listener was added, restarts from its checkpoint included."""
        self._spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return self._rows[str(query.id)]

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self._rows[str(event.progress.id)] += sum(
            operator.numRowsDroppedByWatermark for operator in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass
