"""Live current-weather lookups, one request per distinct location.

The lookup runs inside Spark tasks over the distinct alert locations of a
batch (``mapInPandas``): each location is asked once, the tasks share the
job's request rate, and the result has the shape of the stored reply table, so it
feeds the same parsing and as-of matching.  The fetcher is injected; the
default one calls a public current-weather HTTP endpoint.
"""

from __future__ import annotations

import datetime as dt
import queue
import threading
import time
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerscope.operators.weather import located_alerts
from towerscope.schemas import WEATHER_REPLY
from towerscope.session import run_dir
from towerscope.sinks.publish import exists
from towerscope.sources.weather import READING_NAMES, parse_replies
from towerscope.tasks import ship_by_value

# Current-weather endpoint and the four readings requested from it.
WEATHER_URL = "https://api.open-meteo.com/v1/forecast"
CURRENT_FIELDS = "temperature_2m,wind_speed_10m,rain,cloud_cover"
TIMEOUT_SECONDS = 5

Fetcher = Callable[[float, float], tuple[int, str | None]]


def http_fetch(lat: float, lon: float) -> tuple[int, str | None]:
    """One request; returns (HTTP status, body), or (0, None) on timeout or
    connection failure.  No retry: a failed lookup is recorded as such."""
    url = f"{WEATHER_URL}?latitude={lat}&longitude={lon}&current={CURRENT_FIELDS}&timezone=Africa%2FCairo"
    try:
        with urllib.request.urlopen(url, timeout=TIMEOUT_SECONDS) as resp:
            return int(resp.status), resp.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", "replace")
    except Exception:
        return 0, None


def _within(seconds: float, fetch: Fetcher, lat: float, lon: float) -> tuple[int, str | None]:
    """The reply, or a timeout (0, None) if it fails or takes longer; a late reply is dropped."""
    answer: queue.Queue = queue.Queue()

    def ask():
        try:
            answer.put(fetch(lat, lon))
        except Exception:  # a failed request is recorded, whatever the reason
            answer.put((0, None))

    threading.Thread(target=ask, daemon=True).start()
    try:
        return answer.get(timeout=seconds)
    except queue.Empty:
        return 0, None


def _lookup_batches(fetch: Fetcher, per_second: float, id_base: int, timeout: float):
    def run(batches):
        gap = 1.0 / per_second
        last = time.monotonic()  # the first request waits too, so that tasks in a row keep the rate
        for pdf in batches:
            rows = []
            for number, lat, lon in zip(pdf["_number"], pdf["lat"], pdf["lon"]):
                time.sleep(max(0.0, last + gap - time.monotonic()))
                last = time.monotonic()
                requested = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                status, body = _within(timeout, fetch, float(lat), float(lon))
                rows.append((id_base + int(number), float(lat), float(lon), requested, int(status), body))
            yield pd.DataFrame(rows, columns=[f.name for f in WEATHER_REPLY.fields])
    return run


def lookup_current_weather(locations: DataFrame, fetch: Fetcher = http_fetch, per_second: float = 10.0,
                           id_base: int = 0, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Ask the weather service once per distinct (lat, lon) of ``locations``.

    Returns rows shaped like the stored reply table (request_id, lat, lon,
    requested_at, status, body).  ``per_second`` limits the requests of all tasks
    together: each of a fixed number of tasks gets an equal share.  Lookups have side effects and
    a clock, so the caller should write the result before using it more than once.
    """
    distinct = locations.select("lat", "lon").where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).distinct()
    tasks = max(1, min(locations.sparkSession.sparkContext.defaultParallelism, int(per_second)))
    numbered = distinct.repartition(tasks).withColumn("_number", F.monotonically_increasing_id())
    return numbered.mapInPandas(_lookup_batches(fetch, per_second / tasks, id_base, timeout), WEATHER_REPLY)


def fetch_alert_weather(alerts: DataFrame, stored_replies: str, fetch: Fetcher = http_fetch,
                        per_second: float = 10.0, timeout: float = TIMEOUT_SECONDS) -> DataFrame:
    """Current weather at every location of ``alerts``, appended to the stored replies.

    ``stored_replies`` is the Parquet folder that enrichment reads.  The replies are first written apart
    and appended as a whole, so a job that fails on the way adds none.  Returns one row per location:
    its status, readings (null unless the status is 200) and whether all four are there.
    """
    spark = alerts.sparkSession
    last = 0
    if exists(spark, stored_replies):
        last = spark.read.schema(WEATHER_REPLY).parquet(stored_replies).agg(F.max("request_id")).first()[0]
    asked = f"{run_dir(spark, 'weather_lookup')}/replies"
    lookup_current_weather(located_alerts(alerts), fetch, per_second, (last or 0) + 1, timeout).write.parquet(asked)
    replies = spark.read.schema(WEATHER_REPLY).parquet(asked)
    replies.write.mode("append").parquet(stored_replies)
    ok = F.coalesce(F.col("status") == 200, F.lit(False))
    return parse_replies(replies).select(
        "lat", "lon", "status", *(F.when(ok, F.col(name)).alias(name) for name in READING_NAMES),
        (ok & F.col("complete")).alias("complete"))


ship_by_value(__name__)
