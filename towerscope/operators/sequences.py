"""Per-tower ordered computations: gaps, trends, flapping, adaptive baselines
and activity sessions.

Ordering a tower's whole history in one task would put the hottest tower's
readings - possibly a third of the stream - on one executor.  Every job here
therefore works in two levels: rows are ordered only within (tower, hour),
which bounds a task by one hour of one tower, and the hours are stitched
together through one small summary row per (tower, hour).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from towerscope.functions import rules
from towerscope.tasks import ship_by_value

BUCKET = "hour"


def _with_bucket(df: DataFrame, time_col: str = "event_time", unit: str = BUCKET) -> DataFrame:
    return df.withColumn("_bucket", F.date_trunc(unit, F.col(time_col)))


def _timed(valid: DataFrame) -> DataFrame:
    return valid.where(F.col("tower_id").isNotNull() & F.col("event_time").isNotNull())


def _seconds_between(later, earlier):
    return (F.unix_micros(later) - F.unix_micros(earlier)).cast("double") / 1e6


def _silence(start, end):
    """A silence, ordered by its length and then the earlier start; null without a start."""
    return F.when(start.isNotNull(), F.struct(_seconds_between(end, start).alias("gap"),
                                              (-F.unix_micros(start)).alias("before")))


def reading_gaps(valid: DataFrame) -> DataFrame:
    """Longest silence of each tower between consecutive distinct event times.

    One pass over the readings: every hour keeps its longest silence beside its first and
    last reading, between which the silences across hours lie.
    """
    times = _with_bucket(_timed(valid).select("tower_id", "event_time").distinct())
    inner = Window.partitionBy("tower_id", "_bucket").orderBy("event_time")
    hours = times.withColumn("_prev", F.lag("event_time").over(inner)).groupBy("tower_id", "_bucket").agg(
        F.min("event_time").alias("_first"), F.max("event_time").alias("_last"), F.count(F.lit(1)).alias("_n"),
        F.max(_silence(F.col("_prev"), F.col("event_time"))).alias("_within"))
    across = F.lag("_last").over(Window.partitionBy("tower_id").orderBy("_bucket"))
    longest = (
        hours.withColumn("_prev_last", across).groupBy("tower_id").agg(
            F.sum("_n").cast("long").alias("readings"),
            F.max(F.greatest("_within", _silence(F.col("_prev_last"), F.col("_first")))).alias("_longest"))
    )
    return longest.select("tower_id", "readings", F.col("_longest.gap").alias("max_gap_seconds"),
                          F.timestamp_micros(-F.col("_longest.before")).alias("gap_start"))


def signal_trend_hourly(valid: DataFrame) -> DataFrame:
    """Hourly mean signal per tower and the change since its previous
    reporting hour.  The lag runs over one row per tower-hour."""
    hourly = _timed(valid).groupBy("tower_id", rules.utc_hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("signal_strength").alias("avg_signal"))
    w = Window.partitionBy("tower_id").orderBy("hour")
    return (
        hourly.withColumn("prev_hour", F.lag("hour").over(w))
        .withColumn("prev_avg_signal", F.lag("avg_signal").over(w))
        .withColumn("change", F.col("avg_signal") - F.col("prev_avg_signal"))
    )


def alert_flapping_towers(valid: DataFrame, k: int = 10) -> DataFrame:
    """Towers whose readings switch between alerting and healthy at least k times."""
    rows = _with_bucket(_timed(valid).select("tower_id", "event_time", "partition", "offset",
                                             rules.is_alert().alias("_state")))
    inner = Window.partitionBy("tower_id", "_bucket").orderBy("event_time", "partition", "offset")
    marked = rows.withColumn("_prev", F.lag("_state").over(inner)) \
        .withColumn("_rn", F.row_number().over(inner))
    hours = marked.groupBy("tower_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("_state"), 1)).alias("_alerts"),
        F.count(F.when(F.col("_prev").isNotNull() & (F.col("_prev") != F.col("_state")), 1)).alias("_flips"),
        F.min_by("_state", "_rn").alias("_first_state"),
        F.max_by("_state", "_rn").alias("_last_state"),
    )
    across = Window.partitionBy("tower_id").orderBy("_bucket")
    stitched = hours.withColumn("_edge", F.coalesce(
        (F.lag("_last_state").over(across) != F.col("_first_state")).cast("long"), F.lit(0)))
    return (
        stitched.groupBy("tower_id").agg(
            F.sum("_n").cast("long").alias("readings"),
            F.sum("_alerts").cast("long").alias("alert_readings"),
            (F.sum("_flips") + F.sum("_edge")).cast("long").alias("transitions"),
        )
        .where(F.col("transitions") >= k)
    )


# --- adaptive signal baseline (exponentially weighted mean) ----------------------

BASELINE_WEIGHT = 0.1          # weight of the newest reading
BASELINE_FLAG_DBM = -15.0      # flag readings this far below the baseline
# Readings are computed in (tower, day) runs: one day of one tower bounds
# the rows a task orders, and the days are stitched by one row each.
BASELINE_BUCKET = "day"

_LOCAL_SCHEMA = T.StructType([
    T.StructField("tower_id", T.LongType()), T.StructField("_bucket", T.TimestampType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("event_time", T.TimestampType()), T.StructField("signal_strength", T.DoubleType()),
    T.StructField("_pos", T.LongType()), T.StructField("_local_before", T.DoubleType()),
    T.StructField("_local_after", T.DoubleType()),
])

_CARRY_SCHEMA = T.StructType([
    T.StructField("tower_id", T.LongType()), T.StructField("_bucket", T.TimestampType()),
    T.StructField("_carry", T.DoubleType()), T.StructField("_is_first_bucket", T.BooleanType()),
])


def _local_baselines(batches):
    """EWMA from zero within each (tower, bucket), over rows that arrive
    sorted by (tower, bucket, event_time, partition, offset).  A run may
    span Arrow batches; the running value is carried across them."""
    decay = 1.0 - BASELINE_WEIGHT
    key, after, pos = None, 0.0, 0
    cols = [f.name for f in _LOCAL_SCHEMA.fields]
    for pdf in batches:
        towers = pdf["tower_id"].to_numpy()
        buckets = pdf["_bucket"].to_numpy()
        signals = pdf["signal_strength"].to_numpy(dtype=float)
        n = len(pdf)
        positions = np.empty(n, dtype=np.int64)
        befores = np.empty(n)
        afters = np.empty(n)
        for i in range(n):
            k = (towers[i], buckets[i])
            if k != key:
                key, after, pos = k, 0.0, 0
            befores[i] = after
            after = decay * after + BASELINE_WEIGHT * signals[i]
            pos += 1
            positions[i] = pos
            afters[i] = after
        yield pdf.assign(_pos=positions, _local_before=befores, _local_after=afters)[cols]


def _carries(batches):
    """Baseline entering each bucket, over bucket summaries sorted by
    (tower, bucket): the previous bucket's entering value decayed over its
    readings plus its own contribution; a tower's first reading seeds it."""
    decay = 1.0 - BASELINE_WEIGHT
    tower, carry = None, 0.0
    for pdf in batches:
        towers = pdf["tower_id"].to_numpy()
        seeds = pdf["_seed"].to_numpy(dtype=float)
        counts = pdf["_n"].to_numpy()
        ends = pdf["_local_end"].to_numpy(dtype=float)
        n = len(pdf)
        out = np.empty(n)
        first = np.zeros(n, dtype=bool)
        for i in range(n):
            if towers[i] != tower:
                tower, carry = towers[i], seeds[i]
                first[i] = True
            out[i] = carry
            carry = carry * decay ** int(counts[i]) + ends[i]
        yield pd.DataFrame({"tower_id": towers, "_bucket": pdf["_bucket"].to_numpy(),
                            "_carry": out, "_is_first_bucket": first})


def tower_signal_baseline(valid: DataFrame) -> DataFrame:
    """Exponentially weighted signal baseline per tower (weight 0.1 on the
    newest reading), with readings more than 15 dB below it flagged.

    The recurrence is linear, so it is computed in two levels: each (tower,
    day) run from zero, in one ordered Python pass over partitions that
    Spark hash-partitions by (tower, day) and sorts; then the value entering
    each day, carried over the tower's daily summaries (one row per day);
    each reading finally adds the carried value decayed by its position.
    """
    rows = _with_bucket(_timed(valid).select("tower_id", "event_time", "partition", "offset", "signal_strength"),
                        unit=BASELINE_BUCKET)
    ordered = rows.repartition("tower_id", "_bucket") \
        .sortWithinPartitions("tower_id", "_bucket", "event_time", "partition", "offset")
    # Used twice below; materialised once in the shared checkpoint folder so
    # the Python pass runs once and a lost executor does not repeat it.
    local = ordered.mapInPandas(_local_baselines, _LOCAL_SCHEMA).checkpoint(eager=True)
    summaries = local.groupBy("tower_id", "_bucket").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by("_local_after", "_pos").alias("_local_end"),
        F.min_by("signal_strength", "_pos").alias("_first_signal"),
    )
    seed_w = Window.partitionBy("tower_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    summaries = summaries.withColumn("_seed", F.first("_first_signal").over(seed_w))
    carry = summaries.repartition("tower_id").sortWithinPartitions("tower_id", "_bucket") \
        .mapInPandas(_carries, _CARRY_SCHEMA)
    decay = 1.0 - BASELINE_WEIGHT
    joined = local.join(carry, ["tower_id", "_bucket"])
    pos = F.col("_pos").cast("double")
    very_first = F.col("_is_first_bucket") & (F.col("_pos") == 1)
    after = F.when(very_first, F.col("signal_strength")).otherwise(
        F.col("_local_after") + F.pow(F.lit(decay), pos) * F.col("_carry"))
    before = F.when(~very_first, F.col("_local_before") + F.pow(F.lit(decay), pos - 1) * F.col("_carry"))
    out = joined.select(
        "partition", "offset", "tower_id", "event_time", "signal_strength",
        before.alias("baseline_before"), after.alias("baseline_after"),
    ).withColumn("deviation", F.col("signal_strength") - F.col("baseline_before"))
    return out.withColumn("flagged", F.coalesce(F.col("deviation") < BASELINE_FLAG_DBM, F.lit(False)))


ship_by_value(__name__)


# --- sessions ------------------------------------------------------------------------

SESSION_GAP = "15 minutes"


def tower_sessions(valid: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Runs of a tower's readings less than ``gap`` apart.

    Sessions are first built inside each (tower, hour) with Spark's session
    window, so no task orders more than one hour of one tower; the pieces
    (a handful per tower and hour) are then chained across hours: a piece
    joins the previous session when it starts before that session's end
    (last reading plus the gap).
    """
    s = F.session_window("event_time", gap)
    pieces = (
        _timed(valid)
        .groupBy("tower_id", F.date_trunc(BUCKET, "event_time").alias("_b"), s.alias("s"))
        .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(rules.is_alert(), 1)).alias("_a"))
        .select("tower_id", F.col("s.start").alias("_start"), F.col("s.end").alias("_end"), "_n", "_a")
    )
    w = Window.partitionBy("tower_id").orderBy("_start")
    open_until = F.max("_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    chained = pieces.withColumn("_new", F.coalesce((F.col("_start") >= open_until).cast("int"), F.lit(1))) \
        .withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return chained.groupBy("tower_id", "_session").agg(
        F.min("_start").alias("session_start"), F.max("_end").alias("session_end"),
        F.sum("_n").cast("long").alias("readings"), F.sum("_a").cast("long").alias("alert_readings"),
    ).drop("_session")
