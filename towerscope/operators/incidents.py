"""Tower incidents: from a tower's first bad reading to its next healthy one.

The open incident of each tower is kept as keyed state between micro-batches, so a
tower that stays bad is reported when it starts and when it recovers, not on every
reading.  Readings count in the order in which they were published.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from towerscope.functions import rules
from towerscope.tasks import ship_by_value

# What is kept of an open incident; times are microseconds since 1970, and closed_at is 0 in all records but the last.
OPEN_INCIDENT = ("partition int, offset bigint, opened_at bigint, alerts bigint, first_alert_type string, "
                 "min_signal double")
RECORD = f"event string, tower_id bigint, {OPEN_INCIDENT}, closed_at bigint"
RECORD_COLUMNS = [field.split()[0] for field in RECORD.split(", ")]
INCIDENT_COLUMNS = ["partition", "offset", "tower_id", "opened_at", "closed_at", "alerts", "first_alert_type",
                    "min_signal"]


def _follow_tower(key, batches, state: GroupState):
    """Carry a tower's open incident through the readings of one micro-batch."""
    rows = pd.concat(list(batches)).sort_values(["at", "partition", "offset"], kind="stable")
    partition, offset, at = (rows[name].to_numpy() for name in ("partition", "offset", "at"))
    kind, signal = rows["alert_type"].to_numpy(object), rows["signal_strength"].to_numpy(float)
    bad = rows["alert_type"].notna().to_numpy()
    incident = tuple(state.get) if state.exists else None
    records = []
    starts = np.flatnonzero(np.append(True, bad[1:] != bad[:-1]))
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(rows)]):
        if not bad[start]:
            if incident is not None:
                records.append(("closed", key[0], *incident, int(at[start])))
                incident = None
            continue
        if incident is None:
            incident = (int(partition[start]), int(offset[start]), int(at[start]), 0, kind[start], float("inf"))
            records.append(("opened", key[0], *incident[:3], 1, kind[start], float(signal[start]), 0))
        incident = (*incident[:3], incident[3] + end - start, incident[4], min(incident[5], float(signal[start:end].min())))
    if incident is not None:
        if bad.any():
            records.append(("ongoing", key[0], *incident, 0))
        state.update(incident)
    elif state.exists:
        state.remove()
    if records:
        yield pd.DataFrame(records, columns=RECORD_COLUMNS)


def incident_records(valid: DataFrame) -> DataFrame:
    """What happens to incidents in a stream of valid readings.

    ``event`` is ``opened`` for an incident's first reading, ``closed`` for the tower's next healthy
    one, and ``ongoing`` for the figures so far of an incident that is open when a micro-batch ends.
    All readings that a tower sends within one micro-batch are ordered in one task.
    """
    readings = valid.where(F.col("tower_id").isNotNull()).select(
        "tower_id", "partition", "offset", F.unix_micros("published_at").alias("at"), "signal_strength",
        F.when(rules.is_alert(), rules.alert_type()).alias("alert_type"))
    records = readings.groupBy("tower_id").applyInPandasWithState(
        _follow_tower, RECORD, OPEN_INCIDENT, "append", GroupStateTimeout.NoTimeout)
    closed_at = F.when(F.col("event") == "closed", F.timestamp_micros("closed_at"))
    return records.withColumns({"opened_at": F.timestamp_micros("opened_at"), "closed_at": closed_at}) \
        .select("event", *INCIDENT_COLUMNS)


def latest_incidents(records: DataFrame) -> DataFrame:
    """One row per incident, from the last record about it; an open one has no ``closed_at``."""
    newest = F.max_by(F.struct(*INCIDENT_COLUMNS), F.struct(F.col("closed_at").isNotNull(), "alerts"))
    return records.groupBy("partition", "offset").agg(newest.alias("incident")).select("incident.*")


ship_by_value(__name__)
