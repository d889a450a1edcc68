"""Tower inventory: cleaning, refresh, profiling, sampling and versioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerscope.functions import rules
from towerscope.schemas import CLEAN_TOWER_COLUMNS, RAW_CELL, RAW_CELL_COLUMNS, REFRESHED_TOWER_COLUMNS

KNOWN_NETS = tuple(rules.OPERATOR_BY_NET)


def _known_operator() -> Column:
    return F.coalesce(F.col("net").isin(*KNOWN_NETS), F.lit(False))


def _located() -> Column:
    """Both coordinates present and neither exactly zero."""
    return F.coalesce(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") != 0) & (F.col("lon") != 0),
        F.lit(False),
    )


def _ranged() -> Column:
    return F.coalesce(F.col("range") > 0, F.lit(False))


def clean_towers(raw: DataFrame) -> DataFrame:
    """Initial load: known operators, located cells, positive range (clean_towers).

    mcc is not checked; repeats are kept.
    """
    return (
        raw.where(_known_operator() & _located() & _ranged())
        .select(
            F.col("cell").alias("tower_id"), "radio", rules.operator_name("net").alias("operator"),
            "net", "lat", "lon", "range", "area",
        )
        .select(*CLEAN_TOWER_COLUMNS)
    )


def refresh_towers(raw: DataFrame) -> DataFrame:
    """Monthly refresh rules (refresh_towers): mcc 602 only, networks 10 and 11
    dropped (a null network kept), null coordinates dropped; zero coordinates,
    zero range and unmapped networks are kept."""
    country = F.coalesce(F.col("mcc") == rules.EGYPT_MCC, F.lit(False))
    not_excluded = ~F.coalesce(F.col("net").isin(*rules.EXCLUDED_NETS_ON_REFRESH), F.lit(False))
    has_coords = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return (
        raw.where(country & not_excluded & has_coords)
        .select(
            F.col("cell").alias("tower_id"), rules.operator_name("net").alias("operator"),
            "radio", "lat", "lon", "area",
        )
        .select(*REFRESHED_TOWER_COLUMNS)
    )


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows left after each cleaning step, in one pass (cleaning_funnel)."""
    op = _known_operator()
    coords = op & _located()
    ranged = coords & _ranged()
    return raw.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(op, 1)).alias("after_operator"),
        F.count(F.when(coords, 1)).alias("after_coordinates"),
        F.count(F.when(ranged, 1)).alias("after_range"),
    )


def quarantine_bad_cells(raw: DataFrame) -> DataFrame:
    """Export rows the initial load drops, with the first rule they fail."""
    reason = (
        F.when(~_known_operator(), F.lit("unknown_operator"))
        .when(~_located(), F.lit("missing_coordinates"))
        .when(~_ranged(), F.lit("no_range"))
    )
    return raw.withColumn("reason", reason).where(F.col("reason").isNotNull()) \
        .select(*RAW_CELL_COLUMNS, "reason")


def operator_tower_counts(towers: DataFrame) -> DataFrame:
    """Towers per operator, largest first (operator_tower_counts)."""
    return towers.groupBy("operator").agg(F.count(F.lit(1)).alias("towers")) \
        .orderBy(F.col("towers").desc(), F.col("operator").asc_nulls_last())


def sample_towers(towers: DataFrame, k: int = 100, seed: int = 0) -> DataFrame:
    """Exactly min(k, n) rows drawn without replacement (sample_towers).

    Rows are ordered by a seeded hash of their values and the first k kept:
    Spark runs this as a distributed top-k that holds at most k rows per
    task, and the same seed and input give the same rows.  Equal rows share
    a hash, so a row is never drawn more often than it occurs.
    """
    cols = towers.columns
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    tie = F.xxhash64(F.lit(seed + 1), *[F.col(c) for c in cols])
    return towers.withColumn("_k", key).withColumn("_t", tie) \
        .orderBy("_k", "_t", *cols).limit(k).drop("_k", "_t")


def co_located_sites(towers: DataFrame) -> DataFrame:
    """Towers sharing exact coordinates, grouped into sites (co_located_sites).

    Sites hold one to a few cells, so the sets of radios and operators are small.
    """
    return towers.groupBy("lat", "lon").agg(
        F.count(F.lit(1)).alias("cells"),
        F.countDistinct("tower_id").alias("towers"),
        F.array_sort(F.collect_set("radio")).alias("radios"),
        F.array_sort(F.collect_set("operator")).alias("operators"),
        F.countDistinct("area").alias("areas"),
    )


def export_quality_report(raw: DataFrame) -> DataFrame:
    """Per-column profile of an export: rows, nulls, zeros, distinct values.

    One pass computes all 14 x 4 figures (distinct counts are planned as one
    expanded aggregate); the single wide row is then unpivoted into 14 rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in RAW_CELL.fields:
        c = F.col(f"`{f.name}`")
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"{f.name}__nulls"))
        if f.dataType.simpleString() == "string":
            aggs.append(F.lit(None).cast("long").alias(f"{f.name}__zeros"))
        else:
            aggs.append(F.count(F.when(c == 0, 1)).alias(f"{f.name}__zeros"))
        aggs.append(F.countDistinct(c).alias(f"{f.name}__distinct"))
    wide = raw.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
            F.col(f"{f.name}__nulls").alias("nulls"), F.col(f"{f.name}__zeros").alias("zeros"),
            F.col(f"{f.name}__distinct").alias("distinct_values"),
        )
        for f in RAW_CELL.fields
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# Tie-break order after ``updated`` when picking the newest version of a cell.
VERSION_ORDER = ["updated", "samples", "range", "lat", "lon", "unit", "created", "changeable", "averageSignal"]
CELL_KEY = ["radio", "mcc", "net", "area", "cell"]


def newest_cell_versions(raw: DataFrame) -> DataFrame:
    """One row per cell key, the newest version (merge_cell_versions).

    ``max_by`` over a struct of the version order is a map-side combinable
    aggregate, so even a key with many versions costs one partial row per task.
    Nulls sort lowest in struct comparison, and null keys group together.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    row = F.struct(*[F.col(c) for c in RAW_CELL_COLUMNS])
    return raw.groupBy(*CELL_KEY).agg(F.max_by(row, version).alias("_r")).select("_r.*")


def merge_cell_versions(existing: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows into a stored dimension: new keys are inserted and
    a stored row is replaced only by a newer version.  Merging the same input
    twice changes nothing, because the result is the newest version per key
    over the union of both."""
    if existing is None:
        return newest_cell_versions(incoming)
    both = existing.select(*RAW_CELL_COLUMNS).unionByName(incoming.select(*RAW_CELL_COLUMNS))
    return newest_cell_versions(both)


def cell_history(stored: DataFrame | None, export: DataFrame) -> DataFrame:
    """Every version of each cell with the time it was valid.

    A version starts at its ``updated`` time and ends where the next one starts.  What is
    put in order per cell is one row per version, however often exports repeat it.
    The order of loading does not matter, and loading an export again changes nothing.
    """
    rows = export.select(*RAW_CELL_COLUMNS)
    if stored is not None:
        rows = stored.select(*RAW_CELL_COLUMNS).unionByName(rows)
    row = F.struct(*RAW_CELL_COLUMNS)
    versions = rows.groupBy(*CELL_KEY, "updated").agg(F.max_by(row, F.struct(*VERSION_ORDER)).alias("_r"))
    order = Window.partitionBy(*CELL_KEY).orderBy("updated")
    return versions.select("_r.*").withColumn("valid_from", F.timestamp_seconds("updated")).withColumns({
        "valid_to": F.lead("valid_from").over(order), "is_current": F.lead(F.lit(True)).over(order).isNull()})


EARTH_RADIUS_M = 6371000.0


def haversine_m(lat1, lon1, lat2, lon2):
    """Great-circle distance in metres between two positions in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(a))


def cell_position_changes(raw: DataFrame) -> DataFrame:
    """Cells whose newest export version differs in time from an earlier one:
    the newest and the previous version (the newest among rows updated
    before it, with the same tie order as the merge), how far the position
    moved in metres and how the coverage range changed.

    Both versions come from map-side combinable ``max_by`` aggregates; the
    only join meets one newest row per key.
    """
    newest = newest_cell_versions(raw)
    n = newest.select(*[F.col(c).alias(f"_n_{c}") for c in RAW_CELL_COLUMNS])
    cond = [F.col(k).eqNullSafe(F.col(f"_n_{k}")) for k in CELL_KEY]
    earlier = raw.join(n, cond, "inner").where(F.col("updated") < F.col("_n_updated")).select(*RAW_CELL_COLUMNS)
    previous = newest_cell_versions(earlier).select(*[F.col(c).alias(f"_p_{c}") for c in RAW_CELL_COLUMNS])
    cond2 = [F.col(f"_n_{k}").eqNullSafe(F.col(f"_p_{k}")) for k in CELL_KEY]
    both = n.join(previous, cond2, "inner")
    return both.select(
        *[F.col(f"_n_{k}").alias(k) for k in CELL_KEY],
        F.col("_p_updated").alias("previous_updated"), F.col("_n_updated").alias("updated"),
        F.col("_p_lat").alias("previous_lat"), F.col("_p_lon").alias("previous_lon"),
        F.col("_n_lat").alias("lat"), F.col("_n_lon").alias("lon"),
        haversine_m(F.col("_p_lat"), F.col("_p_lon"), F.col("_n_lat"), F.col("_n_lon")).alias("moved_m"),
        F.col("_p_range").alias("previous_range"), F.col("_n_range").alias("range"),
        (F.col("_n_range") - F.col("_p_range")).alias("range_change"),
    )
