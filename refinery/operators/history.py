"""Tables over time: versions of a row, values as of a moment, and changes between two states."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from refinery.functions.names import qcol


def versions(states: DataFrame, key: str, day: str) -> DataFrame:
    """Successive states of a key that are equal in all other columns, as one version each.

    ``states`` has one row per key and day. Returns the key, the other columns, ``valid_from`` (the
    version's first day) and ``valid_to`` (the next version's first day; null for the latest). Nulls
    equal each other. A key's window holds at most one row per day.
    """
    attributes = [c for c in states.columns if c not in (key, day)]
    over_days = Window.partitionBy(qcol(key)).orderBy("valid_from")
    state = F.struct(*map(qcol, attributes))
    rows = states.select(qcol(key), *map(qcol, attributes), qcol(day).alias("valid_from"), state.alias("__state"))
    starts = rows.withColumn("__before", F.lag("__state").over(over_days)).where(
        F.col("__before").isNull() | ~F.col("__before").eqNullSafe(F.col("__state"))
    )
    return starts.drop("__before", "__state").withColumn("valid_to", F.lead("valid_from").over(over_days))


def latest_before(events: DataFrame, event_time: str, states: DataFrame, state_time: str, key: str) -> DataFrame:
    """Each event with its key's latest state at or before the event's time (nulls if there is none).

    ``events`` and ``states`` have one row per key and time and share only the key's name. Both run
    through one window in time order, so nothing is multiplied as in a join on a range of times.
    """
    found = [c for c in states.columns if c != key]
    timeline = events.select(
        qcol(key), qcol(event_time).alias("__at"), F.struct(*map(qcol, events.columns)).alias("__event")
    ).unionByName(
        states.select(qcol(key), qcol(state_time).alias("__at"), F.struct(*map(qcol, found)).alias("__state")),
        allowMissingColumns=True,
    )
    # At equal times the state comes first.
    in_time = Window.partitionBy(qcol(key)).orderBy("__at", F.col("__event").isNotNull())
    latest = F.last("__state", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    return timeline.withColumn("__latest", latest).where("__event IS NOT NULL").select("__event.*", "__latest.*")


def changed_rows(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Rows that are new, gone or different between two states of a table with a unique ``key``.

    Returns the key, ``change`` (``added``, ``removed`` or ``changed``), ``changed_columns`` (empty
    unless changed) and the other columns as they are after, null for a removed row.
    """
    columns = [c for c in after.columns if c != key]
    old, new = (
        table.select(qcol(key), F.struct(*map(qcol, columns)).alias(name))
        for table, name in ((before, "__old"), (after, "__new"))
    )
    was, now = F.col("__old"), F.col("__new")
    differing = F.array_compact(
        F.array(*[F.when(~was.getField(c).eqNullSafe(now.getField(c)), F.lit(c)) for c in columns])
    )
    change = F.when(was.isNull(), "added").when(now.isNull(), "removed").when(F.size(differing) > 0, "changed")
    listed = F.when(F.col("change") == "changed", differing).otherwise(F.array().cast("array<string>"))
    return (
        old.join(new, key, "full")
        .withColumn("change", change)
        .where("change IS NOT NULL")
        .select(qcol(key), "change", listed.alias("changed_columns"), *[now.getField(c).alias(c) for c in columns])
    )
