"""Joins: N-way key joins with column precedence, and key presence and fan-out reports.

Join strategy is left to Spark: with adaptive execution a side that turns out small at run
time is broadcast, anything else is a sort-merge join. Inputs that were just aggregated on the
join key arrive hash-partitioned on it, so the joins reuse that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refinery.functions.names import qcol
from refinery.session import staged


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the key columns appear once, from the left.

    ``how`` is one of inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a null-safe join: {how}")
    renamed = right.select(
        *[qcol(c).alias(f"__r_{c}") if c in keys else qcol(c) for c in right.columns]
    )
    cond = None
    for k in keys:
        term = left[f"`{k}`"].eqNullSafe(renamed[f"`__r_{k}`"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*[f"__r_{k}" for k in keys])


def join_with_precedence(
    frames: Sequence[DataFrame], keys: Sequence[str], how: str = "inner", null_safe: bool = False
) -> DataFrame:
    """Fold ``frames`` into one join on ``keys``, in order.

    A non-key column that an earlier input already has is dropped from later inputs before
    the join, so the first input's value wins and no column is duplicated or suffixed.
    With ``null_safe`` null keys match each other; by default they match nothing.
    """
    if not frames:
        raise ValueError("nothing to join")
    result = frames[0]
    seen = set(result.columns)
    for frame in frames[1:]:
        missing = [k for k in keys if k not in frame.columns or k not in result.columns]
        if missing:
            raise ValueError(f"join key missing from an input: {missing}")
        keep = [c for c in frame.columns if c in keys or c not in seen]
        frame = frame.select(*[qcol(c) for c in keep])
        if null_safe:
            result = join_null_safe(result, frame, keys, how)
        else:
            result = result.join(frame, on=list(keys), how=how)
        seen |= set(keep)
    return result


def join_spread(left: DataFrame, right: DataFrame, key: str, rows_per_part: int = 1_000_000) -> DataFrame:
    """Inner join on ``key`` in which no key's matches have to meet in one task.

    A key whose joined rows exceed ``rows_per_part`` is split: its left rows are dealt over as many parts as that
    takes, at most one for each of them, and its right rows are repeated for each part. Other keys are joined as
    usual. Rows equal those of a plain join; null keys match nothing. Besides ``key`` the inputs must not share
    columns. The left side is written once, so that a repeated task deals its rows as before.
    """
    shared = (set(left.columns) & set(right.columns)) - {key}
    if shared:
        raise ValueError(f"both inputs have columns {sorted(shared)}")
    left = staged(left.where(qcol(key).isNotNull()), "spread-join")
    counts = join_fanout({"left_rows": (left, key), "right_rows": (right, key)}, "key")
    wanted = F.least(F.ceil(F.col("joined_rows") / rows_per_part), F.col("left_rows"))
    parts = staged(counts.where(F.col("joined_rows") > rows_per_part).select("key", wanted.alias("parts")), "spread-keys")

    def with_parts(df: DataFrame) -> DataFrame:
        row = df.select(qcol(key).alias("key"), F.struct(*[qcol(c) for c in df.columns]).alias("row"))
        return row.withColumn("at", F.monotonically_increasing_id()).join(parts, "key", "left").na.fill(1, ["parts"])

    dealt = with_parts(left).select("key", F.col("row").alias("left"), F.expr("at % parts").alias("part"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    repeated = with_parts(right).select("key", F.col("row").alias("right"), every.alias("part"))
    others = [F.col("right")[c].alias(c) for c in right.columns if c != key]
    return dealt.join(repeated, ["key", "part"]).select("left.*", *others)


def key_presence(frames: dict[str, DataFrame], key: str, out_key: str | None = None) -> DataFrame:
    """Per non-null key value, where it is present: one boolean column per named input.

    Written as a union of the inputs' keys and one grouped aggregate, so a key is shuffled once
    per input partition at most and hot keys are reduced map-side.
    """
    out_key = out_key or key
    names = list(frames)
    tagged = None
    for i, name in enumerate(names):
        part = frames[name].select(qcol(key).alias(out_key)).filter(F.col(out_key).isNotNull()).withColumn(
            "__src", F.lit(i)
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.groupBy(out_key).agg(
        *[F.max(F.col("__src") == i).alias(name) for i, name in enumerate(names)]
    )


def join_fanout(frames: dict[str, tuple[DataFrame, str]], out_key: str) -> DataFrame:
    """Per key present in every input, its row count in each and the rows an inner join yields.

    ``frames`` maps an output column name to ``(frame, key column)``. Instead of materialising
    the join, whose size is the product of the counts, each input is counted per key (partial
    aggregation absorbs hot keys) and only the counts are combined. Null keys match nothing.
    """
    names = list(frames)
    tagged = None
    for i, name in enumerate(names):
        frame, key = frames[name]
        part = frame.select(qcol(key).alias(out_key)).filter(F.col(out_key).isNotNull()).withColumn(
            "__src", F.lit(i)
        )
        tagged = part if tagged is None else tagged.unionByName(part)
    counts = tagged.groupBy(out_key).agg(
        *[F.count_if(F.col("__src") == i).alias(name) for i, name in enumerate(names)]
    )
    product = None
    for name in names:
        product = F.col(name) if product is None else product * F.col(name)
    both = None
    for name in names:
        term = F.col(name) > 0
        both = term if both is None else both & term
    return counts.filter(both).withColumn("joined_rows", product)
