"""Mix sources to target weights, spread evenly over output shards.

Each source's documents are dealt into blocks by a hash of their id. A source fills its target with
whole passes over its blocks and a part of one more; the number of blocks it gives is its quota. A
tree then splits all quotas in halves, level by level, each time by a multivariate hypergeometric
draw, until every output shard has exact quotas of its own. Shards take their blocks from each
source's permuted list, one after another, so no drawn block goes to two shards, and shuffle their
documents locally. Only counts of blocks pass through the tree, never documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from refinery.llm.staging import WORD, staged, text_or_empty, uniform

#: Weights of the sources in order of their names, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)


def planned_mixture(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    total_share: float = 1.5,
    most_passes: int = 2,
    shard_levels: int = 6,
    blocks_per_source: int = 1024,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """``docs`` with a column ``mixture``: what the mixture takes of each document's source and of it.

    Its fields: ``size`` (the text's words; null is empty), ``source_size`` and ``target`` (words of
    the document's source, present and wanted), and ``shards``, the output shard of each time that
    the document is taken (none, if it is left out). There are ``2 ** shard_levels`` shards.

    The mixture holds ``total_share`` of all words. Sources share it by weight, but none goes over
    ``most_passes`` times its own size; what it can't give is shared among the others. Documents
    are taken whole, and a source ends below its target by less than its smallest block left out.
    The choice depends on ids and ``seed`` alone. Rows that share an id are taken together.
    """
    size = F.regexp_count(text_or_empty(text_col), F.lit(WORD)).cast("long")
    block = F.floor(uniform(F.lit(seed), F.col(id_col)) * blocks_per_source).cast("int")
    sized = docs.select(F.col(source_col).alias("source"), size.alias("size"), block.alias("block"))
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    sources = blocks.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.array_sort(F.collect_list(F.struct("block", "words"))).alias("blocks"),
    )
    sources = staged(
        _with_draws(_with_targets(sources, weights, total_share, most_passes), seed), "mixture-sources"
    )
    shards = _split_quotas(sources, shard_levels, seed)
    drawn = (
        sources.join(shards, sources["source"].eqNullSafe(shards["of"]), "left")
        .select(
            "source",
            "source_size",
            "target",
            F.explode("blocks.block").alias("block"),
            F.arrays_zip(F.col("draws").alias("draw"), F.col("shards").alias("shard")).alias("taken"),
        )
        .select(
            F.col("source").alias("of_source"),
            F.col("block").alias("of_block"),
            "source_size",
            "target",
            F.transform(
                F.filter("taken", lambda t: t["draw"] == F.col("block")), lambda t: t["shard"]
            ).alias("shards"),
        )
    )
    drawn = staged(drawn, "mixture-blocks")
    found = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), block.alias("b"))
    return found.join(
        drawn,
        F.col(f"doc.`{source_col}`").eqNullSafe(F.col("of_source")) & (F.col("b") == F.col("of_block")),
    ).select(
        *(f"doc.`{name}`" for name in docs.columns if name != "mixture"),
        F.struct("size", "source_size", "target", "shards").alias("mixture"),
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: a row for each time that a document is taken, in shuffled order.

    Rows keep the columns of ``docs``. A shard's rows lie together in one partition, ordered by a
    hash of the id. Takes the options of :func:`planned_mixture`.
    """
    options = {"seed": 17, "id_col": "doc_id"} | options
    id_col, text_col, source_col = (
        options.get(name, default)
        for name, default in (("id_col", "doc_id"), ("text_col", "text"), ("source_col", "source"))
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"), *{id_col, text_col, source_col})
    taken = planned_mixture(rows, **options).select(
        F.col("row").alias("doc"), F.posexplode("mixture.shards").alias("time", "shard")
    )
    order = F.xxhash64(F.lit(options["seed"]), "shard", "time", F.col(f"doc.`{options['id_col']}`"))
    return (
        taken.repartition(F.col("shard")).sortWithinPartitions("shard", order).select("doc.*")
    )


def _with_targets(
    sources: DataFrame, weights: tuple[int, ...], total_share: float, most_passes: int
) -> DataFrame:
    """Targets of all sources, from one row per source.

    A source gives its weight times a common level, or all it can. Ordered by the level at which
    each source is exhausted, the level that the rest would need rises up to the right one and
    falls after it, so the right one is the largest.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(
        F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights) + 1
    )
    most = (F.col("source_size") * most_passes).cast("double")
    every = Window.partitionBy()
    onwards = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    onwards = onwards.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(every) * total_share
    exhausted = F.sum("most").over(every) - F.sum("most").over(onwards)
    level = (total - exhausted) / F.sum("weight").over(onwards)
    return (
        sources.withColumns({"weight": weight, "most": most})
        .withColumn("level", level)
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(every)))
        .drop("weight", "most", "level")
    )


def _with_draws(sources: DataFrame, seed: int) -> DataFrame:
    """Each source's drawn blocks in permuted order, a block once per pass that takes it."""
    passes = F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)
    ).otherwise(0)
    permuted = F.array_sort(
        F.transform(
            "blocks",
            lambda b: F.struct(
                F.xxhash64(F.lit(seed), F.lit("part"), "source", b["block"]).alias("order"),
                b["block"].alias("block"),
                b["words"].alias("words"),
            ),
        )
    )
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    part = F.aggregate(
        "permuted",
        F.struct(F.lit(0).cast("long").alias("words"), F.array().cast("array<int>").alias("blocks")),
        lambda so_far, b: F.when(
            (b["words"] > 0) & (so_far["words"] + b["words"] <= F.col("rest")),
            F.struct(
                (so_far["words"] + b["words"]).alias("words"),
                F.concat(so_far["blocks"], F.array(b["block"])).alias("blocks"),
            ),
        ).otherwise(so_far),
        lambda so_far: so_far["blocks"],
    )
    whole = F.flatten(F.array_repeat(F.col("blocks.block"), F.col("passes").cast("int")))
    draws = F.transform(
        F.array_sort(
            F.transform(
                F.concat(whole, "part"),
                lambda block, at: F.struct(
                    F.xxhash64(F.lit(seed), F.lit("draw"), "source", at).alias("order"),
                    block.alias("block"),
                ),
            )
        ),
        lambda draw: draw["block"],
    )
    return (
        sources.withColumn("passes", passes)
        .withColumns({"permuted": permuted, "rest": rest})
        .withColumn("part", part)
        .withColumn("draws", draws)
        .select("source", "source_size", "target", "blocks", "draws")
    )


def _split_quotas(sources: DataFrame, levels: int, seed: int) -> DataFrame:
    """Per source (``of``), the shard of each of its draws, from exact quotas for every shard."""
    nodes = (
        sources.where(F.size("draws") > 0)
        .groupBy()
        .agg(
            F.array_sort(
                F.collect_list(F.struct("source", F.size("draws").alias("quota")))
            ).alias("quotas")
        )
        .select(F.lit(0).alias("node"), "quotas")
    )
    for level in range(levels):
        nodes = (
            nodes.select("node", _halved(F.lit(seed), F.lit(level)).alias("halves"))
            .select(F.explode(F.array(_child("left", 0), _child("right", 1))).alias("child"))
            .select("child.*")
        )
    quotas = nodes.select("node", F.explode("quotas").alias("q"))
    return quotas.groupBy(F.col("q.source").alias("of")).agg(
        F.flatten(
            F.transform(
                F.array_sort(F.collect_list(F.struct("node", F.col("q.quota").alias("quota")))),
                lambda q: F.array_repeat(q["node"], q["quota"]),
            )
        ).alias("shards")
    )


def _child(side: str, step: int) -> Column:
    quotas = F.transform(
        "halves", lambda h: F.struct(h["source"].alias("source"), h[side].alias("quota"))
    )
    return F.struct(
        (F.col("node") * 2 + step).alias("node"),
        F.filter(quotas, lambda q: q["quota"] > 0).alias("quotas"),
    )


def _halved(seed: Column, level: Column) -> Column:
    """A multivariate hypergeometric draw of half of the node's blocks, as counts by source.

    Blocks pass one by one; each goes left with the chance that the places left to fill have among
    the blocks left to pass, which gives every half the same chance.
    """
    total = F.aggregate("quotas", F.lit(0), lambda sum_, q: sum_ + q["quota"])
    start = F.struct(
        F.floor(total / 2).cast("int").alias("places"),
        total.alias("blocks"),
        F.array().cast("array<struct<source:string,left:int,right:int>>").alias("halves"),
    )

    def pass_source(state: Column, q: Column) -> Column:
        passed = F.aggregate(
            F.sequence(F.lit(1), q["quota"]),
            F.struct(state["places"].alias("places"), state["blocks"].alias("blocks")),
            lambda s, i: F.struct(
                (
                    s["places"]
                    - (
                        uniform(seed, level, F.col("node"), q["source"], i) * s["blocks"] < s["places"]
                    ).cast("int")
                ).alias("places"),
                (s["blocks"] - 1).alias("blocks"),
            ),
        )
        left = state["places"] - passed["places"]
        return F.struct(
            passed["places"].alias("places"),
            passed["blocks"].alias("blocks"),
            F.concat(
                state["halves"],
                F.array(
                    F.struct(
                        q["source"].cast("string").alias("source"),
                        left.alias("left"),
                        (q["quota"] - left).alias("right"),
                    )
                ),
            ).alias("halves"),
        )

    return F.aggregate("quotas", start, pass_source, lambda state: state["halves"])
