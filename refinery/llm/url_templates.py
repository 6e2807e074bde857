"""Judge urls by block and allow rules, and those that no rule fits by the template of their path.

The urls of a host form a tree by path segment. A segment that few of its neighbours share, such as an
article's number, is a variable and becomes a wildcard. Branches whose next segments and verdicts are spread
alike become one. What remains of a path is its template. The rules' own verdicts label some urls of a
template; one whose labelled urls are nearly all blocked is blocked as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.llm.staging import staged

#: Segments from this one on count as a single segment.
DEEPEST = 16
WILDCARD = "*"
#: Branches are alike if they differ by no more than chance would allow, or by this part of their urls.
TOLERATED = 0.02
#: The least share of blocked urls, smoothed as if one more of each kind were there, that blocks a template.
PURITY = 0.9
BLOCK, ALLOW = "block", "allow"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host in lower case and the path of a url column; both empty if it is null or has no ``://``."""
    whole = F.coalesce(url, F.lit(""))
    start = F.instr(whole, "://")
    rest = F.when(start > 0, F.substring(whole, start + 3, F.length(whole))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def longest_rule(rules: Sequence[Rule]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, as a struct of ``rule`` and ``verdict``.

    Every url is compared with each rule, so this suits up to some hundred rules.
    """
    choice = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda rule: len(rule.name)):
        fits = (F.concat(F.lit("."), "host").endswith(f".{rule.host}")) & F.col("path").startswith(rule.path)
        found = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        choice = F.when(fits, found).otherwise(choice)
    return choice


def judged_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id") -> DataFrame:
    """``<id_col>, host, path, rule, verdict, template, purity`` for every row of ``pages``.

    ``rule`` is the longest rule that fits, of equally long ones the last given; without one it is null and
    the template decides. Only ``<id_col>`` and ``url`` are read. A missing url has an empty host and path and
    is judged like others of that template. Repeated rows each count and each get a row. An empty table
    gives no rows.
    """
    host, path = host_and_path("url")
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
    segments = F.slice(F.split("path", "/"), 2, 1 << 30)
    deep = F.concat(F.slice("segments", 1, DEEPEST - 1), F.array(F.array_join(F.slice("segments", DEEPEST, 1 << 30), "/")))
    urls = urls.select("*", longest_rule(rules).alias("rule"), segments.alias("segments")).withColumns(
        {"segments": F.when(F.size("segments") > DEEPEST, deep).otherwise(F.col("segments")), "template": F.lit("")}
    )
    urls = staged(urls, "urls")
    for depth in range(urls.agg(F.max(F.size("segments"))).first()[0] or 0):
        urls = staged(_with_segment(urls, depth), "urls")
    counted = {name: F.count_if(F.col("rule.verdict") == name) for name in (BLOCK, ALLOW)}
    purity = (counted[BLOCK] + 1) / (counted[BLOCK] + counted[ALLOW] + 2)
    pure = urls.groupBy("host", "template").agg(purity.alias("purity"))
    judged = F.when(F.col("purity") >= PURITY, BLOCK).otherwise(ALLOW)
    return urls.join(pure, ["host", "template"]).select(
        F.col("id").alias(id_col), "host", "path", "rule.rule",
        F.coalesce("rule.verdict", judged).alias("verdict"), "template", "purity",
    )


def _with_segment(urls: DataFrame, depth: int) -> DataFrame:
    """``urls`` whose templates are one segment longer, where the path has as many."""
    node = ["host", "template"]
    deeper = F.size("segments") > depth
    segment = F.when(deeper, F.get("segments", F.lit(depth)))
    urls = urls.withColumn("segment", segment)
    inner = urls.where(deeper)
    # A literal is more frequent than the root of its neighbours' number, so a node has few of them.
    total = inner.groupBy(node).agg(F.count("*").alias("total"))
    often = inner.groupBy(*node, "segment").agg(F.count("*").alias("n")).where("n > 1")
    literal = often.join(total, node).where("n * n > total").select(*node, "segment", F.col("segment").alias("branch"))
    branch = F.when(F.col("segment").isNotNull(), F.coalesce("branch", F.lit(WILDCARD)))
    urls = urls.join(literal, [*node, "segment"], "left").withColumn("branch", branch)
    urls = urls.join(_merged_branches(urls.where("branch IS NOT NULL"), depth), [*node, "branch"], "left")
    template = F.when(F.col("merged").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), "merged"))
    return urls.select("id", "host", "path", "rule", "segments", template.alias("template"))


def _merged_branches(urls: DataFrame, depth: int) -> DataFrame:
    """``host, template, branch, merged``: branches that are spread alike get one name, that of the first.

    Each branch is compared with all its neighbours that share its most frequent verdict, not with each by itself.
    """
    following = F.get("segments", F.lit(depth + 1))
    kind = F.when(following.isNull(), 0).when(following == "", 1).when(following.rlike("[0-9]"), 2).otherwise(3)
    verdict = F.when(F.col("rule").isNull(), 0).when(F.col("rule.verdict") == ALLOW, 1).otherwise(2)
    cells = range(12)
    spread = F.array(*(F.count_if(verdict * 4 + kind == cell) for cell in cells))
    branches = urls.groupBy("host", "template", "branch").agg(spread.alias("spread"))
    verdicts = [reduce(Column.__add__, (F.col("spread")[v * 4 + k] for k in range(4))) for v in range(3)]
    most = F.greatest(*verdicts)
    branches = branches.withColumns(
        {"main": F.when(verdicts[0] == most, 0).when(verdicts[1] == most, 1).otherwise(2), "n": sum(verdicts[1:], verdicts[0])}
    )
    group = ["host", "template", "main"]
    pooled = branches.groupBy(group).agg(F.array(*(F.sum(F.col("spread")[cell]) for cell in cells)).alias("pool"))
    size = F.aggregate("pool", F.lit(0).cast("long"), lambda a, b: a + b)
    expected = F.transform("pool", lambda count: count * F.col("n") / size)
    terms = F.zip_with("spread", expected, lambda seen, e: F.when(e > 0, (seen - e) * (seen - e) / e).otherwise(0.0))
    distance = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    freedom = F.size(F.filter("pool", lambda count: count > 0)) - 1
    chance = freedom + 3 * F.sqrt(2 * freedom)
    compared = branches.join(pooled, group).withColumn("alike", distance <= F.greatest(chance, TOLERATED * F.col("n")))
    names = compared.where("alike").groupBy(group).agg(F.min("branch").alias("name"), F.count("*").alias("members"))
    merged = F.when(F.col("alike") & (F.col("members") > 1), F.concat("name", F.lit("|.."))).otherwise(F.col("branch"))
    return compared.join(names, group, "left").select("host", "template", "branch", merged.alias("merged"))
