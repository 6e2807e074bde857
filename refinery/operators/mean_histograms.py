"""Mean histograms that deliveries can be added to and withdrawn from, without reading the other deliveries.

A pivot of means can't be corrected, but its sums and counts can. They are stored per key, with the names of
the deliveries in them. Sums are exact decimals, so a withdrawn value leaves no trace, not even by rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refinery.functions.names import qcol
from refinery.operators.merge import BucketedTable
from refinery.session import staged

SUM = "decimal(38,17)"
DELIVERY = "delivery"


class MeanHistograms:
    """The mean of ``value`` per ``key`` and listed ``label``, over all deliveries now in the table.

    Rows take part as in :func:`refinery.operators.reshape.pivot_mean`: those with a key, a label and a value that
    is neither null nor NaN, repeats included; a label that isn't listed keeps its key but has no mean. Adding a
    delivery that is in the table, or withdrawing one that isn't, changes nothing, so either can be repeated
    after a failure.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, label: str, value: str, labels: Sequence[int]):
        self.key, self.label, self.value, self.labels = key, label, value, list(labels)
        state = f"`{key}` bigint, rows bigint, sums array<{SUM}>, counts array<bigint>, deliveries array<string>"
        self.table = BucketedTable(spark, root, spark.createDataFrame([], state).schema, key)

    def shares_of(self, deliveries: DataFrame, name: Column) -> DataFrame:
        """What each delivery adds to each of its keys; ``name`` tells a row's delivery. Written once, for repeated use."""
        value, label = qcol(self.value), qcol(self.label)
        taking = deliveries.where(qcol(self.key).isNotNull() & label.isNotNull() & value.isNotNull() & ~F.isnan(value))
        exact = value.cast("string").cast("decimal(28,17)")
        listed = [F.when(label == one, exact) for one in self.labels]
        shares = taking.groupBy(self.key, name.alias(DELIVERY)).agg(
            F.count("*").alias("rows"),
            F.array(*[F.coalesce(F.sum(cell), F.lit(0)).cast(SUM) for cell in listed]).alias("sums"),
            F.array(*[F.count(cell) for cell in listed]).alias("counts"),
        )
        return staged(shares, "delivery")

    def deliver(self, delivery: DataFrame, name: str) -> None:
        """Add the rows of the delivery ``name``."""
        self.deliver_all(self.shares_of(delivery, F.lit(name)))

    def withdraw(self, delivery: DataFrame, name: str) -> None:
        """Take the rows of the delivery ``name`` out again, as if it had never come."""
        shares = self.shares_of(delivery, F.lit(name))
        self.table.replace(shares, self._without(shares).where("rows > 0"))

    def deliver_all(self, shares: DataFrame) -> None:
        """Add any number of deliveries, given by :meth:`shares_of`, in one rewrite of the table."""
        stored = self.table.read(only=shares)
        known = stored.select(self.key, F.explode("deliveries").alias(DELIVERY))
        new = shares.join(known, [self.key, DELIVERY], "left_anti").withColumn("deliveries", F.array(DELIVERY))
        every = range(len(self.labels))
        both = stored.unionByName(new.drop(DELIVERY)).groupBy(self.key).agg(
            F.sum("rows").alias("rows"),
            F.array(*[F.sum(F.col("sums")[i]).cast(SUM) for i in every]).alias("sums"),
            F.array(*[F.sum(F.col("counts")[i]) for i in every]).alias("counts"),
            F.flatten(F.collect_list("deliveries")).alias("deliveries"),
        )
        self.table.replace(shares, both)

    def withdraw_each(self, shares: DataFrame) -> DataFrame:
        """Withdraw each of the deliveries alone, all others staying in.

        Each gets a copy of its keys' stored rows to be withdrawn from, so that one pass does for all. Returns these
        copies, with the column ``delivery``; :meth:`means` reads them, and :meth:`deliver_again` ends the withdrawals.
        Deliveries that aren't in the table have no copies.
        """
        return staged(self._without(shares, only=True), "withdrawn")

    def deliver_again(self, withdrawn: DataFrame, shares: DataFrame) -> None:
        """Add each delivery to the copies that it was withdrawn from, and store what results."""
        both = withdrawn.join(_renamed(shares, self.key, DELIVERY), [self.key, DELIVERY])
        columns = _combined(lambda old, new: old + new) | {"deliveries": F.array_append("deliveries", F.col(DELIVERY))}
        # All copies of a key's row hold every delivery again, so any of them will do.
        self.table.replace(withdrawn, both.withColumns(columns).dropDuplicates([self.key]))

    def _without(self, shares: DataFrame, only: bool = False) -> DataFrame:
        """The stored rows of each delivery's keys without it; those that lack it stay as they are, or away by ``only``."""
        both = self.table.read(only=shares).join(_renamed(shares, self.key, DELIVERY), self.key)
        has = F.array_contains("deliveries", F.col(DELIVERY))
        columns = _combined(lambda old, new: old - new) | {"deliveries": F.array_remove("deliveries", F.col(DELIVERY))}
        changed = [F.when(has, new).otherwise(F.col(column)).alias(column) for column, new in columns.items()]
        return (both.where(has) if only else both).select(self.key, DELIVERY, *changed)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """The key, ``rows`` (how many take part) and a column for each label, null without a value."""
        return self.means(self.table.read(only))

    def means(self, rows: DataFrame) -> DataFrame:
        """Stored or withdrawn rows as :meth:`read` shows them, after the columns that they have besides."""
        means = [
            F.when(F.col("counts")[i] > 0, F.col("sums")[i].cast("double") / F.col("counts")[i]).alias(str(label))
            for i, label in enumerate(self.labels)
        ]
        return rows.select(*[c for c in rows.columns if c in (self.key, DELIVERY)], "rows", *means)


def _renamed(shares: DataFrame, *keys: str) -> DataFrame:
    return shares.withColumnsRenamed({column: f"new_{column}" for column in shares.columns if column not in keys})


def _combined(change: Callable[[Column, Column], Column]) -> dict[str, Column]:
    """``rows``, ``sums`` and ``counts`` after a change by the columns of the same names with ``new_`` before them."""
    return {
        "rows": change(F.col("rows"), F.col("new_rows")),
        "sums": F.zip_with("sums", "new_sums", lambda old, new: change(old, new).cast(SUM)),
        "counts": F.zip_with("counts", "new_counts", change),
    }
