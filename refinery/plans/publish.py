"""Publish a refresh without a gap: readers find every table, wholly old or wholly new, at any moment.

Each refresh writes a complete set of tables into a schema of its own. The lasting names are views, and only when
the set is complete are they pointed at it, one after another. A refresh that fails or is stopped
before has changed nothing that readers see. The set that was published before stays until the next refresh
begins, so a read that began in time ends with the old rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from refinery.catalog.tables import drop_schema, ensure_schema, replace_view, view_text
from refinery.plans.catalogue import Catalogue, load_catalogue
from refinery.plans.refresh import full_refresh, published_tables, schema_location


@dataclass(frozen=True)
class Publication:
    """Where readers find the tables: all in ``schema`` but the calendar, which has its own."""

    root: str
    schema: str
    calendar_schema: str

    def _names(self, cat: Catalogue) -> dict[str, str]:
        return published_tables(self.schema, self.calendar_schema, cat)

    def prepare(self, spark: SparkSession, extracts: Mapping[str, DataFrame], catalogue: Catalogue | None = None) -> str:
        """Write, describe and analyze a new set of tables beside the published one; returns its schema.

        First clears away the sets that no lasting name leads to: the one before the published one, and what
        stopped refreshes have left.
        """
        catalogue = catalogue or load_catalogue()
        for schema in (self.schema, self.calendar_schema):
            ensure_schema(spark, schema, schema_location(self.root, schema))
        texts = [view_text(spark, name) for name in self._names(catalogue).values()]
        for database in spark.catalog.listDatabases(f"{self.schema}_set_*"):
            if not any(database.name in text for text in texts):
                drop_schema(spark, database.name)
        new = f"{self.schema}_set_{uuid.uuid4().hex[:12]}"
        full_refresh(spark, extracts, self.root, new, new, catalogue)
        return new

    def publish(self, spark: SparkSession, new: str, catalogue: Catalogue | None = None) -> None:
        """Point the lasting names at the tables of the set ``new``; repeat it if it breaks off half-way."""
        catalogue = catalogue or load_catalogue()
        tables = published_tables(new, new, catalogue)
        for table, name in self._names(catalogue).items():
            replace_view(spark, name, tables[table])

    def refresh(self, spark: SparkSession, extracts: Mapping[str, DataFrame], catalogue: Catalogue | None = None) -> None:
        """Prepare a new set of tables and publish it."""
        self.publish(spark, self.prepare(spark, extracts, catalogue), catalogue)
