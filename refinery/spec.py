"""Declarative cleaning steps of a table.

A spec is a mapping, usually read from YAML. Unknown keys are rejected when the spec is
validated, before any data is read, so a misspelt step can never be silently skipped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import yaml
from pyspark.sql import DataFrame

from refinery.operators.clean import map_values, normalize_dates, rename_columns
from refinery.operators.dedupe import KEEP_LAST, deduplicate

CLEAN_STEPS = ("rename", "values", "datecols", "dupe-index", "keep")


def check_keys(name: str, mapping: Mapping[str, Any], allowed: Sequence[str]) -> None:
    unknown = sorted(set(mapping) - set(allowed))
    if unknown:
        raise ValueError(f"spec {name!r} has unknown keys {unknown}; allowed: {sorted(allowed)}")


@dataclass(frozen=True)
class CleanSpec:
    """Optional cleaning steps, applied in the fixed order rename, value map, dates, deduplication."""

    rename: Mapping[str, str] = field(default_factory=dict)
    values: Mapping[str, Mapping[Any, Any]] = field(default_factory=dict)
    datecols: tuple[str, ...] = ()
    dupe_index: tuple[str, ...] = ()
    keep: str = KEEP_LAST

    @classmethod
    def from_mapping(cls, name: str, m: Mapping[str, Any]) -> CleanSpec:
        check_keys(name, m, CLEAN_STEPS)
        return cls(
            rename=dict(m.get("rename") or {}),
            values={k: dict(v) for k, v in (m.get("values") or {}).items()},
            datecols=tuple(m.get("datecols") or ()),
            dupe_index=tuple(m.get("dupe-index") or ()),
            keep=m.get("keep", KEEP_LAST),
        )


def load_yaml(text_or_path: str) -> dict[str, Any]:
    """Read a spec from YAML text or a file path (safe loader: data only)."""
    if "\n" not in text_or_path and text_or_path.endswith((".yml", ".yaml")):
        with open(text_or_path, encoding="utf-8") as fh:
            return yaml.safe_load(fh)
    return yaml.safe_load(text_or_path)


def clean_table(
    df: DataFrame,
    spec: CleanSpec | Mapping[str, Any],
    order: Sequence[str] = ("src_file", "src_line"),
    dedupe: bool = True,
    keep_order_columns: bool = False,
) -> DataFrame:
    """Apply the spec's steps in the fixed order: rename, value map, dates, keyed deduplication.

    Each step runs only when the spec names it, and later steps see the new names. A mapping
    spec is validated first, so an unknown key fails before any data is read. Deduplication
    keeps the row that is last (or first) by the ``order`` columns, which must be present. An
    empty ``order``, as for already-cleaned output, breaks ties on the whole row, so cleaning a
    cleaned table changes nothing. With ``dedupe=False`` every row is kept. The ``order``
    columns are dropped from the result unless ``keep_order_columns`` is set.
    """
    if not isinstance(spec, CleanSpec):
        spec = CleanSpec.from_mapping("table", spec)
    out = df
    if spec.rename:
        out = rename_columns(out, spec.rename)
    if spec.values:
        out = map_values(out, spec.values)
    if spec.datecols:
        out = normalize_dates(out, spec.datecols)
    present_order = [c for c in order if c in out.columns]
    if spec.dupe_index and dedupe:
        if len(present_order) < len(order):
            raise ValueError(f"delivery order {list(order)} is missing; pass order=() to do without it")
        out = deduplicate(out, spec.dupe_index, present_order, spec.keep)
    if not keep_order_columns and present_order:
        out = out.drop(*present_order)
    return out
