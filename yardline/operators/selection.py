"""Keep one row per key by an explicit order, as an aggregation.

Choosing a survivor with ``min(struct(order..., row...))`` is a plain
aggregate, so Spark combines map-side before the shuffle and a hot key that
holds a large share of the rows never lands whole in one task, unlike a
``row_number()`` window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class By:
    """One sort key: a column, its direction and where its nulls go."""

    column: str | Column
    ascending: bool = True
    nulls_last: bool = True

    def expr(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def asc(column: str | Column, nulls_last: bool = True) -> By:
    return By(column, True, nulls_last)


def desc(column: str | Column, nulls_last: bool = True) -> By:
    return By(column, False, nulls_last)


def _sort_fields(order: Sequence[By]) -> list[Column]:
    fields: list[Column] = []
    for i, key in enumerate(order):
        c = key.expr()
        null_flag = c.isNull() if key.nulls_last else c.isNotNull()
        fields.append(null_flag.alias(f"n{i}"))
        if key.ascending:
            fields.append(c.alias(f"v{i}"))
        else:
            # Descending keys are negated so a single min() ranks every key.
            fields.append((-c).alias(f"v{i}"))
    return fields


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[By]) -> DataFrame:
    """One row per ``keys``: the first by ``order``, remaining columns as tie-break.

    Descending keys must be numeric (timestamps: pass ``unix_micros(...)``).
    The output keeps the input's columns and column order.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_key = F.struct(*_sort_fields(order), F.struct(*[F.col(c) for c in payload]).alias("row"))
    picked = df.groupBy(*keys).agg(F.min(sort_key).alias("_first"))
    return picked.select(
        *[F.col(c) if c in keys else F.col(f"_first.row.{c}").alias(c) for c in df.columns]
    )


def semi_join_null_safe(df: DataFrame, keys: DataFrame, cols: Sequence[str], how: str = "left_semi") -> DataFrame:
    """``df`` rows whose ``cols`` match (or, for anti, do not match) a row of ``keys``; nulls match nulls.

    The keys grow with the data and compress well, so they are sorted and merged, never
    gathered on the driver to be broadcast.
    """
    right = keys.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).hint("merge")
    cond = [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in cols]
    return df.join(right, cond, how)
