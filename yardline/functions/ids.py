"""Player id and name expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_id(column: Column | str) -> Column:
    """Normalise a stats-feed player id so both feeds' spellings compare equal.

    In this order: remove every dash, strip leading zeros, trim surrounding
    white space. The order matters: a leading space shields the zeros behind
    it, so ``' 00-01'`` becomes ``'0001'``. Null stays null.
    """
    c = F.col(column) if isinstance(column, str) else column
    no_dash = F.regexp_replace(c, "-", "")
    no_zeros = F.regexp_replace(no_dash, "^0+", "")
    return F.regexp_replace(no_zeros, r"^\s+|\s+$", "")


def full_name(columns: Sequence[str]) -> Column:
    """A roster player's full name, chosen by which name columns the table has.

    ``display_name`` if the table has it, else ``player_name``, else
    ``first_name || ' ' || last_name`` (null when either part is null). The
    choice is made per table, never per row.
    """
    present = set(columns)
    if "display_name" in present:
        return F.col("display_name")
    if "player_name" in present:
        return F.col("player_name")
    if {"first_name", "last_name"} <= present:
        return F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return F.lit(None).cast("string")


def upper_position(column: Column | str) -> Column:
    """Upper-case a position as sent by a feed; null stays null."""
    return F.upper(F.col(column) if isinstance(column, str) else column)
