"""Repair the turn structure of conversations by aligning it to a grammar of roles.

In a sound conversation an optional system turn comes first and user and assistant turns
alternate, ending with the assistant: the role initials read ``(s?(ua)+)?``. Turns are
aligned by edit distance to that grammar's string of every length that can still win:
the best cost found so far bounds both the lengths to try and the band of cells around
the diagonal to fill. Long conversations are aligned in blocks, once for each role that
can stand before a block, and the blocks' cheapest edits are chained.

The edits are K (keep), R (change the role to user or assistant), D (delete) and I
(insert an empty turn). Of equally cheap lists of edits, the least in ASCII order wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.llm.corpus import WORD_PATTERN, arrow_batch, stored

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
BLOCK_TURNS = 32
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# Turns as the alignment sees them: s, u, a or o (any other role), in capitals where the
# text is cut off, and x for turns that have to go.
MUST_GO = "x"
_ENDS_WELL = r"[.!?][\x20\x09-\x0D]*\z"


def _following(initial: str) -> str:
    """The initial that has to follow another one."""
    return "a" if initial == "u" else "u"


def _target(before: str, length: int) -> str:
    """The string of ``length`` alternating initials that follows ``before``."""
    pair = "au" if before == "u" else "ua"
    return (pair * (length // 2 + 1))[:length]


def _drift(rows: int, columns: int) -> int:
    """Least cost of ending up ``columns`` long after ``rows`` turns."""
    return INSERT * (columns - rows) if columns > rows else DELETE * (rows - columns)


def _align(block: str, target: str, bound: float) -> tuple[int, str] | None:
    """Cheapest edits from ``block`` to ``target``; None if they cost more than ``bound``."""
    above: dict[int, tuple[int, str]] = {}
    for i in range(len(block) + 1):
        here: dict[int, tuple[int, str]] = {}
        turn = block[i - 1] if i else ""
        cut_off = TRUNCATED if turn.isupper() else 0
        for j in range(len(target) + 1):
            if _drift(i, j) + _drift(len(block) - i, len(target) - j) > bound:
                continue
            ways = [] if i or j else [(0, "")]
            if i and j in above:
                ways.append((above[j][0] + DELETE, above[j][1] + "D"))
            if i and turn != MUST_GO and j - 1 in above:
                cost, edits = above[j - 1]
                if turn.lower() == target[j - 1]:
                    ways.append((cost + cut_off, edits + "K"))
                elif target[j - 1] in ROLES:
                    ways.append((cost + cut_off + REROLE, edits + "R"))
            if j - 1 in here and target[j - 1] in ROLES:
                ways.append((here[j - 1][0] + INSERT, here[j - 1][1] + "I"))
            if ways:
                here[j] = min(ways)
        above = here
    return above.get(len(target))


@lru_cache(maxsize=100_000)
def _best_edits(block: str, before: str, is_last: bool) -> dict[str, tuple[int, str]]:
    """Cheapest edits of a block that follows the initial ``before``, by the initial it ends with.

    The last block has one entry, for the best sound ending.
    """
    best: dict[str, tuple[int, str]] = {}
    rows = len(block)
    longest = rows + DELETE * rows // INSERT + 2
    for length in sorted(range(longest + 1), key=lambda n: (_drift(rows, n), n)):
        targets = [_target(before, length)]
        if not before and length:
            targets.append("s" + _target("s", length - 1))
        for target in targets:
            last = target[-1:] or before
            if is_last:
                if last not in SOUND_ENDS:
                    continue
                last = ""
            bound = best[last][0] if last in best else DELETE * rows + INSERT * length
            found = _align(block, target, bound) if _drift(rows, length) <= bound else None
            if found and (last not in best or found < best[last]):
                best[last] = found
    return best


def cheapest_edits(turns: str) -> tuple[int, str]:
    """Cost and edits that bring a conversation, one letter a turn, into the grammar."""
    reached = {"": (0, "")}
    for k in range(0, max(len(turns), 1), BLOCK_TURNS):
        ahead: dict[str, tuple[int, str]] = {}
        for before, (cost, edits) in reached.items():
            options = _best_edits(turns[k:k + BLOCK_TURNS], before, k + BLOCK_TURNS >= len(turns))
            for last, (more, next_edits) in options.items():
                way = (cost + more, edits + next_edits)
                if last not in ahead or way < ahead[last]:
                    ahead[last] = way
        reached = ahead
    return reached[""]


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Conversation turns numbered by turn (null first), then role and text, with their first fault."""
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    whole = Window.partitionBy("conv_id").orderBy(*order)
    alike = Window.partitionBy("conv_id", "role", "text").orderBy(*order)
    fault = (F.when(~F.col("text").rlike(WORD_PATTERN), "blank")
             .when(F.row_number().over(alike) > 1, "duplicate")
             .when(~F.col("text").rlike(_ENDS_WELL), "truncated"))
    return rows.select("*", F.row_number().over(whole).alias("position"), fault.alias("fault"),
                       F.lag(F.substring("role", 1, 1)).over(whole).alias("before"))


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(known)).otherwise(known))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair its structure.

    ``turns`` has conv_id, turn, role and text. Returns conv_id, gaps (missing turn
    numbers), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbouring turns whose roles do not follow each other), cost and audit (one letter
    an edit). Blank and repeated turns are always deleted; keeping a cut-off one costs 1.

    Null roles and texts count as empty, null turns come first, turns without a conv_id
    are left out, other columns are ignored, and no rows give no rows. Of a conversation
    only one letter a turn is gathered, no more than its audit holds.
    """
    pair = F.concat("before", F.substring("role", 1, 1))
    letters = F.array_sort(F.collect_list(F.struct("position", _letter().alias("letter"))))
    shapes = ordered_turns(turns).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        F.count_if(F.col("before").isNotNull() & ~pair.isin("su", "ua", "au")).alias("illegal"),
        F.array_join(letters["letter"], "").alias("shape"))

    @F.pandas_udf("cost long, audit string")
    def align(shape: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([cheapest_edits(s) for s in shape], columns=["cost", "audit"])

    return shapes.withColumn("edits", align("shape")).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "edits.cost", "edits.audit")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired turns that ``audits`` leads to: conv_id, step, edit, role and text.

    Each conversation's turns lie together and in order in one partition. They pass as a
    stream behind their audit, so a conversation may be longer than memory holds.
    """
    schema = "conv_id long, step long, edit string, role string, text string"
    rows = ordered_turns(turns).select("conv_id", "position", "role", "text")
    stream = (audits.select("conv_id", F.lit(0).alias("position"), F.lit("").alias("role"), F.col("audit").alias("text"))
              .unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", "position"))
    arrow = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                       ("text", pa.string())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, k, step, last = None, "", 0, 0, ""
        done: list[list] = []

        def add(edit: str, role: str, text: str) -> None:
            nonlocal step, last
            step, last = step + 1, role[:1]
            done.append([conv_id, step, edit, role, text])

        def insert() -> None:
            nonlocal k
            while edits[k:k + 1] == "I":
                add("I", ROLES[_following(last)], "")
                k += 1

        for batch in batches:
            for row_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                insert()
                if position == 0:
                    conv_id, edits, k, step, last = row_id, text, 0, 0, ""
                    continue
                edit, k = edits[k], k + 1
                if edit != "D":
                    add(edit, role if edit == "K" else ROLES[_following(last)], text)
            yield arrow_batch(done, arrow)
            done.clear()
        insert()
        yield arrow_batch(done, arrow)

    return stream.mapInArrow(apply, schema)


def audit_and_repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The audits of all conversations, worked out once, and the repaired turns."""
    audits = stored(audit_conversations(turns), "audits")
    return audits, repair_conversations(turns, audits)
