"""Prefix trie of conversations, with subtree totals by centroid decomposition.

Every distinct sequence of first turns is a node; conversations that start alike share
their first nodes. A node is named by its smallest member and its depth.

To total a value over every subtree, each component of the forest of parent edges is cut
at its centroid, the deepest node with at least half of the component's turns at or below
it. What lies at or below the centroid within the component is added to every node on the
path from the centroid to the component's top; then the parts are cut in the same way. As
parts halve, long paths and hot branches take few rounds. Components with too many turns
for one task are cut by joins, the others within tasks.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yardline.llm.corpus import digest_runs, stored

VALUES = ("n_leaves", "saved_tokens")


def _hashes() -> list[Column]:
    """Two 60-bit numbers from the SHA-256 of a turn and its place."""
    turn = F.concat_ws(":", "depth", F.length("role"), "role", "text")
    digest = F.sha2(turn, 256)
    return [F.conv(F.substring(digest, start, 15), 16, 10).cast("long") for start in (1, 16)]


def prefix_rows(turns: DataFrame, members: DataFrame) -> DataFrame:
    """One row per conversation and depth, from depth 0: the key of its prefix and of the prefix before.

    A prefix's key combines the hashes of its turns and their places, so it is built up turn
    by turn. ``below`` counts the conversation's rows from this depth on.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("is_turn"),
                        F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    listed = members.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("is_turn"),
                            F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"))
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy("is_turn", F.col("turn").asc_nulls_first(), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.unionByName(listed).where(F.col("conv_id").isNotNull()).select(
        "*", F.row_number().over(order).alias("place"), F.sum("is_turn").over(so_far).cast("int").alias("depth"),
        F.sum("is_turn").over(whole).alias("turns"))
    hashed = numbered.select("*", *[F.when(F.col("is_turn") == 1, h).otherwise(0).alias(f"h{i}")
                                    for i, h in enumerate(_hashes())])
    keyed = hashed.select("*", *[F.bit_xor(f"h{i}").over(so_far).alias(f"k{i}") for i in (0, 1)])
    none = F.lit(0).cast("long")
    names = ("depth", "k0", "k1", "p0", "p1", "chars", "below")

    def row(*values: Column) -> Column:
        return F.struct(*[v.alias(n) for v, n in zip(values, names, strict=True)])

    root = row(F.lit(0), none, none, none, none, F.lit(0), F.col("turns") + 1)
    own = row(F.col("depth"), F.col("k0"), F.col("k1"), F.col("k0").bitwiseXOR(F.col("h0")),
              F.col("k1").bitwiseXOR(F.col("h1")), F.length("text"), F.col("turns") - F.col("depth") + 1)
    both = F.array(F.when(F.col("place") == 1, root), F.when(F.col("is_turn") == 1, own))
    return keyed.select("conv_id", F.inline(F.filter(both, lambda r: r.isNotNull())))


def subtree_sums(parents: list[int], sizes: list[int], values: list[list[int]]) -> list[list[int]]:
    """Total each value over the subtree of every node of a forest, by centroid decomposition.

    Nodes come after their parents (-1: none). ``sizes`` counts turns at or below each node.
    """
    sizes = list(sizes)
    sums = [[0] * len(parents) for _ in values]
    parts: dict[int, list[int]] = {}
    tops: list[int] = []
    for n, parent in enumerate(parents):
        tops.append(n if parent < 0 else tops[parent])
        parts.setdefault(tops[n], []).append(n)
    left = list(parts.values())
    while left:
        part = left.pop()
        half = sizes[part[0]] / 2
        centroid = min((n for n in part if sizes[n] >= half), key=sizes.__getitem__)
        branch = {centroid: centroid}
        branches: dict[int, list[int]] = {}
        rest = []
        for n in part:
            above = branch.get(parents[n])
            if above is not None:
                branch[n] = n if above == centroid else above
                branches.setdefault(branch[n], []).append(n)
            elif n != centroid:
                rest.append(n)
        totals = [sum(v[n] for n in branch) for v in values]
        size, n = sizes[centroid], centroid
        while True:  # from the centroid to the top
            for total, added in zip(totals, sums, strict=True):
                added[n] += total
            sizes[n] -= size
            if n == part[0]:
                break
            n = parents[n]
        left += branches.values()
        if rest:
            left.append(rest)
    return sums


def _sum_components(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("depth", kind="stable")
    names = list(zip(nodes["conv_id"].tolist(), nodes["depth"].tolist(), strict=True))
    place = {name: i for i, name in enumerate(names)}
    tops = zip(nodes["top_conv"].tolist(), nodes["top_depth"].tolist(), strict=True)
    above = zip(nodes["parent_conv_id"].tolist(), nodes["depth"].tolist(), strict=True)
    parents = [-1 if name == top else place[int(parent), depth - 1]
               for name, top, (parent, depth) in zip(names, tops, above, strict=True)]
    sums = subtree_sums(parents, nodes["size"].tolist(), [nodes[v].tolist() for v in VALUES])
    return pd.DataFrame({"conv_id": nodes["conv_id"], "depth": nodes["depth"], **dict(zip(VALUES, sums, strict=True))})


def _cut_at_centroids(heavy: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cut every component once, by joins: the parts left over, and what the nodes on the paths gain."""
    top = ["top_conv", "top_depth"]
    centroids = heavy.where(2 * F.col("size") >= F.col("whole")).groupBy(*top).agg(
        F.min(F.struct("size", "conv_id", "depth")).alias("c")).select(
        *top, F.col("c.conv_id").alias("c_conv"), F.col("c.depth").alias("c_depth"), F.col("c.size").alias("c_size"))
    # A node lies below the centroid if its own line of prefixes passes through it.
    placed = heavy.drop("whole").join(centroids, top).join(
        lines, (F.col("conv_id") == F.col("line")) & (F.col("c_depth") == F.col("line_depth")), "left")
    below = (F.col("depth") >= F.col("c_depth")) & (F.col("node_conv") == F.col("c_conv"))
    placed = placed.withColumn("below", F.coalesce(below, F.lit(False))).drop("line", "line_depth", "node_conv")
    totals = placed.where("below").groupBy(*top, "c_conv", "c_depth", "c_size").agg(
        *[F.sum(v).alias(v) for v in VALUES])
    path = totals.join(lines, (F.col("c_conv") == F.col("line")) & F.col("line_depth").between(
        F.col("top_depth"), F.col("c_depth"))).select(
        F.col("node_conv").alias("conv_id"), F.col("line_depth").alias("depth"), F.col("c_size").alias("lost"), *VALUES)
    parts = (placed.where("not (conv_id = c_conv and depth = c_depth)")
             .join(path.drop(*VALUES), ["conv_id", "depth"], "left")
             .withColumn("size", F.col("size") - F.coalesce("lost", F.lit(0)))
             .withColumn("top_conv", F.when(F.col("below"), F.col("next_conv")).otherwise(F.col("top_conv")))
             .withColumn("top_depth", F.when(F.col("below"), F.col("c_depth") + 1).otherwise(F.col("top_depth"))))
    return parts.select(*heavy.drop("whole").columns), path.drop("lost")


def subtree_totals(nodes: DataFrame, lines: DataFrame, most_rows: int) -> DataFrame:
    """Total VALUES over the subtree of every node: conv_id, depth and the totals."""
    root = nodes.where("depth = 0").select("conv_id", "size").first()
    if root is None:
        return nodes.select("conv_id", "depth", *VALUES)
    heavy = nodes.select(
        "conv_id", "depth", "parent_conv_id", "size", *VALUES, F.lit(root["conv_id"]).alias("top_conv"),
        F.lit(0).alias("top_depth"), F.lit(root["size"]).alias("whole"))
    if root["size"] > most_rows:
        heavy = stored(heavy, "trie-parts")
    small, gains = [], []
    while root["size"] > most_rows and not heavy.isEmpty():
        parts, path = (stored(df, "trie-parts") for df in _cut_at_centroids(heavy, lines))
        gains.append(path)
        whole = parts.where("conv_id = top_conv and depth = top_depth").select(
            "top_conv", "top_depth", F.col("size").alias("whole"))
        sized = parts.join(whole, ["top_conv", "top_depth"])
        small.append(sized.where(F.col("whole") <= most_rows))
        heavy = sized.where(F.col("whole") > most_rows)
    buckets = 2 * (root["size"] // most_rows) + 1
    within = (reduce(DataFrame.unionByName, small or [heavy])
              .groupBy(F.pmod(F.xxhash64("top_conv", "top_depth"), F.lit(buckets)).alias("bucket"))
              .applyInPandas(_sum_components, "conv_id long, depth int, n_leaves long, saved_tokens long"))
    if not gains:
        return within
    return reduce(DataFrame.unionByName, gains, within).groupBy("conv_id", "depth").agg(
        *[F.sum(v).alias(v) for v in VALUES])


def prefix_trie(turns: DataFrame, members: DataFrame, most_rows: int = 50_000) -> DataFrame:
    """The trie of all conversations' first turns, one row per node.

    ``turns`` has conv_id, turn, role and text; ``members`` the conv_id of conversations
    that may have no turns. Returns conv_id (smallest member), depth,
    parent_conv_id (null for the root), n_convs (members), n_children, n_leaves (childless
    nodes in the subtree), saved_tokens (characters that later members need not store or
    compute again, over the subtree) and ends_sha256 (hash of the ids, in order and joined
    by commas, of the conversations that end here). ``most_rows`` is the number of turns up
    to which one task totals a component.

    Turns are taken by turn (null first), then role and text; null roles and texts count as
    empty; repeated turns count one by one; rows without a conv_id are left out; other
    columns are ignored; no conversations give no rows.
    """
    prefixes = stored(prefix_rows(turns, members), "prefixes")
    key = ["depth", "k0", "k1"]
    grouped = prefixes.groupBy(*key, "p0", "p1").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("chars").alias("chars"),
        F.sum("below").alias("size"))
    above = grouped.select((F.col("depth") + 1).alias("depth"), F.col("k0").alias("p0"), F.col("k1").alias("p1"),
                           F.col("conv_id").alias("parent_conv_id"))
    children = grouped.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("p0").alias("k0"), F.col("p1").alias("k1")).agg(
        F.count("*").alias("n_children"))
    nodes = stored(
        grouped.join(above, ["depth", "p0", "p1"], "left").join(children, key, "left").select(
            *key, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "size", F.col("n_children").isNull().cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens")), "trie-nodes")
    along = prefixes.join(nodes.select(*key, F.col("conv_id").alias("node_conv")), key)
    lines = stored(along.select(
        F.col("conv_id").alias("line"), F.col("depth").alias("line_depth"), "node_conv",
        F.lead("node_conv").over(Window.partitionBy("conv_id").orderBy("depth")).alias("next_conv")), "trie-lines")
    ends = (lines.where("next_conv is null")
            .select(F.col("node_conv").alias("conv_id"), F.col("line_depth").alias("depth"), "line",
                    F.col("line").cast("string").alias("id"))
            .repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "line"))
    digests = digest_runs(ends, ["conv_id", "depth"], "id", ",")
    shape = nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children")
    return (shape.join(subtree_totals(nodes, lines, most_rows), ["conv_id", "depth"])
            .join(digests, ["conv_id", "depth"], "left")
            .select(*shape.columns, *VALUES, F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
