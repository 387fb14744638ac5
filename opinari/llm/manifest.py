"""A Merkle manifest of a dataset: one root for all rows, and for every row the proof that leads to it.

Rows are hashed to leaves. The leaves of each group (a language, say), in key order, form a tree
of fanout 8, and the groups' roots, in group order, form one more. Leaves lie in aligned blocks of
512, which build their own subtree. Blocks then climb by a butterfly exchange: in each round the
blocks at equal places of up to eight neighbouring subtrees swap the roots of these, and each of
them hashes the common parent itself. So after the last round every block holds all hashes that
its proofs need, and nothing has to travel down from the root.

A proof is an array of (before, after), from the leaf upwards: the hashes of the siblings on the
left and on the right, joined as text. :func:`folded` turns a leaf and its proof into a root.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opinari.operators.row_ids import assign_sorted_positions
from opinari.session import shared_dir

FANOUT = 8
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS


def _hash(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def record_digest(*values: Column | str) -> Column:
    """The leaf of a row: SHA-256 over each value as ``length in bytes:value``, a null as ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return _hash(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                            for t in texts]))


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda digest, step: _hash(F.concat(step["before"], digest, step["after"])))


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _height(size: Column) -> Column:
    """Levels above the leaves of a tree."""
    return sum(((size > FANOUT ** level).cast("int") for level in range(21)), F.lit(0))


def _parents(digests: Column) -> Column:
    """The hashes of every eight consecutive digests."""
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / FANOUT).cast("int"))
    return F.transform(runs, lambda run: _hash(_joined(F.slice(digests, run * FANOUT + 1, FANOUT))))


def _blocks(leaves: DataFrame) -> DataFrame:
    """Blocks of leaves (tree, size, place, leaf, kept) with the levels of their own subtrees.

    ``level0`` holds the leaves' hashes and the last level the block's root. A tree that ends
    below that level repeats its root.
    """
    rows = F.array_sort(F.collect_list(F.struct("place", "leaf", "kept")))
    blocks = (leaves.groupBy("tree", "size", F.expr(f"place div {BLOCK}").alias("block")).agg(rows.alias("rows"))
              .withColumns({"height": _height(F.col("size")), "level0": F.col("rows.leaf")}))
    for level in range(BLOCK_LEVELS):
        below = F.col(f"level{level}")
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("height") > level, _parents(below)).otherwise(below))
    return blocks


def _swapped(state: DataFrame, level: int) -> DataFrame:
    """One round of the exchange: subtrees of ``span`` blocks join their up to seven neighbours.

    Of the last subtree some places may lack a block; the blocks that it has stand in for them.
    """
    span = FANOUT ** (level - BLOCK_LEVELS)
    index, own = F.expr(f"block div {span}"), F.col("block") % span
    held = F.least(F.lit(span), F.ceil(F.col("size") / BLOCK) - index * span)
    places = F.when(index % FANOUT == 0, F.array(own)).otherwise(F.sequence(own, F.lit(span - 1).cast("long"), held))
    sent = state.withColumns({"turn": index % FANOUT, "own": own, "to": F.explode(places)})
    peers = F.array_sort(F.collect_list(F.struct("turn", "root")).over(Window.partitionBy("tree", F.expr(f"block div {span * FANOUT}"), "to")))
    met = sent.withColumn("peers", peers).where("to = own")

    def beside(keep) -> Column:
        return _joined(F.transform(F.filter("peers", keep), lambda p: p["root"]))

    step = F.struct(beside(lambda p: p["turn"] < F.col("turn")).alias("before"), beside(lambda p: p["turn"] > F.col("turn")).alias("after"))
    climbs = F.col("height") > level
    return met.select("tree", "size", "height", "block",
                      F.when(climbs, _hash(_joined(F.col("peers.root")))).otherwise(F.col("root")).alias("root"),
                      F.when(climbs, F.concat("upper", F.array(step))).otherwise(F.col("upper")).alias("upper"))


def _climbed(blocks: DataFrame, height: int) -> DataFrame:
    """The root of every block's tree and the upper steps of its proofs (``root``, ``upper``)."""
    none = F.array().cast("array<struct<before:string,after:string>>")
    state = blocks.select("tree", "size", "height", "block", F.col(f"level{BLOCK_LEVELS}")[0].alias("root"), none.alias("upper"))
    for level in range(BLOCK_LEVELS, height):
        state = _swapped(state, level)
    return state.select("tree", "block", "root", "upper")


def _proved(blocks: DataFrame, climbed: DataFrame) -> DataFrame:
    """The leaves of all blocks with whole proofs."""
    rows = blocks.join(climbed, ["tree", "block"]).withColumn("row", F.explode("rows"))
    steps = []
    for level in range(BLOCK_LEVELS):
        at = F.expr(f"cast((row.place % {BLOCK}) div {FANOUT ** level} as int)")
        digests, turn = F.col(f"level{level}"), at % FANOUT
        step = F.struct(_joined(F.slice(digests, at - turn + 1, turn)).alias("before"),
                        _joined(F.slice(digests, at + 2, FANOUT - 1 - turn)).alias("after"))
        steps.append(F.when(F.col("height") > level, step))
    return rows.withColumn("proof", F.concat(F.array_compact(F.array(*steps)), "upper"))


def manifest(docs: DataFrame, fields: Sequence[str], group: str = "lang", order: str = "doc_id",
             keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Leaf, ``subroot`` of the group, ``root`` of the dataset and ``proof`` for every row.

    ``fields`` are hashed. Groups and keys ascend, nulls first; rows with equal keys follow by
    their hashes, so that repeated rows change no root. Columns of ``docs`` that are not in
    ``keep`` are dropped, whatever their names. An empty table gives an empty manifest.
    """
    shared_dir(docs.sparkSession)
    leaves = docs.select(F.col(group).alias("tree"), F.col(order).alias("key"), record_digest(*fields).alias("leaf"),
                         F.struct(*keep).alias("kept"))
    leaves = assign_sorted_positions(leaves, ["tree", "key", "leaf"], "at")
    trees = leaves.groupBy("tree").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    trees = assign_sorted_positions(trees.withColumnRenamed("tree", "name"), ["name"], "tree")
    groups, largest = trees.agg(F.count("*"), _height(F.max("size"))).first()
    placed = (leaves.withColumnRenamed("tree", "group").join(trees, F.col("group").eqNullSafe(F.col("name")))
              .select("tree", "size", (F.col("at") - F.col("first")).alias("place"), "leaf", "kept"))
    blocks = _blocks(placed)
    climbed = _climbed(blocks, largest or 0)

    subroots = climbed.where("block = 0").select(
        F.lit(0).cast("long").alias("tree"), F.lit(groups).cast("long").alias("size"), F.col("tree").alias("place"),
        F.col("root").alias("leaf"), F.struct("tree").alias("kept"))
    top = _blocks(subroots)
    above = _proved(top, _climbed(top, next(h for h in range(22) if FANOUT ** h >= groups))).select(
        "row.kept.tree", F.col("root").alias("dataset"), F.col("proof").alias("above"))
    whole = climbed.join(above, "tree").withColumn("upper", F.concat("upper", "above"))
    return _proved(blocks, whole).select("row.kept.*", "row.leaf", F.col("root").alias("subroot"), F.col("dataset").alias("root"), "proof")
