"""Find damaged records of web archives by comparing the hash trees of two replicas.

Every record is hashed. Records lie in ranges of offsets, ranges in wider ranges, those in
archives, and archives in groups, and each node hashes what lies below it. Replicas with equal
roots are equal; otherwise only branches whose hashes differ are followed down to the records.
As ranges are cut by offset and not by number of records, a lost record changes its own
branch alone. No node has more children than a range has offsets, so no task gathers an
archive or a collection.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opinari.session import shared_dir

# Widths of the offset ranges, widest first; each is a multiple of the next.
RECORD_RANGES = (4096, 64)
_RECORD = ("offset", "sha256")


def _paths(ranges: tuple[int, ...]) -> list[list[str]]:
    """Key columns of the nodes of each level, the root first."""
    names = ["_group", "archive", *(f"_range{width}" for width in ranges)]
    return [names[:depth] for depth in range(len(names) + 1)]


def hash_tree(records: DataFrame, ranges: tuple[int, ...] = RECORD_RANGES) -> list[DataFrame]:
    """The levels of a replica's tree, from the root (one row, or none without records) to the records.

    ``records`` has archive, offset (any number that rises through the archive), record_id and
    content. Missing content has a hash of its own, missing archives form one archive, and a
    record without an offset gets a negative one from its hash. Repeated records are counted.
    """
    shared_dir(records.sparkSession)
    digest = F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("none"))
    hashed = records.select("archive", "offset", "record_id", digest.alias("sha256"))
    hashed = hashed.withColumns({
        "offset": F.coalesce(F.col("offset").cast("long"), -1 - F.pmod(F.xxhash64("sha256", "record_id"), F.lit(1 << 40))),
        "_group": F.substring(F.md5(F.coalesce("archive", F.lit("")).cast("binary")), 1, 3)})
    hashed = hashed.withColumns({f"_range{width}": F.floor(F.col("offset") / width) for width in ranges})
    paths = _paths(ranges)
    levels = [hashed.groupBy(*paths[-1], *_RECORD).agg(F.count("*").alias("copies"), F.min("record_id").alias("record_id")).checkpoint()]
    children = F.struct("offset", "sha256", "copies")
    for depth in range(len(paths) - 1, -1, -1):
        below = F.to_json(F.array_sort(F.collect_list(children)))
        levels.insert(0, levels[0].groupBy(*paths[depth]).agg(F.sha2(below.cast("binary"), 256).alias("sha256")).checkpoint())
        children = F.struct(*paths[depth][-1:], "sha256")
    return levels


def _same(one: DataFrame, other: DataFrame, keys: list[str]) -> Column:
    return reduce(Column.__and__, [one[k].eqNullSafe(other[k]) for k in keys], F.lit(True))


def _unmatched(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    return one.join(other, _same(one, other, keys), "left_anti")


def damaged_records(trusted: DataFrame, replica: DataFrame, ranges: tuple[int, ...] = RECORD_RANGES) -> DataFrame:
    """One row per offset where the replica departs from the trusted copy.

    Returns archive, offset, record_id, damage (``changed``, ``missing`` or ``added``), and the hashes
    trusted_sha256 and replica_sha256. A record held more or less often than in the trusted copy
    counts as changed. Equal replicas, empty ones included, give no rows.
    """
    sides = [hash_tree(side, ranges) for side in (trusted, replica)]
    for depth, path in enumerate(_paths(ranges)):
        ours, theirs = (side[depth] for side in sides)
        differing = (_unmatched(ours, theirs, [*path, "sha256"]).select(*path)
                     .unionByName(_unmatched(theirs, ours, [*path, "sha256"]).select(*path)).distinct().checkpoint())
        if differing.isEmpty():
            break
        for side in sides:
            side[depth + 1] = side[depth + 1].join(differing, _same(side[depth + 1], differing, path), "left_semi")
    else:
        depth += 1
    ours, theirs = (side[-1] if depth == len(sides[0]) - 1 else side[-1].limit(0) for side in sides)
    keys = ["archive", *_RECORD, "copies"]
    left = _unmatched(ours, theirs, keys).select("archive", "offset", "record_id", F.col("sha256").alias("trusted_sha256"),
                                                 F.lit(None).cast("string").alias("replica_sha256"))
    right = _unmatched(theirs, ours, keys).select("archive", "offset", "record_id", F.lit(None).cast("string").alias("trusted_sha256"),
                                                  F.col("sha256").alias("replica_sha256"))
    found = left.unionByName(right).groupBy("archive", "offset").agg(
        F.min("record_id").alias("record_id"), F.min("trusted_sha256").alias("trusted_sha256"),
        F.min("replica_sha256").alias("replica_sha256"))
    damage = (F.when(F.col("replica_sha256").isNull(), "missing").when(F.col("trusted_sha256").isNull(), "added")
              .otherwise("changed"))
    return found.select("archive", "offset", "record_id", damage.alias("damage"), "trusted_sha256", "replica_sha256")
