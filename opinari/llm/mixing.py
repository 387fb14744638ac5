"""Mix sources to target weights.

The words of each source are packed, document after document, into blocks of fixed
length. The mix is a list of slots: every source owns as many as its target calls for and
deals them to the output shards at random, so the source counts of a shard follow a
multinomial draw while each source's total stays exact. A pseudorandom permutation of the
source's block numbers tells which block fills a slot; slots and blocks then meet in a join
on that number. A source that is taken more than once uses a new permutation for each pass.
Everything depends on the rows alone, so another run gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opinari.llm.texts import WORD, documents
from opinari.session import shared_dir

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
_DOCS_PER_BIN = 512
_BINS_PER_PART = 4096
_GAP = r"[\x20\x09-\x0D]"
_END = rf"(?:{_GAP}+\z)?"


def _packed(docs: DataFrame, n_bins: int) -> DataFrame:
    """Documents with their word count, a source key that is never null, and the bin they are packed in."""
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return (docs.withColumns({"_words": words, "_order": F.xxhash64("text"),
                              "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))})
            .withColumn("_bin", F.pmod(F.xxhash64("doc_id", "_words", "_order"), F.lit(n_bins))))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` words to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, weigh 5, 2, 1 and so on; together they get the
    size of the corpus. No target exceeds three times its source, and what such a source
    leaves is shared by the others. The level at which a weight unit fills up is found by
    taking the sources in the order in which they reach their limit.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    ranked = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), F.pmod(place, F.lit(3)) + 1))
    by_limit = Window.orderBy(F.col("source_size") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = MAX_REPEATS * F.col("source_size")
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / F.sum("_weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    levels = ranked.withColumn("_level", level)
    open_level = F.max(F.when(limit >= F.col("_level") * F.col("_weight"), F.col("_level"))).over(everything)
    return (levels.withColumn("target", F.least(limit.cast("double"), F.coalesce(open_level, F.lit(0.0)) * F.col("_weight")))
            .drop("_weight", "_level"))


def permuted(index: Column, size: Column, *key: Column, rounds: int = 16) -> Column:
    """A pseudorandom permutation of 0..size-1, chosen by ``key``, applied to ``index``.

    Each round pairs every number with a partner and swaps the pair or not by a hash of its
    larger member (the swap-or-not shuffle), so any size is permuted exactly.
    """
    def swap(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - x, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def _bins(packed: DataFrame) -> DataFrame:
    """One row per source and bin: its first word's place in the source, and the source's plan."""
    bins = packed.groupBy("_source", "source", "_bin").agg(F.sum("_words").alias("_bin_words"))
    shared_dir(packed.sparkSession)
    bins = bins.withColumn("_part", F.expr(f"_bin div {_BINS_PER_PART}")).checkpoint()
    parts = bins.groupBy("_source", "_part").agg(F.sum("_bin_words").alias("_part_words"))
    ahead = (Window.unboundedPreceding, -1)
    parts = parts.withColumn("_part_start", F.coalesce(F.sum("_part_words").over(
        Window.partitionBy("_source").orderBy("_part").rowsBetween(*ahead)), F.lit(0)))
    inside = Window.partitionBy("_source", "_part").orderBy("_bin").rowsBetween(*ahead)
    plan = source_targets(bins.groupBy("_source", "source").agg(F.sum("_bin_words").alias("source_size")))
    return (bins.withColumn("_inside", F.coalesce(F.sum("_bin_words").over(inside), F.lit(0)))
            .join(parts.drop("_part_words"), ["_source", "_part"]).join(plan.drop("source"), "_source")
            .select("_source", "_bin", "_bin_words", "source_size", "target",
                    (F.col("_part_start") + F.col("_inside")).alias("_bin_start")))


def _slots(bins: DataFrame, block_words: int, n_shards: int) -> DataFrame:
    """The mix: one row per slot with its shard, the block that fills it and the words it takes of it."""
    sized = bins.where("source_size > 0").withColumns({
        "_blocks": F.expr(f"(source_size + {block_words - 1}) div {block_words}"),
        "_passes": F.expr("cast(round(target) as long) div source_size"),
        "_rest": F.expr("cast(round(target) as long) % source_size")})
    numbered = sized.withColumns({"_from": F.expr(f"(_bin_start + {block_words - 1}) div {block_words}"),
                                  "_to": F.expr(f"(_bin_start + _bin_words + {block_words - 1}) div {block_words} - 1")})
    # A bin is one short row here but many slots below, so bins are spread over tasks first.
    n_tasks = int(bins.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    each = (numbered.where("_to >= _from").repartition(n_tasks, "_source", "_bin").withColumn("_number", F.explode(F.sequence("_from", "_to")))
            .withColumn("_pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_REPEATS))))
            .where(f"_pass < _passes or _pass = _passes and _number * {block_words} < _rest"))
    cut = F.when(F.col("_pass") == F.col("_passes"), F.col("_rest") - F.col("_number") * block_words)
    return each.select("_source", permuted(F.col("_number"), F.col("_blocks"), F.col("_source"), F.col("_pass")).alias("_block"),
                       F.least(F.lit(block_words), cut).alias("_limit"),
                       F.pmod(F.xxhash64("_source", "_pass", "_number"), F.lit(n_shards)).alias("shard"))


def mix(docs: DataFrame, block_words: int = BLOCK_WORDS, with_text: bool = False) -> DataFrame:
    """Pieces of documents and how the mix takes them.

    Returns the columns of ``docs`` with ``size`` (words), ``source_size``, ``target``, ``shard`` and
    ``taken`` (words of the piece in that slot; null shard and 0 where no slot takes it). With
    ``with_text`` the column ``text`` holds the taken words, otherwise it is dropped. Null and
    empty texts have one row that takes nothing. ``docs`` is read twice; its other columns must not
    have the names of the added ones.
    """
    n_docs = docs.count()
    packed = _packed(docs, max(1, n_docs // _DOCS_PER_BIN))
    packed = packed if with_text else packed.drop("text")
    bins = _bins(_packed(docs.select("doc_id", "text", "source"), max(1, n_docs // _DOCS_PER_BIN)))
    order = Window.partitionBy("_source", "_bin").orderBy("doc_id", "_words", "_order")
    placed = (packed.withColumns({
        "_inside": F.coalesce(F.sum("_words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "_row": F.row_number().over(order)})
        .join(bins.drop("_bin_words"), ["_source", "_bin"]).withColumn("_start", F.col("_bin_start") + F.col("_inside")))
    first = F.expr(f"_start div {block_words}")
    if with_text:
        # The words up to the first block's end, then as many as a block holds each time.
        words = f"(?:{_GAP}*+{WORD}+)"
        head = F.concat(F.lit(rf"\A{words}{{1,"), F.lit(block_words) - F.col("_start") % block_words, F.lit("}" + _END))
        placed = placed.withColumn("_head", F.call_function("regexp_extract", F.coalesce("text", F.lit("")), head, F.lit(0)))
        tail = F.regexp_extract_all(F.expr("substring(text, length(_head) + 1)"), F.lit(f"{words}{{1,{block_words}}}{_END}"), 0)
        pieces = placed.select("*", F.posexplode(F.concat(F.array("_head"), F.coalesce(tail, F.array())))
                               .alias("_nth", "_piece")).withColumn("_block", first + F.col("_nth"))
    else:
        blocks = F.when(F.col("_words") > 0, F.sequence(first, F.expr(f"(_start + _words - 1) div {block_words}")))
        pieces = placed.withColumn("_block", F.explode_outer(blocks))
    begin = F.greatest(F.col("_start"), F.col("_block") * block_words)
    end = F.least(F.col("_start") + F.col("_words"), (F.col("_block") + 1) * block_words)
    pieces = pieces.withColumns({"_skip": begin - F.col("_block") * block_words, "_length": F.greatest(end - begin, F.lit(0))})
    slots = _slots(bins, block_words, max(1, n_docs // SHARD_SLOTS))
    taken = F.when(F.col("_limit") > F.col("_skip"), F.least("_length", F.col("_limit") - F.col("_skip")))
    # Slots come from exploded bins, whose size says nothing of theirs: without the hint all of them could be broadcast.
    mixed = (pieces.join(slots.hint("merge"), ["_source", "_block"], "left").withColumn("taken", F.coalesce(taken, F.lit(0)).cast("long")))
    if with_text:
        part = F.call_function("regexp_extract", F.col("_piece"),
                               F.concat(F.lit(rf"\A{words}{{"), F.col("taken"), F.lit("}")), F.lit(0))
        mixed = mixed.withColumn("text", F.when(F.col("taken") < F.col("_length"), part).otherwise(F.col("_piece")))
    return mixed.withColumnRenamed("_words", "size")


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus with the columns of ``docs``, whatever their names: a row for each piece of a document in each slot."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    taken = mix(docs.select("doc_id", "text", "source", others.alias("_others")), with_text=True).where("taken > 0")
    anew = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return taken.select(*[anew.get(c, F.col(f"_others.`{c}`")).alias(c) for c in docs.columns])


def taken_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that the mix of all sources takes, repeats included."""
    pieces = mix(documents(spark, tables_dir).select("doc_id", "text", "source"))
    return (pieces.groupBy("doc_id", "_source", "_bin", "_row")
            .agg(F.first("size").alias("size"), F.first("source_size").alias("source_size"),
                 F.first("target").alias("target"), F.sum("taken").alias("taken"))
            .drop("_source", "_bin", "_row"))
