"""Mixing sources to target weights with DataFrame functions only.

Each source's documents are put in a fixed random order and cut into blocks.
A source whose target is below its size gives the first blocks of that order,
one above it gives every block once and the first ones again.  A splitting
tree deals the blocks to output shards.  A node holds only the number of blocks
from each source.  It draws how many of each go to its left half from the
multivariate hypergeometric distribution, as if half of all its blocks were
drawn at random.  Each shard then takes as many blocks as it was given from its
sources' shuffled blocks, so that none is lost or drawn twice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termshare.llm.tables import stored

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 1_000_000
SHARD_WORDS = 8_000_000


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources in code-point order, null last, take the weights in turn and
    divide ``share`` of all sizes by them.  No target exceeds ``most`` times
    its source's size; what lies above goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    rows = rows.withColumn("ceiling", most * F.col("source_size")).withColumn("full_at", F.col("ceiling") / F.col("weight"))
    everything = Window.partitionBy()
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    # What a unit of weight gets if exactly the sources that fill up earlier are full.
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("ceiling").over(earlier), F.lit(0.0))
    rows = rows.withColumn("unit", left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))))
    rows = rows.withColumn("rank", F.row_number().over(Window.orderBy("full_at", F.col("source").asc_nulls_last())))
    unit = F.min(F.when(F.col("unit") <= F.col("full_at"), F.struct("rank", "unit"))).over(everything)["unit"]
    return rows.select("source", "source_size", F.least("ceiling", unit * F.col("weight")).alias("target"))


def _same(a: str, b: str) -> Column:
    return F.col(a).eqNullSafe(F.col(b))


def _halved(node: Column, level: int) -> Column:
    """For a node's array of ``source`` and ``quota``: the same with ``left``, the
    part of each quota that goes to the left half.

    Blocks are drawn one after the other.  Each goes left with the chance of
    free places there among all places left, which makes the numbers
    hypergeometric and fills either half exactly.
    """
    places = "struct<free: bigint, all: bigint>"

    def draw(state: Column, chance: Column) -> Column:
        goes = (F.pmod(chance, state["all"]) < state["free"]).cast("long")
        return F.struct((state["free"] - goes).alias("free"), (state["all"] - 1).alias("all")).cast(places)

    def split(state: Column, own: Column) -> Column:
        numbers = F.sequence(F.lit(1).cast("long"), own["quota"])
        after = F.aggregate(numbers, state["places"], lambda places, k: draw(places, F.xxhash64(F.lit(level), "shard", own["source"], k)))
        given = F.struct(own["source"].alias("source"), own["quota"].alias("quota"), after["free"].alias("free"))
        return F.struct(after.alias("places"), F.concat(state["given"], F.array(given)).alias("given"))

    whole = F.aggregate(node, F.lit(0).cast("long"), lambda total, own: total + own["quota"])
    given = "array<struct<source: string, quota: bigint, free: bigint>>"
    start = F.struct(F.struct(F.ceil(whole / 2).alias("free"), whole.alias("all")).cast(places).alias("places"), F.array().cast(given).alias("given"))
    done = F.aggregate(node, start, split, lambda state: state["given"])
    before = F.concat(F.array(F.ceil(whole / 2)), F.transform(done, lambda own: own["free"]))
    return F.transform(done, lambda own, k: F.struct(own["source"].alias("source"), own["quota"].alias("quota"), (F.get(before, k) - own["free"]).alias("left")))


def shard_quotas(quotas: DataFrame, depth: int) -> DataFrame:
    """Split each source's ``quota`` of blocks among 2**depth shards of equal size.

    Takes a row of ``source`` and ``quota`` for each source, and returns one of
    ``shard``, ``source`` and ``quota`` wherever a shard takes any.  A node is one
    row with a number for each of its sources, never a list of blocks.
    """
    parts = quotas.where("quota > 0").select(F.lit(0).alias("shard"), "source", F.col("quota").cast("long").alias("quota"))
    for level in range(depth):
        nodes = parts.groupBy("shard").agg(F.array_sort(F.collect_list(F.struct("source", "quota"))).alias("node"))
        split = nodes.select("shard", F.explode(_halved(F.col("node"), level)).alias("own"))
        sides = F.array(*[F.struct((F.col("shard") * 2 + k).alias("shard"), n.alias("quota")) for k, n in enumerate((F.col("own.left"), F.col("own.quota") - F.col("own.left")))])
        parts = split.select("own.source", F.explode(sides).alias("side")).select("side.shard", "source", "side.quota").where("quota > 0")
    return parts


def _shards(blocks: DataFrame, depth: int) -> DataFrame:
    """Deal each copy of each block to one of 2**depth shards."""
    quotas = shard_quotas(blocks.groupBy("source").agg(F.sum("copies").alias("quota")), depth)
    until = F.sum("quota").over(Window.partitionBy("source").orderBy("shard"))
    numbers = F.explode(F.sequence(F.col("until") - F.col("quota") + 1, F.col("until")))
    places = quotas.withColumn("until", until).select(F.col("source").alias("own"), "shard", numbers.alias("number"))
    tickets = blocks.select("source", "block", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    shuffled = Window.partitionBy("source").orderBy(F.xxhash64("source", "block", "copy"), "block", "copy")
    drawn = tickets.withColumn("drawn", F.row_number().over(shuffled)).join(places, _same("source", "own") & (F.col("drawn") == F.col("number")))
    dealt = drawn.groupBy("source", "block").agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("dealt"))
    return dealt.select("source", "block", F.col("dealt.shard").alias("shards"))


def mix_sources(
    documents: DataFrame,
    source_column: str = "source",
    text_column: str = "text",
    id_column: str = "doc_id",
    weights: tuple[int, ...] = WEIGHTS,
    block_words: int = BLOCK_WORDS,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """How often the mix takes each row of ``documents``, and for which shards.

    Sizes are word counts.  The order within a source depends on the id and
    the text alone, so reruns agree, and repeated rows are taken alike.  A
    null source is a source of its own, a null or empty text has size 0.

    Returns ``row`` (a struct of all columns), ``size``, ``source_size``,
    ``target``, ``copies`` (0 to 2), ``shards`` (one for each copy) and
    ``place`` (the order within a shard).
    """
    rows = documents.select(
        F.struct("*").alias("row"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        F.xxhash64(id_column, text_column).alias("place"),
    )
    sizes = stored(rows.select("source", "size", "place"), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = targets.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    targets = targets.withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    targets = stored(targets.withColumn("blocks", F.greatest(F.lit(1), F.ceil(F.col("source_size") / block_words))), "targets")

    # Blocks are equal ranges of the order, so that a document's block follows from its place.
    position = F.col("place") / 2.0**64 + 0.5
    block = F.least(F.floor(position * F.col("blocks")), F.col("blocks") - 1)
    own = targets.withColumnRenamed("source", "own")
    placed = sizes.join(own, _same("source", "own")).select("source", "size", "place", block.alias("block"), "whole", "rest")
    sums = placed.groupBy("source", "block", "whole", "rest").agg(F.sum("size").alias("words"))
    until = F.sum("words").over(Window.partitionBy("source").orderBy("block"))
    sums = sums.withColumn("before", until - F.col("words"))
    sums = stored(sums.withColumn("again", F.when(F.col("rest") <= 0, -1).when(until <= F.col("rest"), 1).when(F.col("before") < F.col("rest"), 0).otherwise(-1)), "blocks")

    # One block of each source is cut where the total comes nearest to the target.
    cut = sums.where("again = 0").select(F.col("source").alias("own"), F.col("block").alias("cut_block"), "before")
    inside = placed.join(cut, _same("source", "own") & (F.col("block") == F.col("cut_block")))
    total = F.col("before") + F.sum("size").over(Window.partitionBy("source", "block").orderBy("place"))
    inside = inside.withColumn("total", total).groupBy("source", "place").agg(F.max("total").alias("total"), F.sum("size").alias("size"), F.max("rest").alias("rest"))
    last = inside.where(F.col("total") - F.col("size") / 2 <= F.col("rest")).groupBy(F.col("source").alias("own")).agg(F.max("place").alias("last"))

    copies = F.col("whole") + (F.col("again") >= 0).cast("int")
    words = sums.agg(F.sum(F.col("words") * copies)).first()[0] or 0
    depth = max(0, math.ceil(math.log2(max(words / shard_words, 1))))
    dealt = _shards(sums.select("source", "block", copies.alias("copies")).where("copies > 0"), depth)
    plan = sums.join(last, _same("source", "own"), "left").select(F.col("source").alias("s1"), F.col("block").alias("b1"), "again", "last")
    plan = plan.join(dealt, _same("s1", "source") & (F.col("b1") == F.col("block")), "left").select("s1", "b1", "again", "last", "shards")
    plan = stored(plan, "mixing-plan")

    again = F.when(F.col("again") == 0, F.coalesce(F.col("place") <= F.col("last"), F.lit(False)).cast("int")).otherwise((F.col("again") > 0).cast("int"))
    return (
        rows.join(own, _same("source", "own"))
        .withColumn("block", block)
        .join(plan, _same("source", "s1") & (F.col("block") == F.col("b1")))
        .withColumn("copies", F.col("whole") + again)
        .select(
            "row", "size", "source_size", "target", "copies",
            F.slice(F.coalesce("shards", F.array().cast("array<int>")), F.lit(1), F.col("copies")).alias("shards"), "place",
        )
    )


def mixed_documents(documents: DataFrame, source_column: str = "source", text_column: str = "text", id_column: str = "doc_id") -> DataFrame:
    """The mix itself: each document as often as it is taken, by shard and in
    random order within it, with the columns of ``documents``."""
    taken = mix_sources(documents, source_column, text_column, id_column)
    drawn = taken.select("row", "place", F.posexplode("shards").alias("copy", "shard"))
    dealt = drawn.repartition("shard", F.pmod("place", F.lit(8))).sortWithinPartitions("shard", F.xxhash64("place", "copy"))
    return dealt.select("row.*")
