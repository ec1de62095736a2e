"""The tree of shared beginnings of conversations, also of branched ones.

A conversation may branch off another: it repeats the other's first turns and
goes on with its own.  Such a conversation is never written out.  Every turn has
a hash, and every stretch of turns a fingerprint that can be put together from
those of its parts: ``(n, a) + (m, b) = (n + m, a + q**n * b)``, modulo a prime.
A branched conversation's fingerprint at each depth follows from two stored
prefixes: the other's head and its own later turns.

Conversations with one fingerprint share a node.  Each node keeps a reference
to the turn that it ends with and to the node above it, and all its members must
agree on both.  Turns with one reference must be equal in role and text.  If
either fails, two different beginnings had one fingerprint, and the work starts
again with other hashes.  So the tree doesn't depend on luck.

Sums over subtrees need no walk through the tree.  The nodes whose smallest
member is one conversation form a path that ends where the conversation does;
what a subtree holds is a sum over its members of what lies on their paths.

A conversation's turns may lie in several tasks: their running sums are made for
each task's stretch and then put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termshare.llm.tables import discard, stored

#: A prime below 2**31 and a factor for each part of a fingerprint.
LANES = ((2147483647, 1103515245), (2147483629, 742938285), (2147483587, 950706376), (2147483579, 1226874159))
PARTS = range(len(LANES))
NODE = ["depth", "high", "low"]


class ConversationTrie(NamedTuple):
    """``nodes`` and ``ends``; a node is named by its smallest member
    ``conv_id`` and its ``depth``, and ``ends`` lists the conversations that
    stop at it as ``end_conv_id``."""

    nodes: DataFrame
    ends: DataFrame


def _power(part: int, exponent: Column, inverse: bool = False) -> Column:
    """The part's factor (or its inverse) to the power of a column, by the
    exponent's hexadecimal digits."""
    prime, factor = LANES[part]
    result = F.lit(1)
    for k in range(8):
        powers = [pow(factor, (-1 if inverse else 1) * (digit << 4 * k), prime) for digit in range(16)]
        digit = F.shiftright(exponent, 4 * k).bitwiseAND(15).cast("int")
        result = result * F.get(F.expr(f"array({', '.join(f'{x}L' for x in powers)})"), digit) % prime
    return result


def _modulo(part: int, value: Column) -> Column:
    return F.pmod(value, F.lit(LANES[part][0]).cast("long"))


def _prefixes(turns: DataFrame, seed: int) -> DataFrame:
    """Each turn's place ``i`` in its conversation, with the fingerprint up to
    it (``s``), up to the turn before (``p``) and the characters before it."""
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first()]
    ranged = turns.repartitionByRange(*order).sortWithinPartitions(*order, "role", "text")
    placed = stored(
        ranged.select(
            "conv_id",
            F.spark_partition_id().alias("stretch"),
            F.monotonically_increasing_id().alias("at"),
            F.char_length("text").cast("long").alias("chars"),
            *[F.xxhash64(F.lit(seed + k), "role", "text").alias(f"turn_{k}") for k in (0, 1)],
        ),
        "turns",
    )
    here = Window.partitionBy("conv_id", "stretch").orderBy("at")
    counted = placed.withColumn("n", F.row_number().over(here).cast("long"))
    terms = counted.withColumns({f"t{k}": _power(k, F.col("n")) * _modulo(k, F.col(f"turn_{k % 2}")) % LANES[k][0] for k in PARTS})
    sums = terms.withColumns({f"s{k}": _modulo(k, F.sum(f"t{k}").over(here)) for k in PARTS} | {"upto": F.sum("chars").over(here)})

    # What comes before each stretch: first its length, then its fingerprint.
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    totals = terms.groupBy("conv_id", "stretch").agg(
        F.count("*").alias("size"), F.sum("chars").alias("chars"), *[_modulo(k, F.sum(f"t{k}")).alias(f"s{k}") for k in PARTS]
    )
    lengths = totals.withColumn("n0", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
    shifted = lengths.withColumns({f"s{k}": _power(k, F.col("n0")) * F.col(f"s{k}") % LANES[k][0] for k in PARTS})
    before = shifted.select(
        "conv_id",
        "stretch",
        "n0",
        F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("chars0"),
        *[_modulo(k, F.coalesce(F.sum(f"s{k}").over(earlier), F.lit(0))).alias(f"b{k}") for k in PARTS],
    )
    whole = sums.join(before, ["conv_id", "stretch"])
    up_to_here = {k: _modulo(k, F.col(f"b{k}") + _power(k, F.col("n0")) * F.col(f"s{k}")) for k in PARTS}
    up_to_last = {k: _modulo(k, F.col(f"b{k}") + _power(k, F.col("n0")) * _modulo(k, F.col(f"s{k}") - F.col(f"t{k}"))) for k in PARTS}
    result = stored(
        whole.select(
            "conv_id",
            (F.col("n0") + F.col("n")).alias("i"),
            (F.col("chars0") + F.col("upto") - F.col("chars")).alias("before"),
            (F.col("chars0") + F.col("upto")).alias("upto"),
            "turn_0",
            "turn_1",
            *[c.alias(f"s{k}") for k, c in up_to_here.items()],
            *[c.alias(f"p{k}") for k, c in up_to_last.items()],
        ),
        "turn-prefixes",
    )
    discard(placed)
    return result


def _plans(prefixes: DataFrame, branches: DataFrame | None) -> DataFrame:
    """How each conversation is put together: ``taken`` turns of ``base_id``,
    then its own turns after the first ``head``; with the prefixes of both."""
    sizes = prefixes.groupBy("conv_id").agg(F.max("i").alias("size"), F.max("upto").alias("chars"))
    if branches is None:
        named = sizes.withColumns({"base_id": F.lit(None).cast("long"), "head": F.lit(0).cast("long")})
    else:
        # Of several rows for one conversation the least counts.
        asked = branches.groupBy("conv_id").agg(F.min(F.struct("base_id", F.greatest(F.coalesce(F.col("head").cast("long"), F.lit(0)), F.lit(0)).alias("head"))).alias("x"))
        named = sizes.join(asked.select("conv_id", "x.*"), "conv_id", "left").withColumn("head", F.coalesce("head", F.lit(0)))
    of_base = sizes.select(F.col("conv_id").alias("base_id"), F.col("size").alias("base_size"))
    taken = named.join(of_base, "base_id", "left").withColumn("taken", F.least("head", F.coalesce("base_size", F.lit(0))))

    def prefix(name: str, conversation: str, length: str) -> DataFrame:
        return prefixes.select(
            F.col("conv_id").alias(conversation), F.col("i").alias(length), F.col("upto").alias(f"{name}_chars"), *[F.col(f"s{k}").alias(f"{name}{k}") for k in PARTS]
        )

    found = taken.join(prefix("base", "base_id", "taken"), ["base_id", "taken"], "left").join(prefix("own", "conv_id", "head"), ["conv_id", "head"], "left")
    found = found.fillna(0, [f"{x}{k}" for x in ("base", "own") for k in PARTS] + ["base_chars", "own_chars"])
    goes_on = F.col("size") > F.col("head")
    return found.withColumns({
        "length": F.col("taken") + F.when(goes_on, F.col("size") - F.col("head")).otherwise(0),
        "total": F.col("base_chars") + F.when(goes_on, F.col("chars") - F.col("own_chars")).otherwise(0),
    })


def _places(prefixes: DataFrame, plans: DataFrame) -> DataFrame:
    """Every depth of every conversation: its node, the node above, the turn
    that it ends with and the characters before that turn."""

    def packed(parts: dict[int, Column], high: str, low: str) -> list[Column]:
        return [F.shiftleft(parts[k], 31).bitwiseOR(parts[k + 1]).alias(name) for k, name in ((0, high), (2, low))]

    def row(depth: Column, before: Column, here: dict[int, Column], above: dict[int, Column]) -> list[Column]:
        return ["conv_id", "length", depth.alias("depth"), before.alias("before"), *packed(here, "high", "low"), *packed(above, "high_above", "low_above"), "turn_0", "turn_1"]

    zero = {k: F.lit(0).cast("long") for k in PARTS}
    roots = plans.withColumns({"turn_0": zero[0], "turn_1": zero[0]}).select(*row(zero[0], zero[0], zero, zero))
    heads = plans.where("taken > 0").select("conv_id", "base_id", "taken", "length").join(
        prefixes.withColumnRenamed("conv_id", "base_id"), "base_id"
    ).where("i <= taken")
    heads = heads.select(*row(F.col("i"), F.col("before"), *({k: F.col(f"{x}{k}") for k in PARTS} for x in "sp")))
    own = prefixes.join(plans.drop("chars", "size"), "conv_id").where("i > head")
    missing = F.col("head") - F.col("taken")  # the other conversation may have fewer turns than asked for

    def joined(prefix: str) -> dict[int, Column]:
        return {
            k: _modulo(k, F.col(f"base{k}") + _power(k, missing, inverse=True) * _modulo(k, F.col(f"{prefix}{k}") - F.col(f"own{k}")))
            for k in PARTS
        }

    own = own.select(*row(F.col("i") - missing, F.col("before") - F.col("own_chars") + F.col("base_chars"), joined("s"), joined("p")))
    return roots.unionByName(heads).unionByName(own)


def _grouped(turns: DataFrame, branches: DataFrame | None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plans, places and nodes under hashes that keep all beginnings apart."""
    for seed in count(0, 2):
        hashes = [F.xxhash64(F.lit(seed + k), "role", "text") for k in (0, 1)]
        content = F.struct("role", "text")
        equal = turns.groupBy(*hashes).agg(F.min(content).alias("least"), F.max(content).alias("most"))
        if not equal.where("least != most").isEmpty():
            continue
        prefixes = _prefixes(turns, seed)
        plans = stored(_plans(prefixes, branches), "conversation-plans")
        places = stored(_places(prefixes, plans), "conversation-places")
        discard(prefixes)
        above = F.struct("high_above", "low_above", "turn_0", "turn_1")
        nodes = stored(
            places.groupBy(*NODE).agg(
                F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("before").alias("before"), F.min(above).alias("least"), F.max(above).alias("most")
            ),
            "conversation-nodes",
        )
        if nodes.where("least != most").isEmpty():
            return plans, places, nodes
        discard(plans, places, nodes)
    raise AssertionError("unreachable")


def conversation_trie(turns: DataFrame, branches: DataFrame | None = None) -> ConversationTrie:
    """The tree of all distinct beginnings of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``).

    ``branches`` (``conv_id``, ``base_id``, ``head``) says that a conversation
    starts with the first ``head`` stored turns of ``base_id``, or all if it has
    fewer, in place of its own first ``head``.  A base that doesn't exist has no
    turns.  Only conversations in ``turns`` count.

    A node stands for the first ``depth`` turns of its ``n_convs`` members;
    depth 0 is the root.  ``parent_conv_id`` is the smallest member of the node
    above.  ``n_leaves`` counts the childless nodes below it, itself included.
    ``saved_chars`` is what is saved if its last turn and all turns below are
    kept once for each node and not once for each conversation.

    Turns are in order of ``turn``, nulls first, and equal ones in order of role
    and text.  Repeated rows are repeated turns.  A null role or text is empty; a
    turn without ``conv_id`` is left out.  Other columns are ignored.  Without
    turns there are no nodes.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(x), F.lit("")).alias(x) for x in ("role", "text")]
    )
    plans, places, found = _grouped(rows, branches)

    nodes = found.select("*", "least.high_above", "least.low_above").drop("least", "most")
    parents = [(F.col("depth") - 1).alias("depth"), F.col("high_above").alias("high"), F.col("low_above").alias("low")]
    children = nodes.where("depth > 0").groupBy(*parents).agg(F.count("*").alias("n_children"))
    linked = stored(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "conversation-links")

    # A conversation's own path: where it begins, in characters, and whether a
    # leaf ends it.  One without a node of its own adds all of its text.
    paths = linked.groupBy("conv_id").agg(F.min("before").alias("own_from"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    members = plans.select("conv_id", "total").join(paths, "conv_id", "left").select(
        "conv_id", F.coalesce("own_from", "total").alias("own_from"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    below = places.select("conv_id", "before", *NODE).join(members, "conv_id").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.col("own_from") - F.col("before"), F.lit(0))).alias("saved_chars")
    )
    above = linked.select(F.col("conv_id").alias("parent_conv_id"), (F.col("depth") + 1).alias("depth"), F.col("high").alias("high_above"), F.col("low").alias("low_above"))
    result = linked.join(below, NODE).join(above, ["depth", "high_above", "low_above"], "left")
    ends = places.where("depth = length").select(*NODE, F.col("conv_id").alias("end_conv_id")).join(linked.select(*NODE, "conv_id"), NODE)
    return ConversationTrie(
        result.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"),
        ends.select("conv_id", "depth", "end_conv_id"),
    )


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that stop at each node, in
    ascending order and joined with commas, to compare two trees.

    The ids pass by in order, so a node's ids are never held together."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, hashlib.sha256()
        for batch in batches:
            if not batch.num_rows:
                continue
            top, depth = (batch.column(k).to_numpy() for k in (0, 1))
            ids = batch.column(2).cast(pa.string()).to_pylist()
            cuts = np.flatnonzero((np.diff(top) != 0) | (np.diff(depth) != 0)) + 1
            done = []
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(ids)]):
                here = int(top[a]), int(depth[a])
                if here == node:
                    digest.update(b",")
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = here, hashlib.sha256()
                digest.update(",".join(ids[a:b]).encode())
            yield records(done)
        if node:
            yield records([(*node, digest.hexdigest())])

    def records(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.record_batch([pa.array([x[k] for x in rows], kind) for k, kind in enumerate(kinds)], names=["conv_id", "depth", "ends_sha256"])

    dealt = ends.select("conv_id", "depth", "end_conv_id").repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "end_conv_id")
    return dealt.mapInArrow(run, "conv_id long, depth long, ends_sha256 string")
