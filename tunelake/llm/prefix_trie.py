"""The trie of conversation prefixes: which dialogues begin alike, and what sharing that saves.

A node is a distinct sequence of first turns. The trie is built by cutting it in half again and
again. All dialogues are cut at half depth; what stands above the cut is named by its digest,
so equal beginnings become one path of the upper trie, and each name is the root of a lower
forest. Upper trie and lower forests are cut again at the same time, in one job for each depth of
the recursion, until single turns are left: the nodes. Then the totals of each lower forest
are grafted to the paths that end above it. A dialogue of n turns takes log n steps, and no
task holds a whole dialogue or all dialogues that share a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm.shared import keep

NODE_COLUMNS = ["conversation", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
#: A parent of more than this share of all nodes is joined by broadcast; there are at most 1000.
_CROWDED = 1000


def number_turns(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn",
                 speaker_column: str = "role", text_column: str = "text") -> DataFrame:
    """The columns conversation, ``position`` (from 0, without gaps), role and text of every turn.

    Turns stand in order of their number, null first, and those with the same number in order of
    role and text. Repeated rows are turns of their own. A null role or text is empty; rows
    without a conversation are left out. Rows are ranked by ranges, so a dialogue may be of any length.
    """
    order = ["conversation", "turn", "role", "text", "copy"]
    rows = turns.select(
        F.col(conversation_column).cast("bigint").alias("conversation"), F.col(turn_column).alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((speaker_column, "role"), (text_column, "text"))),
        F.monotonically_increasing_id().alias("copy")).where("conversation IS NOT NULL")
    # The place of a row among all: the number of its range, then its place there.
    placed = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("conversation", "role", "text", F.monotonically_increasing_id().alias("place")), "turns")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    earlier = Window.partitionBy("conversation").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (placed.groupBy("conversation", "range").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("conversation", "range", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return placed.join(ranges, ["conversation", "range"]).select(
        "conversation", (F.col("place") + F.col("shift")).alias("position"), "role", "text")


def _xor(value: Column | str, name: str) -> Column:
    return F.bit_xor(value).alias(name)


def _cut(paths: DataFrame, steps: DataFrame, level: int) -> DataFrame:
    """Digests of the upper and, if there is one, the lower half of every path in a block of depths."""
    lower = F.shiftright("depth", level) % 2 == 1
    halves = steps.groupBy("conversation", F.shiftright("depth", level + 1).alias("block")).agg(
        *(_xor(F.when(lower == half, F.col(x)), name + x) for name, half in (("upper_", False), ("lower_", True)) for x in "ab"))
    return paths.select("conversation", "block", "above_a", "above_b", "n").join(halves, ["conversation", "block"])


def _halves(cut: DataFrame, **sums: tuple[Column, Column]) -> DataFrame:
    """Upper and lower halves of cut paths; equal upper halves under one root become one path.

    ``sums`` are added up over the paths that become one: a value for upper halves, one for lower.
    """
    def half(which: str, k: int) -> Column:
        above = [F.col(f"above_{x}") if k == 0 else F.col(f"above_{x}").bitwiseXOR(F.col(f"upper_{x}")) for x in "ab"]
        return F.struct((F.col("block") * 2 + k).alias("block"), above[0].alias("above_a"), above[1].alias("above_b"),
                        F.col(f"{which}_a").alias("own_a"), F.col(f"{which}_b").alias("own_b"),
                        *(value[k].alias(name) for name, value in sums.items()))

    return (cut.select("conversation", F.inline(F.array(half("upper", 0), half("lower", 1)))).where("own_a IS NOT NULL")
            .groupBy("block", "above_a", "above_b", "own_a", "own_b")
            .agg(F.min("conversation").alias("conversation"), *(F.sum(name).alias(name) for name in sums)))


def _list_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with the same name become one, with their ids as text."""
    for batch in batches:
        a, b, ids = (batch.column(x).to_numpy() for x in ("a", "b", "conversation"))
        first = np.flatnonzero(np.append(True, (a[1:] != a[:-1]) | (b[1:] != b[:-1]))[:len(a)])
        listed = [",".join(map(str, part.tolist())) for part in np.split(ids, first[1:])] if len(first) else []
        yield pa.RecordBatch.from_arrays([pa.array(a[first]), pa.array(b[first]), pa.array(ids[first]),
                                          pa.array(listed, pa.string())], ["a", "b", "first", "ids"])


def _digest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of all texts of a name, which stand in order; only one name is in work at a time."""
    name, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids")), strict=True):
            if (a, b) == name:
                digest.update(b",")
            else:
                if name:
                    done.append((*name, digest.hexdigest()))
                name, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield _digests(done)
    yield _digests([(*name, digest.hexdigest())] if name else [])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([dict(zip(("a", "b", "ends_sha256"), r, strict=True)) for r in rows],
                                      pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))


def digest_ends(whole: DataFrame) -> DataFrame:
    """Per name ``a``, ``b`` the SHA-256 of its conversations' decimal ids, ascending, joined by commas."""
    order = ["a", "b", "conversation"]
    listed = (whole.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
              .mapInArrow(_list_ids, "a bigint, b bigint, first bigint, ids string"))
    return (listed.repartition("a", "b").sortWithinPartitions("a", "b", "first")
            .mapInArrow(_digest_ids, "a bigint, b bigint, ends_sha256 string"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Nodes with ``parent``, the conversation that their parent is named after.

    The children of a crowded parent, such as a common first turn, stay where they are.
    """
    parents = nodes.where("n_children > 0").select(F.col("a").alias("above_a"), F.col("b").alias("above_b"),
                                                   F.col("conversation").alias("parent"), "n_children")
    limit = nodes.count() // _CROWDED
    crowded = parents.where(F.col("n_children") > limit).drop("n_children")
    met = nodes.join(F.broadcast(crowded), ["above_a", "above_b"], "left")
    others = parents.where(F.col("n_children") <= limit).drop("n_children")
    return met.where("parent IS NOT NULL").unionByName(
        met.where("parent IS NULL").drop("parent").join(others, ["above_a", "above_b"], "left"))


def build(numbered: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over turns with the columns conversation, position, role and text.

    ``conversations`` names all conversations in its column conversation, where some have no turn.
    Columns: ``conversation``, the smallest that begins with the node's turns; ``depth``, their
    number, from 0 for the root; ``parent``, the parent's conversation (root: null); ``n_convs``
    that begin so; ``n_children``; ``n_leaves``, childless nodes below the node, itself included;
    ``saved_tokens``, the code points that needn't be read again when each node of the subtree is
    read once for all its conversations; ``ends_sha256``, a digest of the ids of those that end there.

    Without any conversation there is no node. Turns are compared whole, by digests of 128 bits.
    """
    everyone = (numbered if conversations is None else conversations).select("conversation").distinct()
    root = everyone.select("conversation", F.lit(0).cast("bigint").alias("depth"), F.lit(1).cast("bigint").alias("a"),
                           F.lit(1).cast("bigint").alias("b"), F.lit(0).alias("length"))
    depth = F.col("position") + 1
    steps = keep(root.unionByName(numbered.select(
        "conversation", depth.alias("depth"), F.xxhash64(F.lit("a"), depth, "role", "text").alias("a"),
        F.xxhash64(F.lit("b"), depth, "role", "text").alias("b"), F.length("text").alias("length"))), "steps")
    levels = (steps.agg(F.max("depth")).first()[0] or 0).bit_length()

    # A dialogue's digest is the name of the node where it ends.
    whole = keep(steps.groupBy("conversation").agg(_xor("a", "a"), _xor("b", "b")), "dialogues")
    none = F.lit(0).cast("bigint")
    paths = whole.groupBy("a", "b").agg(F.min("conversation").alias("conversation"), F.count("*").alias("n")).select(
        "conversation", none.alias("block"), none.alias("above_a"), none.alias("above_b"), F.col("a").alias("own_a"),
        F.col("b").alias("own_b"), "n")
    top, cuts = paths, []
    for level in reversed(range(levels)):
        cuts.append((level, keep(_cut(paths, steps, level), "paths")))
        paths = _halves(cuts[-1][1], n=(F.col("n"), F.col("n")))

    nodes = paths.select("conversation", F.col("block").alias("depth"), "above_a", "above_b",
                         *(F.col(f"above_{x}").bitwiseXOR(F.col(f"own_{x}")).alias(x) for x in "ab"), "n")
    nodes = keep(nodes, "nodes")
    children = nodes.groupBy(F.col("above_a").alias("a"), F.col("above_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = keep(nodes.join(steps.select("conversation", "depth", "length"), ["conversation", "depth"])
                 .join(children, ["a", "b"], "left").fillna(0, ["n_children"])
                 .withColumn("saved", (F.col("n") - 1) * F.col("length"))
                 .withColumn("leaves", (F.col("n_children") == 0).cast("bigint")), "nodes")

    below = top.select("conversation", "block", none.alias("saved"), none.alias("leaves"))
    for level, cut in cuts:
        forest = (nodes.where(F.shiftright("depth", level) % 2 == 1)
                  .groupBy("conversation", F.shiftright("depth", level + 1).alias("block"))
                  .agg(F.sum("saved").alias("forest_saved"), F.sum("leaves").alias("forest_leaves")))
        rows = (cut.join(below, ["conversation", "block"]).join(forest, ["conversation", "block"], "left")
                .fillna(0, ["forest_saved", "forest_leaves"]))
        below = keep(_halves(rows, **{x: (F.col(x) + F.col(f"forest_{x}"), F.col(x)) for x in ("saved", "leaves")})
                     .select("conversation", "block", "saved", "leaves"), "grafts")
    below = below.select("conversation", F.col("block").alias("depth"), F.col("saved").alias("below_saved"),
                         F.col("leaves").alias("below_leaves"))

    found = (_with_parents(nodes).join(below, ["conversation", "depth"]).join(digest_ends(whole), ["a", "b"], "left"))
    return found.select(
        "conversation", "depth", "parent", F.col("n").alias("n_convs"), "n_children",
        (F.col("leaves") + F.col("below_leaves")).alias("n_leaves"), (F.col("saved") + F.col("below_saved")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
