"""A prefix tree of conversations: which openings they share and how much text is saved by reading them once.

Every turn becomes an id of fixed width, so a conversation is a string of ids and its openings are the
prefixes of that string. Equal conversations are merged first. The tree is then built as a burst trie:

1. Conversations lie in containers below a trie head, at first one container for each first turn.
2. A container that is too large bursts: its opening joins the head, and its conversations are dealt out anew
   by their next turn. What all of them share is skipped in one step.
3. Each remaining container fits in memory. Its conversations are sorted and swept once into nodes.
4. The nodes of the head add up what lies below them.

No step depends on how many conversations share an opening or are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.frames import stored

#: Different conversations in a container that doesn't burst.
CONTAINER = 250
#: Bytes of a turn id: a digest of role and text, then the number of characters of the text.
WIDTH, DIGEST = 20, 16
#: Conversation ids that are joined into one piece of text before they are digested.
PIECE = 1 << 14
SALTS = 16


def with_turns(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Gather a table of turns to one row per conversation with the column turns (array of role and text).

    Turns are in order, those without a number first; equal numbers are ordered by role and text. A null
    role or text becomes empty. Repeated rows are repeated turns. Rows without a conversation are left out.
    """
    parts = F.struct(F.col(turn).alias("turn"), *(F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    turns = F.sort_array(F.collect_list(parts))
    return (rows.where(F.col(conversation).isNotNull()).groupBy(F.col(conversation)).agg(turns.alias("turns"))
            .withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))))


def _turn_ids(turns: Column) -> Column:
    def one(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        digest = F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))
        return F.concat(digest, F.lpad(F.hex(F.char_length(text)), 2 * (WIDTH - DIGEST), "0"))

    return F.unhex(F.array_join(F.transform(turns, one), ""))


def _opening(path: Column | str, depth: Column | int) -> Column:
    return F.substring(path, F.lit(1), F.lit(depth) * WIDTH if isinstance(depth, int) else depth * WIDTH)


def _depth(path: Column | str) -> Column:
    return (F.octet_length(path) / WIDTH).cast("int")


def _shared_depth(a: Column | str, b: Column | str) -> Column:
    """How many turns two conversations have in common from the start, given that a sorts before b or equals it."""
    turns = F.sequence(F.lit(1), F.least(_depth(a), _depth(b)) + 1)
    different = F.filter(turns, lambda d: _opening(a, d) != _opening(b, d))
    return F.coalesce(F.element_at(different, 1) - 1, _depth(a))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of comma-joined ids of each path, from rows sorted by path and id."""
    for batch in batches:
        paths = batch.column(0).to_pylist()
        ids, start = batch.column(1), 0
        for end in range(1, len(paths) + 1):
            if end == len(paths) or paths[end] != paths[start] or end - start == PIECE:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([paths[start]], pa.binary()), ids.slice(start, 1),
                     pa.array([",".join(map(str, ids.slice(start, end - start).to_pylist()))], pa.string())], names=["path", "id", "ids"])
                start = end


def _digested_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each path from its pieces in order; only the state of the digest is held."""
    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([path], pa.binary()), pa.array([digest.hexdigest()], pa.string())],
                                          names=["path", "ends_sha256"])

    path = digest = None
    for batch in batches:
        for now, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
            if digest is not None and now == path:
                digest.update(b",")
            else:
                if digest is not None:
                    yield row()
                path, digest = now, hashlib.sha256()
            digest.update(ids.encode())
    if digest is not None:
        yield row()


def _ends(paths: DataFrame, kind: str) -> DataFrame:
    """For paths taken by several conversations, the digest of their ids in ascending order, joined by commas."""
    # Ranges split a path that very many conversations take; what meets in one task are long pieces of text.
    pieces = (paths.repartitionByRange("path", "id").sortWithinPartitions("path", "id")
              .mapInArrow(_joined_ids, f"path binary, id {kind}, ids string"))
    return (pieces.repartition("path").sortWithinPartitions("path", "id")
            .mapInArrow(_digested_ids, "path binary, ends_sha256 string"))


def _burst(different: DataFrame, container: int) -> DataFrame:
    """Add the column top: the depth at which each conversation's container begins, below the head.

    Conversations that end within the head have fewer turns than that.
    """
    waiting, settled = different.select("path", F.lit(1).alias("top")), None
    while True:
        held = waiting.where(_depth("path") >= F.col("top")).withColumn("opening", _opening("path", F.col("top")))
        large = (held.groupBy("opening").agg(F.count("*").alias("size"), F.min("path").alias("least"), F.max("path").alias("most"))
                 .where(F.col("size") > container)
                 .select(F.col("opening").alias("burst"), (_shared_depth("least", "most") + 1).alias("next"),
                         F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
        large = stored(large, "bursts")
        if large.isEmpty():
            return waiting if settled is None else settled.union(waiting)
        now = stored(waiting.join(large, (_opening("path", F.col("top")) == F.col("burst")) & (_depth("path") >= F.col("top"))
                                  & (F.pmod(F.xxhash64("path"), F.lit(SALTS)) == F.col("salt")), "left")
                     .select("path", "top", "next"), "containers")
        done = now.where(F.col("next").isNull()).select("path", "top")
        settled = done if settled is None else settled.union(done)
        waiting = now.where(F.col("next").isNotNull()).select("path", F.col("next").alias("top"))


class _Container:
    """The conversations below one opening, swept in order into nodes."""

    def __init__(self, top: int):
        self.top = top
        #: Of each node: depth, parent's place, smallest conversation, conversations, children, leaves, saved text, digest of ends, characters.
        self.nodes: list[list] = []
        self.line: list[int] = []
        self.path = b""

    def add(self, path: bytes, n: int, first: object, ends: str) -> None:
        shared = self.top - 1
        while (shared - self.top + 1 < len(self.line)
               and path[shared * WIDTH:(shared + 1) * WIDTH] == self.path[shared * WIDTH:(shared + 1) * WIDTH]):
            shared += 1
        del self.line[shared - self.top + 1:]
        for depth in range(shared + 1, len(path) // WIDTH + 1):
            parent = self.line[-1] if self.line else None
            if parent is not None:
                self.nodes[parent][4] += 1
            self.line.append(len(self.nodes))
            chars = int.from_bytes(path[depth * WIDTH - WIDTH + DIGEST:depth * WIDTH])
            self.nodes.append([depth, parent, first, 0, 0, 0, 0, None, chars])
        # Smallest conversation and counts reach the nodes above when the container ends.
        own = self.nodes[self.line[-1]]
        own[2], own[3], own[7] = min(own[2], first), own[3] + n, ends
        self.path = path

    def rows(self) -> list[tuple]:
        for node in reversed(self.nodes):
            node[5] = node[5] or 1
            node[6] += (node[3] - 1) * node[8]
            if node[1] is not None:
                above = self.nodes[node[1]]
                above[2] = min(above[2], node[2])
                for total in (3, 5, 6):
                    above[total] += node[total]
        head = self.path[:(self.top - 1) * WIDTH]
        return [(first, depth, None if parent is None else self.nodes[parent][2], n, children, leaves, saved, ends,
                 head if parent is None else None)
                for depth, parent, first, n, children, leaves, saved, ends, _ in self.nodes]


def _sweep(schema: pa.Schema):
    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(held: _Container) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held.rows()), schema)], schema=schema)

        held, opening = None, None
        for batch in batches:
            for path, top, n, first, ends in zip(*(c.to_pylist() for c in batch.columns)):
                if held is None or path[:top * WIDTH] != opening:
                    if held is not None:
                        yield batch_of(held)
                    held, opening = _Container(top), path[:top * WIDTH]
                held.add(path, n, first, ends)
        if held is not None:
            yield batch_of(held)

    return sweep


def trie_nodes(conversations: DataFrame, key: str = "conv_id", turns: str = "turns", container: int = CONTAINER) -> DataFrame:
    """One row for each opening that conversations have, from the empty one onwards.

    ``conversations`` has one row for each conversation, see ``with_turns``; null turns count as none, and rows
    without a key are left out. Equal turns have equal role and text. Columns: the key of the smallest
    conversation with the opening; depth, its number of turns; the parent's smallest conversation (null for the
    empty opening); n_convs, the conversations with the opening; n_children, its continuations by one turn;
    n_leaves, the openings at or below it that nothing continues; saved_tokens, the characters of last turns at
    and below it that needn't be read again; and ends_sha256, the digest of the ids of the conversations that
    end there, ascending and joined by commas. An empty table has no rows. One conversation's ids (20 bytes a
    turn) must fit in a task's memory.
    """
    kind = conversations.schema[key].dataType
    name = kind.simpleString()
    paths = stored(conversations.where(F.col(key).isNotNull())
                   .select(F.coalesce(_turn_ids(F.col(turns)), F.lit(b"")).alias("path"), F.col(key).alias("id")), "conversations")
    different = stored(paths.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("first")), "conversations")
    several = different.where("n > 1").select("path")
    ends = different.join(_ends(paths.join(several, "path", "left_semi"), name), "path", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.col("first").cast("string"), 256)))
    placed = stored(ends.join(_burst(different, container), "path")
                    .select("path", "top", "n", "first", "ends_sha256"), "containers")

    from pyspark.sql.pandas.types import to_arrow_type
    found = [("id", name), ("depth", "bigint"), ("parent", name), ("n_convs", "bigint"), ("n_children", "bigint"),
             ("n_leaves", "bigint"), ("saved_tokens", "bigint"), ("ends_sha256", "string"), ("head", "binary")]
    types = {name: to_arrow_type(kind), "bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    below = stored(placed.where(_depth("path") >= F.col("top")).withColumn("opening", _opening("path", F.col("top")))
                   .repartition("opening").sortWithinPartitions("path").drop("opening")
                   .mapInArrow(_sweep(pa.schema([(c, types[t]) for c, t in found])), ", ".join(f"{c} {t}" for c, t in found)), "nodes")

    # What lies directly below the head, and conversations that end in it, count for every opening above them.
    tops = below.where(F.col("head").isNotNull())
    parts = tops.select("head", "id", "n_convs", "n_leaves", "saved_tokens", F.lit(1).alias("children"), F.lit(None).cast("string").alias("ends")).union(
        placed.where(_depth("path") < F.col("top")).select("path", "first", "n", F.lit(0), F.lit(0), F.lit(0), "ends_sha256"))
    levels = parts.withColumn("depth", F.explode(F.sequence(F.lit(0), _depth("head"))))
    here = F.col("depth") == _depth("head")
    head = stored(levels.groupBy(_opening("head", F.col("depth")).alias("path")).agg(
        F.min("id").alias("id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below"),
        F.sum(F.when(here, F.col("children")).otherwise(0)).alias("children"), F.max(F.when(here, F.col("ends"))).alias("ends")), "head")
    chars = F.conv(F.hex(F.substring("path", -(WIDTH - DIGEST), WIDTH - DIGEST)), 16, 10).cast("long")
    own = head.select("path", F.when(_depth("path") > 0, (F.col("n_convs") - 1) * chars).otherwise(0).alias("own"))
    spread = (own.withColumn("depth", F.explode(F.sequence(F.lit(0), _depth("path"))))
              .groupBy(_opening("path", F.col("depth")).alias("path"))
              .agg(F.sum("own").alias("own"), F.sum((F.col("depth") == _depth("path") - 1).cast("int")).alias("inner")))
    salted = head.select(F.col("path").alias("above"), F.col("id").alias("above_id"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    upper = (head.join(spread, "path")
             .join(head.select(F.col("path").alias("above"), F.col("id").alias("parent")),
                   (_depth("path") > 0) & (F.col("above") == _opening("path", _depth("path") - 1)), "left")
             .select("id", _depth("path").cast("long"), "parent", "n_convs", F.col("children") + F.col("inner"), F.greatest("n_leaves", F.lit(1)),
                     F.col("below") + F.col("own"), "ends"))
    lower = below.join(salted, (F.col("head") == F.col("above")) & (F.pmod(F.xxhash64("id"), F.lit(SALTS)) == F.col("salt")), "left").select(
        "id", "depth", F.coalesce("parent", "above_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    names = [key, "depth", f"parent_{key}", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return lower.union(upper).toDF(*names).withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
