"""The tree of beginnings that conversations share.

Every different sequence of first turns is a node, and a node's members are the
conversations that start with it. The tree tells how much of a model's work on common
beginnings can be done once.

Sequences are sorted and dealt out by prefix. Each shard numbers its turns densely, packs
its sequences into a double-array trie and adds up its nodes from the leaves to the root.
Only nodes on the paths of a shard's first and last sequence can have members in other
shards. These two paths go on to the next round, with what the shard knows of their
nodes, until all that are left fit one shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varejo.llm.common import stored
from varejo.llm.double_array import ROOT, DoubleArray
from varejo.operators.joins import left_join_null_safe

#: Turns in the sequences of one shard.
SHARD_TURNS = 200_000
#: Conversations whose ids are joined into one piece of text have ids so many bits alike.
PIECE_BITS = 16
OPENING_CHARS = 32
NO_CONVERSATION = np.iinfo(np.int64).max

#: What is known of a node: members, the least of their ids, children, childless nodes
#: and saved bytes below, each from finished nodes only.
CONVS, FIRST, KIDS, LEAVES, SAVED = range(5)
KNOWN = pa.struct([("path", pa.binary()), ("sums", pa.list_(pa.int64())), ("ends", pa.string())])
RESULT = pa.schema([
    ("path", pa.binary()), ("parent_path", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
    ("marks", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64())), ("known", pa.list_(KNOWN))])
KNOWN_TYPE = "array<struct<path:binary,sums:array<bigint>,ends:string>>"
RESULT_TYPE = ("path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends_sha256 string, marks array<binary>, sizes array<bigint>, "
               f"known {KNOWN_TYPE}")


def turn_marks(conversations: DataFrame) -> DataFrame:
    """conv_id, place, mark and n_bytes of every turn: its order in the conversation, a
    128-bit hash of role and text, and the text's size. Texts move no further."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").alias("turn"), role.alias("role"), F.substring(text, 1, OPENING_CHARS).alias("opening")).alias("place"),
        F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text))).alias("mark"),
        F.octet_length(text).cast("long").alias("n_bytes"))


def sequences(turns: DataFrame, conversation_ids: DataFrame | None) -> DataFrame:
    """conv_id, marks and sizes in the order of the turns, and a hash of the sequence."""
    turns = turns.select("conv_id", F.struct("place", "mark", "n_bytes").alias("turn"))
    if conversation_ids is not None:
        turns = turns.unionByName(conversation_ids.where("conv_id is not null").select("conv_id"), allowMissingColumns=True)
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    marks = F.col("turns.mark")
    return ordered.select("conv_id", marks.alias("marks"), F.col("turns.n_bytes").alias("sizes"),
                          sequence_hash(marks).alias("sequence"))


def sequence_hash(marks: Column) -> Column:
    return F.unhex(F.md5(F.array_join(F.transform(marks, F.hex), "")))


def member_digests(members: DataFrame) -> DataFrame:
    """(sequence, ends_sha256): the hash of the ids that share a sequence, in ascending
    order. A sequence may have any number of members: their ids are joined in pieces
    first, which one pass then hashes without holding them."""
    pieces = (members.groupBy("sequence", F.shiftright("conv_id", PIECE_BITS).alias("piece"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, running = None, None
        for batch in batches:
            done = []
            for of, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if of != sequence:
                    if running:
                        done.append((sequence, running.hexdigest()))
                    sequence, running = of, hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield found(done)
        if running:
            yield found([(sequence, running.hexdigest())])

    def found(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                          ["sequence", "ends_sha256"])

    return (pieces.repartition("sequence").sortWithinPartitions("sequence", "piece").select("sequence", "ids")
            .mapInArrow(digest, "sequence binary, ends_sha256 string"))


class Shard:
    """The trie of sorted paths. ``whole`` says that no other shard exists."""

    def __init__(self, paths: pa.Table, whole: bool):
        self.whole, self.trie = whole, DoubleArray()
        marks = paths.column("marks").combine_chunks()
        self.marks, self.sizes = marks.flatten(), paths.column("sizes").combine_chunks().flatten().to_numpy()
        self.lengths = np.diff(marks.offsets.to_numpy())
        self.turn = np.cumsum(self.lengths) - self.lengths
        self.node = np.cumsum(self.lengths + 1) - self.lengths - 1
        self.codes = self.marks.dictionary_encode().indices.to_numpy().astype(np.int64)
        known = paths.column("known").combine_chunks()
        if known.null_count:
            # Sequences as they come: all nodes on a path have its members, the last one has their ids' hash.
            n = self.lengths + 1
            self.known = np.zeros((int(n.sum()), 5), np.int64)
            self.known[:, CONVS] = np.repeat(paths.column("n_convs").to_numpy(), n)
            self.known[:, FIRST] = np.repeat(paths.column("conv_id").to_numpy(), n)
            self.ends = np.full(len(self.known), None, object)
            self.ends[self.node + self.lengths] = paths.column("ends_sha256").to_pylist()
            self.paths = np.full(len(self.known), None, object)
        else:
            known = known.flatten()
            self.known = known.field("sums").flatten().to_numpy().reshape(-1, 5).copy()
            self.ends = np.array([*known.field("ends").to_pylist(), None], object)[:-1]
            self.paths = np.array([*known.field("path").to_pylist(), None], object)[:-1]

    def build(self) -> None:
        """Pack all paths, and gather what they know in their nodes."""
        rows, slot = np.arange(len(self.lengths)), np.zeros(len(self.lengths), np.int64)
        levels, parents, borders = [], [], [[], []]
        begins = np.zeros(1, np.int64)
        for depth in range(int(self.lengths.max(initial=0)) + 1):
            if depth:
                rows = rows[self.lengths[rows] >= depth]
                parent, code = slot[rows], self.codes[self.turn[rows] + depth - 1]
                begins = np.flatnonzero(np.append(True, (parent[1:] != parent[:-1]) | (code[1:] != code[:-1])))
                self.trie.add_level(parent[begins], code[begins])
                slot[rows] = self.trie.base[parent] + code
            known = self.node[rows] + depth
            sums = np.add.reduceat(self.known[known], begins, axis=0)
            sums[:, FIRST] = np.minimum.reduceat(self.known[known, FIRST], begins)
            # Of the paths through a node, one at most knows the ids that end there.
            has_end = np.flatnonzero([end is not None for end in self.ends[known]])
            of = np.searchsorted(begins, has_end, "right") - 1
            ends = np.full(len(begins), None, object)
            ends[of] = self.ends[known[has_end]]
            size = self.sizes[self.turn[rows[begins]] + depth - 1] if depth else np.zeros(1, np.int64)
            levels.append((slot[rows[begins]], sums, ends, size, self.paths[known[begins]]))
            for border, row in zip(borders, (0, len(slot) - 1), strict=True):
                if self.lengths[row] >= depth:
                    border.append(int(slot[row]))
        self.levels, self.borders = levels, borders

    def finish(self) -> Iterator[pa.RecordBatch]:
        """Rows of all nodes that are complete, and the two paths of the others."""
        n = len(self.trie.check)
        sums, shared = np.zeros((n, 5), np.int64), np.zeros(n, bool)
        ends, paths = np.full(n, None, object), np.full(n, None, object)
        for slots, known, end, _, path in self.levels:
            sums[slots], ends[slots], paths[slots] = known, end, path
        if not self.whole:
            for border, row in zip(self.borders, (0, len(self.lengths) - 1), strict=True):
                shared[border] = True
                prefix = hashlib.md5()
                for depth, slot in enumerate(border):
                    if depth:
                        prefix.update(self.marks[int(self.turn[row]) + depth - 1].as_py())
                    paths[slot] = prefix.digest()
        for depth in range(len(self.levels) - 1, -1, -1):
            slots, _, _, size, _ = self.levels[depth]
            here = ~shared[slots]
            slots, size = slots[here], size[here]
            sums[slots, LEAVES] += sums[slots, KIDS] == 0
            sums[slots, SAVED] += (sums[slots, CONVS] - 1) * size
            if depth:
                above = self.trie.check[slots]
                np.add.at(sums, (above, KIDS), 1)
                np.add.at(sums, (above, LEAVES), sums[slots, LEAVES])
                np.add.at(sums, (above, SAVED), sums[slots, SAVED])
        for depth, (slots, *_) in enumerate(self.levels):
            slots = slots[~shared[slots]]
            above = self.trie.check[slots]
            away = shared[above] if depth else np.ones(len(slots), bool)
            yield rows_of({
                "path": paths[slots].tolist(), "parent_path": np.where(away, paths[above], None).tolist() if depth else [None] * len(slots),
                "conv_id": sums[slots, FIRST], "depth": np.full(len(slots), depth), "parent_conv_id": pa.array(sums[above, FIRST], mask=away),
                "n_convs": sums[slots, CONVS], "n_children": sums[slots, KIDS], "n_leaves": sums[slots, LEAVES],
                "saved_tokens": sums[slots, SAVED], "ends_sha256": ends[slots].tolist()}, len(slots))
        if not self.whole:
            told: set[int] = set()
            for border, row in zip(self.borders, (0, len(self.lengths) - 1), strict=True):
                turns = slice(int(self.turn[row]), int(self.turn[row] + self.lengths[row]))
                known = [{"path": paths[s], "sums": [0, NO_CONVERSATION, 0, 0, 0] if s in told else sums[s].tolist(),
                          "ends": None if s in told else ends[s]} for s in border]
                told.update(border)
                yield rows_of({"marks": [self.marks[turns].to_pylist()], "sizes": [self.sizes[turns].tolist()], "known": [known]}, 1)


def rows_of(columns: dict, n: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [columns[f.name].cast(f.type) if isinstance(columns.get(f.name), pa.Array)
         else pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in RESULT], schema=RESULT)


def shards(paths: DataFrame, whole: bool, shard_turns: int) -> DataFrame:
    """The finished nodes and open paths of sorted ``paths``, a shard at a time."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns = [], 0
        for batch in batches:
            at = 0
            ends = np.cumsum(np.diff(batch.column("marks").offsets.to_numpy()) + 1)
            while at < len(batch):
                before = int(ends[at - 1]) if at else 0
                end = len(batch) if whole else max(at + 1, int(np.searchsorted(ends, before + shard_turns - turns, "right")))
                held.append(batch.slice(at, end - at))
                turns += int(ends[end - 1]) - before
                at = end
                if turns >= shard_turns and not whole:
                    yield from shard(held)
                    held, turns = [], 0
        if held:
            yield from shard(held)

    def shard(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Shard(pa.Table.from_batches(held), whole)
        made.build()
        yield from made.finish()

    return paths.mapInArrow(pack, RESULT_TYPE)


def conversation_trie(turns: DataFrame, conversation_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row for every different beginning of conversations.

    ``turns`` has the columns of ``turn_marks``; ``conversation_ids`` (conv_id) adds
    conversations without turns, which are members of the root only. conv_id is a node's
    smallest member and depth its number of turns. Also given are the parent's conv_id
    (null for the root), n_convs (members), n_children, n_leaves (childless nodes below,
    the node included), saved_tokens (for every node below, itself included, the size of its last
    text times the members that could reuse it) and ends_sha256, the hash of the ids, in
    decimal and joined by commas, of the members that have no further turn.

    Turns follow each other by place, a null turn first, and those of one place by role
    and the first characters of the text; repeated rows are repeated turns. Rows without
    conv_id belong to no conversation. Null roles and texts are empty. No conversations
    make no tree. A conversation's marks (24 bytes a turn) must fit one task's memory.
    """
    found = stored(sequences(turns, conversation_ids), "sequences")
    distinct = found.groupBy("sequence").agg(
        F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("marks").alias("marks"), F.first("sizes").alias("sizes"))
    paths = stored(distinct.join(member_digests(found.select("sequence", "conv_id")), "sequence").select(
        "marks", "sizes", "n_convs", "conv_id", "ends_sha256", F.lit(None).cast(KNOWN_TYPE).alias("known")), "paths")
    finished = []
    before, whole = None, False
    while not whole:
        size = paths.agg(F.sum(F.size("marks") + 1)).first()[0] or 0
        # The first round is always shared out. Later ones go on while they shrink the rest.
        whole = before is not None and (size <= shard_turns or 2 * size > before)
        before = size
        least = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")) if not finished else 1
        dealt = paths.coalesce(1) if whole else paths.repartitionByRange(max(least, -(-size // shard_turns)), "marks")
        result = stored(shards(dealt.sortWithinPartitions("marks"), whole, shard_turns), "trie-nodes")
        finished.append(result.where("depth is not null").drop("marks", "sizes", "known"))
        paths = result.where("marks is not null").select("marks", "sizes", "n_convs", "conv_id", "ends_sha256", "known")
    nodes = finished[0]
    for more in finished[1:]:
        nodes = nodes.unionByName(more)
    open_nodes = nodes.where("path is not null").select(F.col("path").alias("parent_path"), F.col("conv_id").alias("__parent"))
    joined = left_join_null_safe(nodes, open_nodes, "parent_path")
    return joined.select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "__parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
