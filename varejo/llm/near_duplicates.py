"""Near-duplicate documents through a MinHash LSH forest.

Every distinct set of word shingles gets a signature of independent minimum hashes.
A tree of the forest is one sorted order of the signatures, each tree starting at
other values. Sets that agree on a tree's first values lie together in a region, and
the longer a prefix two neighbours share, the more alike they are. Small regions
give all their pairs as candidates. Large ones first give only neighbours, in a few
trees, whose confirmed links merge copies into components. Then the sets of large
regions go through the forest once more. Their regions are deepened, value by value,
until they are small, and every set is paired with the one of another component whose
sketch agrees most. Sets that still seem close to another component after that are
compared with the whole crowd. So no group of copies produces all its pairs.

Candidates are confirmed on the full shingle sets. Two sets at the threshold of 0.75
miss each other in all 32 trees with a probability of 3 in 100 million. In a crowd
regions are deeper and miss more: one in 30 at the threshold, in 10 million at 0.9, if
100,000 sets that are half alike surround them and no third set joins the two.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm import word_hashes
from varejo.llm.common import by_bytes, stored, string_buffers
from varejo.llm.components import components

SHINGLE_WORDS = 5
MIN_PERCENT = 75
TREES = 32
MIN_DEPTH = 3
LABEL_VALUES = 8
HASHES = TREES * MIN_DEPTH
SMALL_REGION = 8
#: Below this share of equal signature values a pair cannot reach the threshold
#: (a chance of one in 100 million at 0.75).
MIN_AGREEMENT = 0.5
#: Trees whose neighbours are compared where a region is large.
NEIGHBOUR_TREES = 4
#: Regions are deepened until they hold so many sets, which are compared with each other.
CROWD = 256
#: Hashes of a sketch, of which two bits each are kept. At 0.75 two sketches agree in 0.81
#: of them, with a deviation of 0.017.
SKETCH_HASHES = 512
MIN_SKETCH_AGREEMENT = 0.735
#: Shingles of the sets that are searched for together, in every task.
SEEKER_BYTES = 32 << 20
BATCH_BYTES = 1 << 20
REGION_ROWS = 500_000
#: Words are everything but space and the control characters 9 to 13.
IS_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes. Fewer words than a shingle has
    make one shingle together; no words make none."""
    words, bounds = word_hashes.words(*string_buffers(texts), IS_WORD)
    shingles = word_hashes.joined(words, SHINGLE_WORDS)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if end - start >= SHINGLE_WORDS:
            yield np.unique(shingles[start:end - SHINGLE_WORDS + 1])
        else:
            yield word_hashes.joined(words[start:end], end - start) if end > start else words[:0]


def set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def hash_factors(n: int) -> np.ndarray:
    """The odd factors that make n hash functions out of one."""
    return np.random.default_rng(20).integers(1, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The minimum of each set (none empty) under every hash function, 16 bits each."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    found = np.empty((len(sets), HASHES), ">u2")
    for k, factor in enumerate(hash_factors(HASHES)):
        least = np.minimum.reduceat((values * factor) >> np.uint64(20), starts)
        found[:, k] = word_hashes.mixed(least) >> np.uint64(48)
    return found


def signed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """doc_id, text_mark, n_shingles, set_key and signature of every row."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_mark"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                sets = list(shingle_sets(batch.column("text")))
                full = [s for s in sets if len(s)]
                found = iter(signatures(full) if full else ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("text_mark"), pa.array(map(len, sets), pa.int64()),
                     pa.array([set_key(s) if len(s) else None for s in sets], pa.binary()),
                     pa.array([next(found).tobytes() if len(s) else None for s in sets], pa.binary())],
                    ["doc_id", "text_mark", "n_shingles", "set_key", "signature"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(sign, f"doc_id {id_type}, text_mark long, n_shingles long, set_key binary, signature binary")


def forest(nodes: DataFrame, *more: str) -> DataFrame:
    """Every node once in each tree's sorted order: tree, label, node and the columns ``more``."""
    size = 2 * LABEL_VALUES
    around = F.concat("signature", F.substring("signature", 1, size))  # the last trees go on at the first values
    trees = F.sequence(F.lit(0), F.lit(TREES - 1))
    entries = nodes.select("node", *more, around.alias("values"), F.explode(trees).alias("tree"))
    label = F.expr(f"substring(values, {2 * MIN_DEPTH} * tree + 1, {size})")
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (entries.select("tree", label.alias("label"), "node", *more)
            .repartitionByRange(partitions, "tree", "label", "node").sortWithinPartitions("tree", "label", "node"))


def neighbours(entries: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) of all regions, and the members (a, null) of large ones.

    A region that continues in the next partition loses the pairs across that border
    in this tree only.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            kept = table if kept is None else pa.concat_tables([kept, table])
            region = regions(kept)
            last = int(np.flatnonzero(np.append(True, region[1:] != region[:-1]))[-1])
            if len(kept) - last > REGION_ROWS:
                last = len(kept)
            if last:
                yield from pairs(kept.slice(0, last), region[:last])
                kept = kept.slice(last) if last < len(kept) else None
        if kept is not None:
            yield from pairs(kept, regions(kept))

    def regions(table: pa.Table) -> np.ndarray:
        """The tree and the first values of each row's label, as one number."""
        labels = np.frombuffer(b"".join(table.column("label").to_pylist()), ">u2").reshape(-1, LABEL_VALUES)
        number = table.column("tree").to_numpy().astype(np.int64)
        for k in range(MIN_DEPTH):
            number = number << 16 | labels[:, k]
        return number

    def pairs(table: pa.Table, region: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.append(True, region[1:] != region[:-1]))
        sizes = np.diff(np.append(starts, len(region)))
        size = np.repeat(sizes, sizes)
        left, right = [], []
        for apart in range(1, SMALL_REGION):
            near = size[apart:] <= SMALL_REGION
            if apart == 1:
                near |= region[1:] >> 16 * MIN_DEPTH < NEIGHBOUR_TREES
            here = np.flatnonzero((region[apart:] == region[:-apart]) & near)
            left.append(here)
            right.append(here + apart)
        nodes = table.column("node").combine_chunks()
        a, b = np.concatenate(left), np.concatenate(right)
        yield pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], ["a", "b"])
        crowded = nodes.filter(pa.array(size > SMALL_REGION))
        yield pa.RecordBatch.from_arrays([crowded, pa.nulls(len(crowded), pa.binary())], ["a", "b"])

    return entries.mapInArrow(walk, "a binary, b binary")


def agreeing(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs whose signatures agree enough for the threshold to be possible."""
    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, two = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, HASHES)
                        for c in ("signature_a", "signature_b"))
            near = (one == two).mean(axis=1) >= MIN_AGREEMENT
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return (pairs.join(nodes.select(F.col("node").alias("a"), F.col("signature").alias("signature_a")), "a")
            .join(nodes.select(F.col("node").alias("b"), F.col("signature").alias("signature_b")), "b")
            .select("a", "b", "signature_a", "signature_b").mapInArrow(agree, "a binary, b binary"))


def full_sets(docs: DataFrame, nodes: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(node, shingles) of the given nodes, from the one document that stands for each."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_mark"))
    wanted = rows.join(nodes.select("text_mark", F.col("first_id").alias("wanted_id")).distinct(),
                       (F.col("doc_id").eqNullSafe(F.col("wanted_id")))
                       & (rows["text_mark"] == nodes["text_mark"]), "left_semi").select("text")

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                sets = list(shingle_sets(batch.column("text")))
                yield pa.RecordBatch.from_arrays([pa.array(map(set_key, sets), pa.binary()),
                                                  pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "shingles"])

    return wanted.mapInArrow(collect, "node binary, shingles binary").dropDuplicates(["node"])


def confirmed(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for one, two in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(two.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= min_percent * (len(both) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("shingles_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("shingles_b")), "b")
            .select("a", "b", "shingles_a", "shingles_b").mapInArrow(compare, "a binary, b binary"))


def sketches(sets: DataFrame) -> DataFrame:
    """(a, sketch): two bits each of many minimum hashes, in a few machine words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for shingles in batch.column("shingles"):
                values = np.frombuffer(shingles.as_buffer(), np.uint64)
                least = np.array([(values * factor >> np.uint64(20)).min() for factor in factors], np.uint64)
                bits = (word_hashes.mixed(least) >> np.uint64(62)).astype(np.uint8).reshape(-1, 4)
                found.append((bits << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(found, pa.binary())], ["a", "sketch"])

    factors = hash_factors(HASHES + SKETCH_HASHES)[HASHES:]  # none that the signatures use
    return sets.select("node", "shingles").mapInArrow(sign, "a binary, sketch binary")


class Crowd:
    """Sorted entries of a tree."""

    def __init__(self, rows: pa.Table):
        self.labels = np.frombuffer(b"".join(rows.column("label").to_pylist()), ">u2").reshape(-1, LABEL_VALUES)
        self.roots = np.frombuffer(b"".join(rows.column("root").to_pylist()), np.uint64)
        self.sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), np.uint64).reshape(len(rows), -1)

    def near_pairs(self, begin: int, end: int, depth: int = MIN_DEPTH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows that may have a link to a larger component of their region, each with the row
        whose sketch agrees most."""
        if (self.roots[begin:end] == self.roots[begin]).all():
            return
        if end - begin > CROWD and depth < LABEL_VALUES:
            values = self.labels[begin:end, depth]
            cuts = [begin, *(np.flatnonzero(values[1:] != values[:-1]) + begin + 1).tolist(), end]
            for one, two in zip(cuts[:-1], cuts[1:], strict=True):
                yield from self.near_pairs(one, two, depth + 1)
            return
        _, component, sizes = np.unique(self.roots[begin:end], return_inverse=True, return_counts=True)
        rank = np.argsort(np.argsort(sizes, kind="stable"))[component]
        # What no value divides is compared with at least as many neighbours as a region has.
        for at in range(begin, end, CROWD):
            left, right = slice(at, min(at + CROWD, end)), slice(at, min(at + 2 * CROWD, end))
            differ = np.zeros((left.stop - at, right.stop - at), np.int64)
            for one, two in zip(self.sketches[left].T, self.sketches[right].T, strict=True):
                bits = one[:, None] ^ two
                differ += np.bitwise_count((bits | bits >> np.uint64(1)) & np.uint64(0x5555555555555555))
            near = (differ <= (1 - MIN_SKETCH_AGREEMENT) * SKETCH_HASHES) & (self.roots[left][:, None] != self.roots[right])
            a, b = np.nonzero(np.triu(near, 1))
            behind = rank[a + at - begin] < rank[b + at - begin]
            seeker, partner = np.where(behind, a, b), np.where(behind, b, a)
            order = np.lexsort((differ[a, b], seeker))
            first = order[np.append(True, seeker[order][1:] != seeker[order][:-1])[:len(order)]]
            yield seeker[first] + at, partner[first] + at


def crowded_pairs(crowd: DataFrame, roots: DataFrame, sets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Sets a of ``crowd`` that may have a link to another component, and their most alike b there."""
    placed = (crowd.join(roots.withColumnRenamed("node", "a"), "a", "left")
              .select("a", F.substring(F.coalesce("root", "a"), 1, 8).alias("root")))
    rows = (nodes.withColumnRenamed("node", "a").select("a", "signature").join(placed, "a")
            .join(sketches(sets.join(crowd.withColumnRenamed("a", "node"), "node", "left_semi")), "a"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            begins = region_starts(held)
            last = len(held) if len(held) - begins[-1] > REGION_ROWS else int(begins[-1])
            if last:
                yield from pairs(held.slice(0, last), begins[begins < last])
                held = held.slice(last) if last < len(held) else None
        if held is not None:
            yield from pairs(held, region_starts(held))

    def region_starts(table: pa.Table) -> np.ndarray:
        key = np.frombuffer(b"".join(table.column("label").to_pylist()), ">u2").reshape(-1, LABEL_VALUES)[:, :MIN_DEPTH]
        tree = table.column("tree").to_numpy()
        return np.flatnonzero(np.append(True, (tree[1:] != tree[:-1]) | (key[1:] != key[:-1]).any(axis=1)))

    def pairs(table: pa.Table, begins: np.ndarray) -> Iterator[pa.RecordBatch]:
        found, names = Crowd(table), table.column("node").combine_chunks()
        for begin, end in zip(begins.tolist(), [*begins[1:].tolist(), len(table)], strict=True):
            for a, b in found.near_pairs(begin, end):
                yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b))], ["a", "b"])

    return forest(rows.withColumnRenamed("a", "node"), "root", "sketch").mapInArrow(compare, "a binary, b binary").distinct()


def searched(seekers: DataFrame, crowd: DataFrame, roots: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Links (a, b) between ``seekers`` (a) and all components of ``crowd`` that they have a
    link to. Blocks of seekers of a bounded size are compared with every set on the spot, so
    no pair is written that is not a link."""
    wanted = stored(sets.join(seekers.withColumnRenamed("a", "node"), "node", "left_semi"), "seekers")
    size = wanted.agg(F.sum(F.octet_length("shingles"))).first()[0] or 0
    blocks = -(-size // SEEKER_BYTES) or 1
    placed = stored(sets.join(crowd.withColumnRenamed("a", "node"), "node", "left_semi").join(roots, "node", "left")
                    .select("node", F.coalesce("root", "node").alias("root"), "shingles"), "crowd-sets")
    found = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("node"), F.lit(blocks)) == block).collect()
        links = linked_to([bytes(r["node"]) for r in rows], [np.frombuffer(r["shingles"], np.uint64) for r in rows], placed, min_percent)
        found = links if found is None else found.unionByName(links)
    return found


def linked_to(names: list[bytes], seekers: list[np.ndarray], placed: DataFrame, min_percent: int) -> DataFrame:
    """A link (a, b) of each seeker to every component, at most one from each batch."""
    values = np.concatenate(seekers) if seekers else np.zeros(0, np.uint64)
    order = np.argsort(values, kind="stable")
    index = placed.sparkSession.sparkContext.broadcast(
        (names, np.fromiter(map(len, seekers), np.int64, len(seekers)), values[order], np.repeat(np.arange(len(seekers)), [len(s) for s in seekers])[order]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sizes, values, owners = index.value
        for batch in batches:
            links: dict[tuple[int, bytes], bytes] = {}
            for node, root, shingles in zip(*(batch.column(c) for c in ("node", "root", "shingles")), strict=True):
                mine = np.frombuffer(shingles.as_buffer(), np.uint64)
                begins = np.searchsorted(values, mine)
                counts = np.searchsorted(values, mine, "right") - begins
                at = np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                shared = np.bincount(owners[at], minlength=len(names))
                for k in np.flatnonzero(100 * shared >= min_percent * (sizes + len(mine) - shared)).tolist():
                    links.setdefault((k, root.as_py()), node.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([names[k] for k, _ in links], pa.binary()), pa.array(links.values(), pa.binary())], ["a", "b"])

    return placed.mapInArrow(search, "a binary, b binary")


def near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, n_shingles, component_id, kept and text_mark (a hash of the text) of every
    row of ``docs``.

    Documents are linked when their shingle sets' intersection is at least
    ``min_percent`` hundredths of the union. component_id is the smallest id that
    links reach, and the row with that id is kept. A text without words, or null, has
    no shingles and stands alone. A null id is never a component's smallest while
    another exists. Repeated rows are linked and share the flag of their id.
    """
    marks = stored(signed(docs, id_col, text_col), "signatures")
    nodes = stored(
        marks.where("n_shingles > 0").groupBy(F.col("set_key").alias("node"))
        .agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_mark")).alias("first"),
             F.first("signature").alias("signature"))
        .select("node", F.col("first.doc_id").alias("first_id"), F.col("first.text_mark").alias("text_mark"), "signature"),
        "shingle-sets")
    found = stored(neighbours(forest(nodes)), "neighbours")
    candidates = found.where("b is not null").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    candidates = stored(agreeing(candidates, nodes), "candidates")
    crowd = stored(found.where("b is null").select("a").distinct(), "crowd")
    in_question = candidates.select("a").union(candidates.select("b")).union(crowd).distinct()
    sets = stored(full_sets(docs, nodes.join(in_question.withColumnRenamed("a", "node"), "node"), id_col, text_col), "sets")
    links = stored(confirmed(candidates, sets, min_percent), "links")
    roots = components(links)
    # The most alike sets join most components. What may still have a link is searched for.
    apart = stored(crowded_pairs(crowd, roots, sets, nodes), "apart")
    if not apart.isEmpty():
        links = stored(links.unionByName(confirmed(apart, sets, min_percent)), "more-links")
        roots = components(links)
        seekers = stored(crowded_pairs(crowd, roots, sets, nodes).select("a").distinct(), "seekers")
        if not seekers.isEmpty():
            roots = components(links.unionByName(searched(seekers, crowd, roots, sets, min_percent)))
    grouped = nodes.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_set = grouped.join(smallest, "root").select(F.col("node").alias("set_key"), "component_id")
    return marks.join(of_set, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"), "text_mark")


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of near duplicates."""
    dropped = stored(near_duplicates(docs, min_percent, id_col, text_col).where("not kept")
                     .select(F.col("doc_id").alias("dropped_id"), F.col("text_mark").alias("dropped_mark")), "near-copies")
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    return docs.join(dropped, docs[id_col].eqNullSafe(dropped["dropped_id"])
                     & (F.xxhash64(text) == dropped["dropped_mark"]), "left_anti")
