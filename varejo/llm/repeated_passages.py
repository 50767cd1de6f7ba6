"""Removal of long passages that stand more than once in a corpus.

A byte goes when a string of ``length`` bytes around it also starts somewhere else.
Sorting every suffix would move the corpus hundreds of times over, so suffixes are
sampled by content: a window of ``length`` bytes is anchored at the smallest hash in
its first part, and equal windows have the same anchor. The steps are:

1. Find the anchors of all texts, and keep those whose first bytes are seen twice.
2. Sort the kept anchors' suffixes in every task and exchange them as front-coded runs,
   ranged by sampled splitters, each with the bytes that stand before its anchor.
3. Merge a range's runs. Neighbours then say how far suffixes agree to the right; the
   bytes before the anchors decide how far the same windows agree to the left.
4. Anchors that stand in more places than a range should hold, as in a passage between
   many different contexts, take another way: each of their windows is compared by a
   hash of all its bytes. Windows that repeat inside a task are settled there, so of a
   frequent window every task sends on one row only.
5. Remove the covered bytes from each text.

A text that occurs twice as a whole is repeated throughout, and one copy stands for all.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm import word_hashes
from varejo.llm.common import by_bytes, stored, string_buffers
from varejo.llm.suffix_runs import front_coded, merged

LENGTH = 400
GRAM = 16
SLICE_BYTES = 1 << 20
RUN_SUFFIXES = 50_000
RANGE_SUFFIXES = 20_000
SPLITTERS_PER_RANGE = 8
SAMPLED_KEYS = 32
RUN_WINDOWS = 1 << 20
BATCH_ROWS = 1 << 16
#: Other numbers for the byte values, for a second hash that is independent of the first.
RENUMBERED = np.random.default_rng(1).permutation(256).astype(np.uint8)
INTS, BYTES = pa.list_(pa.int32()), pa.list_(pa.binary())


def anchors(raw: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first window, last window) of every stretch of windows with one anchor.

    ``raw`` holds texts one after another, ``bounds`` their limits. A window is anchored
    at the leftmost smallest gram hash among its first 3/4 of positions.
    """
    spread = length * 3 // 4
    n = len(raw) - length + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3
    sums, back = word_hashes.running_sums(raw), word_hashes.powers(len(raw))[1]
    grams = word_hashes.mixed((sums[GRAM:] - sums[:-GRAM]) * back[:len(raw) - GRAM + 1])
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= spread:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[spread - width:spread - width + n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    valid = np.zeros(n + 1, np.int64)  # windows that end in the text they begin in
    whole = np.diff(bounds) >= length
    np.add.at(valid, bounds[:-1][whole], 1)
    np.add.at(valid, np.minimum(bounds[1:][whole] - length + 1, n), -1)
    valid = np.cumsum(valid)[:-1] > 0
    change = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (valid[1:] != valid[:-1])))
    last = np.append(change[1:], n) - 1
    inside = valid[change]
    return anchor[change[inside]], change[inside], last[inside]


def anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """Every anchor with a hash of the bytes that all its windows share from it on:
    text_key, key, anchor, first, last, and for a sample of keys those bytes."""
    certain = length - length * 3 // 4 + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", SLICE_BYTES):
                raw, bounds = string_buffers(batch.column("text"))
                at, first, last = anchors(raw, bounds, length)
                text = np.searchsorted(bounds, at, side="right") - 1
                keys = word_hashes.run_hashes(word_hashes.running_sums(raw), at, at + certain)
                sample = [raw[a:a + certain].tobytes() if k % SAMPLED_KEYS == 0 else None
                          for a, k in zip(at.tolist(), keys.tolist(), strict=True)]
                begin = bounds[text]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(text)), pa.array(keys.view(np.int64)),
                     *(pa.array((x - begin).astype(np.int32)) for x in (at, first, last)), pa.array(sample, pa.binary())],
                    ["text_key", "key", "anchor", "first", "last", "sample"])

    return texts.select("text_key", "text").mapInArrow(
        find, "text_key binary, key long, anchor int, first int, last int, sample binary")


def suffix_runs(texts: DataFrame, splitters: list[bytes], length: int) -> DataFrame:
    """Sorted front-coded runs of the texts' kept anchors, cut at the splitters.

    An entry is the text from the anchor to the end of its last window, and ``before``
    the bytes from its first window to the anchor. Entries that are equal in both
    become one with several owners, so a passage with many copies is sent once a run.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries: list[tuple[bytes, bytes, bytes, int]] = []
        for whole in batches:
            for batch in by_bytes(whole, "text", SLICE_BYTES):
                for key, text, places in zip(*(batch.column(c).to_pylist() for c in ("text_key", "text", "places")),
                                             strict=True):
                    raw = text.encode()
                    entries += [(raw[p["anchor"]:p["last"] + length], raw[p["first"]:p["anchor"]], key, p["anchor"])
                                for p in places]
                if len(entries) >= RUN_SUFFIXES:
                    yield from cut(entries)
                    entries = []
        if entries:
            yield from cut(entries)

    def cut(entries: list[tuple[bytes, bytes, bytes, int]]) -> Iterator[pa.RecordBatch]:
        entries.sort()
        suffixes = [e[0] for e in entries]
        edges = [0, *(bisect_left(suffixes, splitter) for splitter in splitters), len(entries)]
        for k, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
            if start < end:
                part = entries[start:end]
                new = [True, *(x[:2] != y[:2] for x, y in zip(part, part[1:], strict=False))]
                distinct = [e for e, is_new in zip(part, new, strict=True) if is_new]
                shared, rests = front_coded([e[0] for e in distinct])
                owners = np.diff(np.append(np.flatnonzero(new), len(part)))
                yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(
                    (k, shared, rests, [e[1] for e in distinct], owners, [e[2] for e in part], [e[3] for e in part]),
                    (pa.int32(), INTS, BYTES, BYTES, INTS, BYTES, INTS), strict=True)],
                    ["range", "shared", "rests", "before", "owners", "text_keys", "anchors"])

    return texts.mapInArrow(sort, "range int, shared array<int>, rests array<binary>, before array<binary>, "
                                  "owners array<int>, text_keys array<binary>, anchors array<int>")


def repeated_windows(shared: np.ndarray, sizes: np.ndarray, before: list[bytes], owners: np.ndarray,
                     length: int) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in sorted order, how far before its anchor the nearest and the
    farthest repeated window of each begins; the nearest is -1 where none is repeated.

    A window that begins d bytes before its anchor is repeated when another suffix
    agrees on length - d bytes, which neighbours' shared lengths tell, and on the d
    bytes before it, whose hash grows with d.
    """
    reach = np.fromiter(map(len, before), np.int64, len(before))
    widest = int(reach.max(initial=0))
    back = np.zeros((len(before), widest + 1), np.uint8)
    for row, text in enumerate(before):
        back[row, 1:len(text) + 1] = np.frombuffer(text, np.uint8)[::-1]
    nearest, farthest = np.full(len(before), -1, np.int64), np.full(len(before), -1, np.int64)
    hashes = np.zeros(len(before), np.uint64)
    factors = word_hashes.powers(widest + 2)[0]
    for d in range(widest + 1):
        if d:
            hashes += (back[:, d].astype(np.uint64) + np.uint64(1)) * factors[d]
        valid = np.flatnonzero((length - sizes <= d) & (d <= reach))
        group = np.cumsum(shared < length - d).astype(np.uint64)
        marks = word_hashes.mixed(hashes[valid] + group[valid] * word_hashes.MIX)
        order = np.argsort(marks)
        same = marks[order[1:]] == marks[order[:-1]]
        again = owners[valid] > 1
        again[order[1:][same]] = True
        again[order[:-1][same]] = True
        found = valid[again]
        nearest[found[nearest[found] < 0]] = d
        farthest[found] = d
    return nearest, farthest


def merge_range(table: pa.Table, length: int) -> pa.Table:
    """The repeated stretches (text_key, begin, end) that one range's runs show."""
    rows = table.to_pylist()
    order = list(merged([iter(zip(row["shared"], row["rests"], strict=True)) for row in rows]))
    place = [0] * len(rows)
    before, owners, owned = [], [], []
    starts = [np.cumsum([0, *row["owners"]]) for row in rows]
    for run, _, _ in order:
        k = place[run]
        place[run] += 1
        before.append(rows[run]["before"][k])
        owners.append(rows[run]["owners"][k])
        owned.append((run, starts[run][k], starts[run][k + 1]))
    nearest, farthest = repeated_windows(
        np.array([shared for _, shared, _ in order]), np.array([len(s) for _, _, s in order]), before,
        np.array(owners), length)
    keys, begins, ends = [], [], []
    for k in np.flatnonzero(nearest >= 0):
        run, start, end = owned[k]
        keys += rows[run]["text_keys"][start:end]
        begins += [a - farthest[k] for a in rows[run]["anchors"][start:end]]
        ends += [a - nearest[k] + length for a in rows[run]["anchors"][start:end]]
    return pa.table([pa.array(keys, pa.binary()), pa.array(begins, pa.int32()), pa.array(ends, pa.int32())],
                    ["text_key", "begin", "end"])


def split_anchors(found: DataFrame, most: int) -> tuple[DataFrame, list[int]]:
    """The rows of anchors whose key is seen 2 to ``most`` times, and the keys seen more
    often. Of these there are at most len(found) / most."""
    counts = stored(found.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchor-counts")
    common = counts.where(F.col("n") > most).select("key")
    keys = [row.key for row in common.collect()]
    if keys:  # a common key's rows would all meet in one task of the join
        found = found.join(F.broadcast(common), "key", "left_anti")
    return found.join(counts.where(F.col("n") <= most).select("key"), "key"), keys


def settled(run: list[tuple]) -> Iterator[pa.RecordBatch]:
    """What one run of windows says: the stretches that repeat inside it, with no mark; each
    such window once, without an owner; and all other windows with their owners."""
    marks, checks, begins, sizes, anchor = (np.concatenate([part[k] for part in run]) for k in range(5))
    owners = pa.concat_arrays([part[5] for part in run])
    order = np.argsort(marks)
    same = (marks[order[1:]] == marks[order[:-1]]) & (checks[order[1:]] == checks[order[:-1]])
    again = np.zeros(len(marks), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    starts = np.cumsum(sizes) - sizes
    # All windows of an anchor overlap, so the outermost repeated ones span the others.
    low = np.minimum.reduceat(np.where(again, begins, np.iinfo(np.int64).max), starts)
    high = np.maximum.reduceat(np.where(again, begins, -1), starts)
    inside, alone = np.flatnonzero(high >= 0), np.flatnonzero(~again)
    sent = order[np.append(True, ~same)]
    sent = sent[again[sent]]
    entry = np.repeat(np.arange(len(sizes)), sizes)[alone]
    for rows in (
        (owners.take(pa.array(inside)), anchor[inside], low[inside], high[inside], None, None, 0),
        (None, None, None, None, marks[sent], checks[sent], 2),
        (owners.take(pa.array(entry)), anchor[entry], begins[alone], begins[alone], marks[alone], checks[alone], 1),
    ):
        n = len(rows[4] if rows[4] is not None else rows[0])
        kinds = (pa.binary(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
        columns = [pa.nulls(n, kind) if x is None else x if isinstance(x, pa.Array) else pa.array(x.astype(kind.to_pandas_dtype()))
                   for x, kind in zip(rows, kinds, strict=False)]
        batch = pa.RecordBatch.from_arrays([*columns, pa.array(np.full(n, rows[6], np.int32))],
                                           ["text_key", "anchor", "low", "high", "mark", "check", "times"])
        for start in range(0, n, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def common_stretches(texts: DataFrame, keys: list[int], length: int) -> DataFrame:
    """The repeated stretches (text_key, begin, end) around the anchors with these keys."""
    certain = length - length * 3 // 4 + 1
    wanted = np.sort(np.array(keys, np.int64))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, size = [], 0
        for whole in batches:
            for batch in by_bytes(whole, "text", SLICE_BYTES):
                raw, bounds = string_buffers(batch.column("text"))
                places = anchors(raw, bounds, length)
                sums = word_hashes.running_sums(raw)
                found = word_hashes.run_hashes(sums, places[0], places[0] + certain).view(np.int64)
                is_common = wanted[np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)] == found
                at, first, last = (x[is_common] for x in places)
                if not len(at):
                    continue
                sizes = last - first + 1
                begins = np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)
                text = np.searchsorted(bounds, at, side="right") - 1
                marks, checks = (word_hashes.run_hashes(x, begins, begins + length).view(np.int64)
                                 for x in (sums, word_hashes.running_sums(RENUMBERED[raw])))
                run.append((marks, checks, begins - np.repeat(bounds[text], sizes), sizes, at - bounds[text],
                            batch.column("text_key").take(pa.array(text))))
                size += len(begins)
                if size >= RUN_WINDOWS:
                    yield from settled(run)
                    run, size = [], 0
        if run:
            yield from settled(run)

    windows = stored(texts.select("text_key", "text").mapInArrow(
        find, "text_key binary, anchor int, low int, high int, mark long, check long, times int"), "common-windows")
    owner = F.when(F.col("text_key").isNotNull(), F.struct("text_key", "anchor", "low", "high"))
    met = (windows.where("mark is not null").groupBy("mark", "check")
           .agg(F.sum("times").alias("n"), F.collect_list(owner).alias("owners")).where("n > 1")
           .select(F.explode("owners").alias("owner")).select("owner.*"))
    return (windows.where("mark is null").select("text_key", "anchor", "low", "high").unionByName(met)
            .groupBy("text_key", "anchor").agg(F.min("low").alias("begin"), (F.max("high") + length).alias("end"))
            .select("text_key", "begin", "end"))


def choose_splitters(kept: DataFrame, suffixes: int) -> list[bytes]:
    """Limits of ranges with about ``RANGE_SUFFIXES`` suffixes, from a bounded sample."""
    ranges = max(1, suffixes // RANGE_SUFFIXES)
    sample = sorted(row[0] for row in kept.where("sample is not null").select("sample", "key").distinct()
                    .orderBy(F.xxhash64("key")).limit(ranges * SPLITTERS_PER_RANGE).select("sample").collect())
    return sorted({bytes(sample[len(sample) * k // ranges]) for k in range(1, ranges)}) if sample else []


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text",
                             with_text: bool = False, most: int = RANGE_SUFFIXES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept_sha256 of every
    row, and with ``with_text`` also kept, the remaining bytes.

    Texts are compared as UTF-8; matches never cross documents and are judged on the
    texts as they came. A null text is empty. Repeated rows are copies of each other.
    Anchors seen more than ``most`` times are compared window by window, with equal results.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.unhex(F.md5(text)).alias("text_key"))
    long = F.octet_length("text") >= length
    copies = stored(rows.where(long).groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
                    "text-copies")
    found = stored(anchor_rows(rows.where(long), length), "anchors")
    kept, common = split_anchors(found, most)
    kept = stored(kept, "repeated-anchors")
    places = stored(kept.groupBy("text_key").agg(F.collect_set(F.struct("anchor", "first", "last")).alias("places"))
                    .join(copies, "text_key"), "places")
    suffixes = places.agg(F.sum(F.size("places"))).first()[0] or 0
    splitters = choose_splitters(kept, suffixes)
    chosen = rows.where(long).join(places, "text_key").where(F.col("doc_id").eqNullSafe(F.col("first_id")))
    stretches = (suffix_runs(chosen.select("text_key", "text", "places"), splitters, length).groupBy("range")
                 .applyInArrow(lambda table: merge_range(table, length), "text_key binary, begin int, end int"))
    if common:
        stretches = stretches.unionByName(common_stretches(rows.where(long), common, length))
    spans = stretches.groupBy("text_key").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    removals = stored(copies.join(spans, "text_key", "left").where("copies > 1 or spans is not null")
                      .select("text_key", "copies", "spans"), "removals")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", SLICE_BYTES):
                out = [cleaned(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("text", "copies", "spans")), strict=True)]
                n_bytes, n_removed, n_spans, remains = zip(*out, strict=True) if out else ((),) * 4
                digests = [hashlib.sha256(x).hexdigest() for x in remains]
                columns = [batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()),
                           pa.array(n_spans, pa.int64()), pa.array(digests, pa.string())]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(remains, pa.binary())] if with_text else columns, names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else [])]
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return (rows.join(removals, "text_key", "left").select("doc_id", "text", "copies", "spans")
            .mapInArrow(remove, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                                + (", kept binary" if with_text else "")))


def cleaned(text: str, copies: int | None, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """The text's size, its removed bytes and runs, and what remains."""
    raw = text.encode()
    if copies is None:
        return len(raw), 0, 0, raw
    if copies > 1:
        return len(raw), len(raw), 1, b""
    kept, at, runs = [], 0, 0
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        if begin > at or not runs:
            kept.append(raw[at:begin])
            runs += 1
        at = max(at, end)
    kept.append(raw[at:])
    remains = b"".join(kept)
    return len(raw), len(raw) - len(remains), runs, remains
