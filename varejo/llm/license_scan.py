"""License notices in texts: exact phrases, and passages that hold most of a notice.

Finding passages is a join of sets: a passage matches when it holds at least
``min_percent`` of the different words of a notice and is little longer than it. The
words of the notices are first counted over all texts. A passage that matches must hold
one of a notice's rarest words (any passage without them lacks too many), so only the
surroundings of these are looked at. They are left out again where the text is too short
or where too few of the notice's remaining words are near. What is left is counted
exactly, for every place at which a passage can start.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varejo.llm import word_hashes
from varejo.llm.common import by_bytes, string_buffers

#: Words that name a license when they stand side by side.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: The openings of well-known license notices.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the Software), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
                 "compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike"),
)
MIN_PERCENT = 90
BATCH_BYTES = 1 << 20
#: Every task holds the notices, so their size is checked first.
MAX_NOTICE_BYTES = 16 << 20
#: Words are digits, letters and everything outside ASCII.
IS_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

FOUND = "array<struct<label:string,first_word:bigint,n_words:bigint,share:double>>"
FOUND_ARROW = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()),
                                  ("share", pa.float64())]))


@dataclass
class Notice:
    """A notice's different words, rarest first, as numbers into the vocabulary."""

    label: str
    words: np.ndarray
    needed: int
    longest: int

    def passages(self, word: np.ndarray, at: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text, first place, end, different words held) of the longest stretches in which
        every passage matches.

        ``word`` are numbers of vocabulary words, ``at`` their places and ``text`` the
        texts that hold them. Places of different texts lie further apart than a passage.
        """
        rank = np.full(max(int(word.max(initial=0)), int(self.words.max())) + 1, -1)
        rank[self.words] = np.arange(len(self.words))
        rank = rank[word]
        mine = np.flatnonzero(rank >= 0)
        # A text with fewer of the words than needed holds no match.
        mine = mine[np.bincount(text[mine], minlength=1)[text[mine]] >= self.needed]
        rank, at, text = rank[mine], at[mine], text[mine]
        near = np.zeros(len(at) + 1, np.int64)
        for rarest in range(len(self.words) - self.needed + 1):
            # In a passage whose rarest word this is, all others come later in the order.
            later = at[rank >= rarest]
            here = at[rank == rarest]
            enough = (np.searchsorted(later, here + self.longest) - np.searchsorted(later, here - self.longest, "right")
                      >= self.needed)
            np.add.at(near, np.searchsorted(at, here[enough] - self.longest, "right"), 1)
            np.add.at(near, np.searchsorted(at, here[enough] + self.longest), -1)
        left = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        rank, at, text = rank[left], at[left], text[left]
        if not len(at):
            return
        # A word counts in every passage that starts after its previous occurrence.
        order = np.lexsort((at, rank))
        before = np.full(len(at), -1)
        again = rank[order][1:] == rank[order][:-1]
        before[order[1:][again]] = at[order[:-1][again]]
        held = np.zeros(len(at) + 1, np.int64)
        np.add.at(held, np.searchsorted(at, np.maximum(before, at - self.longest), "right"), 1)
        held[1:] -= 1
        held = np.cumsum(held[:-1])
        starts = np.flatnonzero(held >= self.needed)
        if not len(starts):
            return
        ends = at[np.searchsorted(at, at[starts] + self.longest) - 1] + 1
        cuts = np.flatnonzero(np.append(True, at[starts][1:] >= ends[:-1]))
        for one, end in zip(cuts, np.append(cuts[1:], len(starts)), strict=True):
            yield int(text[starts[one]]), int(at[starts[one]]), int(ends[end - 1]), int(held[starts[one:end]].max())


def numbered(texts: Sequence[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """The sorted hashes of all words, and each text's words as numbers into them."""
    hashes, bounds = word_hashes.words(*string_buffers(pa.array(texts, pa.string())), IS_WORD)
    vocabulary, numbers = np.unique(hashes, return_inverse=True)
    return vocabulary, [numbers[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def known_words(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of every word (-1 for words that no notice has), and the texts' bounds."""
    hashes, bounds = word_hashes.words(*string_buffers(texts), IS_WORD)
    number = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    return np.where(vocabulary[number] == hashes, number, -1), bounds


def word_counts(texts: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often every word of the vocabulary stands in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                number = known_words(batch.column("text"), vocabulary)[0]
                total += np.bincount(number[number >= 0], minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["word", "n"])

    found = np.zeros(len(vocabulary), np.int64)
    for word, n in texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect():
        found[word] = n
    return found


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = NOTICES,
                  min_percent: int = MIN_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's license phrases and notices: doc_id, n_words, phrases and notices.

    Both lists hold label, first_word (from 0), n_words and share, in the order of the
    text. ``phrases`` (label to words) are found wherever their words stand side by side,
    with a share of 1. ``notices`` (label, text) are found as passages of at most five
    quarters of the notice's length that hold ``min_percent`` of its different words, in
    any order; overlapping ones are one stretch with the highest share.

    Case counts only outside A-Z. Null and empty texts have no words. Repeated rows each
    get their result. Notices without words are never found.
    """
    size = sum(len(text.encode()) for _, text in notices) + sum(len(text.encode()) for text in phrases.values())
    if size > MAX_NOTICE_BYTES:
        raise ValueError(f"{size} bytes of notices don't fit every task; scan for them in parts")
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    vocabulary, numbers = numbered([*phrases.values(), *(text for _, text in notices)])
    exact = [(label, words) for label, words in zip(phrases, numbers, strict=False) if len(words)]
    counts = word_counts(texts, vocabulary) if len(vocabulary) else None
    sought = []
    for (label, _), words in zip(notices, numbers[len(phrases):], strict=True):
        if len(words):
            different = np.unique(words)
            different = different[np.argsort(counts[different], kind="stable")]
            sought.append(Notice(label, different, -(-min_percent * len(different) // 100), len(words) + len(words) // 4))
    gap = max((notice.longest for notice in sought), default=0)

    def find(texts: pa.Array) -> tuple[np.ndarray, list[list[dict]], list[list[dict]]]:
        if not len(vocabulary):
            raise ValueError("no phrase or notice has words")
        number, bounds = known_words(texts, vocabulary)
        near: list[list[dict]] = [[] for _ in range(len(texts))]
        same: list[list[dict]] = [[] for _ in range(len(texts))]
        place = np.flatnonzero(number >= 0)
        text = np.searchsorted(bounds, place, "right") - 1
        for label, words in exact:
            at = place[(number[place] == words[0]) & (place + len(words) <= bounds[text + 1])]
            for k in range(1, len(words)):
                at = at[number[at + k] == words[k]]
            for start, of in zip(at.tolist(), (np.searchsorted(bounds, at, "right") - 1).tolist(), strict=True):
                same[of].append({"label": label, "first_word": start - int(bounds[of]), "n_words": len(words), "share": 1.0})
        for notice in sought:
            for of, start, end, held in notice.passages(number[place], place + text * gap, text):
                near[of].append({"label": notice.label, "first_word": start - of * gap - int(bounds[of]),
                                 "n_words": end - start, "share": held / len(notice.words)})
        for found in (*same, *near):
            found.sort(key=lambda x: (x["first_word"], x["label"]))
        return np.diff(bounds), same, near

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in by_bytes(whole, "text", BATCH_BYTES):
                n_words, same, near = find(batch.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(same, FOUND_ARROW), pa.array(near, FOUND_ARROW)],
                    ["doc_id", "n_words", "phrases", "notices"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {id_type}, n_words long, phrases {FOUND}, notices {FOUND}")
