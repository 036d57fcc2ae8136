"""Finds licence notices in texts through MinHash bands over overlapping windows."""

from __future__ import annotations

import bisect
import functools
import re
import string
import zlib
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tickweave.llm.batches import map_texts

SHINGLE_WORDS = 5
LEAST_CONTAINMENT = 0.8
# One hash per band. A window at most twice as long as a notice that it holds to 80 % shares
# over a third of all shingles with it, so all bands miss with a chance below 0.64 ** 24,
# which is one in 45,000.
BANDS = 24
EDGES = string.punctuation + "“”„«»…–—©"

# Notices that licences ask for, as their publishers word them.
NOTICES = {
    "MIT": ("Released under the MIT License.",
            "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files (the \"Software\"), to deal in "
            "the Software without restriction, including without limitation the rights to use, "
            "copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License. You may "
                   "obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "AGPL-3.0": ("This work is licensed under the GNU Affero General Public License, version 3.",
                 "under the terms of the GNU Affero General Public License as published by the "
                 "Free Software Foundation, either version 3 of the License, or (at your option) "
                 "any later version"),
    "LGPL-3.0": ("This work is licensed under the GNU Lesser General Public License, version 3.",
                 "under the terms of the GNU Lesser General Public License as published by the "
                 "Free Software Foundation, either version 3 of the License, or (at your option) "
                 "any later version"),
    "LGPL-2.1": ("This work is licensed under the GNU Lesser General Public License, version 2.1.",
                 "under the terms of the GNU Lesser General Public License as published by the "
                 "Free Software Foundation; either version 2.1 of the License, or (at your "
                 "option) any later version"),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "either version 3 of the License, or (at your option) any later version"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",
                "either version 2 of the License, or (at your option) any later version"),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                     "International License"),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License"),
    "CC0-1.0": ("Licensed under CC0 1.0.", "CC0 1.0 Universal",
                "To the extent possible under law, the author has waived all copyright and "
                "related or neighboring rights to this work"),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "licensed under a Creative Commons Attribution 4.0 International License"),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met",),
    "ISC": ("Permission to use, copy, modify, and/or distribute this software for any purpose "
            "with or without fee is hereby granted",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0.",),
    "All-rights-reserved": ("All rights reserved.",),
}


def word_hash(word: str) -> int:
    return zlib.crc32((word.lower().strip(EDGES) or word).encode())


class WordHashes(dict):
    """Hash of every word met, without regard to case and outer punctuation."""

    KEPT_WORDS = 500_000

    def __missing__(self, word: str) -> int:
        self[word] = value = word_hash(word)
        return value

    def of(self, text: str) -> np.ndarray:
        words = text.split()
        if len(self) > self.KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def shingles_of(words: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words, given the hash of every word."""
    total = np.zeros(max(len(words) - size + 1, 0), dtype=np.uint64)
    for place in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[place:place + len(total)]
    return (total ^ total >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)


@dataclass(frozen=True)
class NoticeIndex:
    """Shingles of all notices, and for each window length the band values to look for.

    Notices under five words are in ``short`` instead: their name and the hashes of their words.
    """

    names: tuple[str, ...]
    shingles: tuple[np.ndarray, ...]
    bands: dict[int, list[tuple[np.ndarray, np.ndarray]]]
    short: tuple[tuple[str, np.ndarray], ...]


@functools.cache
def band_hashes() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(5)
    return (random.integers(0, 1 << 32, BANDS, dtype=np.uint64) | np.uint64(1),
            random.integers(0, 1 << 32, BANDS, dtype=np.uint64))


def mixed(shingles: np.ndarray, band: int) -> np.ndarray:
    """The shingles' order in one band: a permutation of 32-bit numbers."""
    factors, shifts = band_hashes()
    low = np.uint64(0xFFFFFFFF)
    value = (shingles * factors[band] + shifts[band]) & low
    return ((value ^ value >> np.uint64(15)) * np.uint64(0x2C1B3C6D) & low).astype(np.uint32)


@functools.cache
def notice_index() -> NoticeIndex:
    hashes, names, shingles, short = WordHashes(), [], [], []
    for name, notices in NOTICES.items():
        for words in map(hashes.of, notices):
            if len(words) < SHINGLE_WORDS:
                short.append((name, words))
                continue
            names.append(name)
            shingles.append(np.unique(shingles_of(words)))
    bands: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
    lengths = np.array([1 << (len(part) - 1).bit_length() for part in shingles])
    for length in np.unique(lengths).tolist():
        members = np.flatnonzero(lengths == length)
        rows = []
        for band in range(BANDS):
            lowest = np.array([mixed(shingles[k], band).min() for k in members])
            order = np.argsort(lowest)
            rows.append((lowest[order], members[order]))
        bands[length] = rows
    return NoticeIndex(tuple(names), tuple(shingles), bands, tuple(short))


def short_notices(texts: list[np.ndarray], index: NoticeIndex
                  ) -> dict[int, list[tuple[str, int, int, float]]]:
    """By text: ``(licence, first word, end, 1.0)`` of every notice under five words.

    ``texts`` has the hashes of all words. Such a notice is one shingle of its own length.
    """
    ends = np.cumsum([len(words) for words in texts])
    joined = np.concatenate(texts)
    found: dict[int, list[tuple[str, int, int, float]]] = {}
    for name, notice in index.short:
        starts = np.flatnonzero(joined[:max(len(joined) - len(notice) + 1, 0)] == notice[0])
        for place, word in enumerate(notice[1:], start=1):
            starts = starts[joined[starts + place] == word]
        for start in starts.tolist():
            text = int(np.searchsorted(ends, start, side="right"))
            if start + len(notice) <= ends[text]:
                first = start - int(ends[text]) + len(texts[text])
                found.setdefault(text, []).append((name, first, first + len(notice), 1.0))
    return found


def candidate_places(texts: list[np.ndarray], index: NoticeIndex
                     ) -> dict[int, set[tuple[int, int]]]:
    """By text: ``(notice, first shingle)`` of the windows that share a band with a notice.

    The texts lie behind each other, with room for the longest window after each of them.
    """
    lengths = np.array([len(shingles) for shingles in texts])
    gap = np.zeros(max(index.bands), np.uint64)
    joined = np.concatenate([part for shingles in texts for part in (shingles, gap)])
    firsts = np.cumsum(lengths + len(gap)) - lengths - len(gap)
    free = np.arange(len(joined)) >= np.repeat(firsts + lengths, lengths + len(gap))
    places: dict[int, set[tuple[int, int]]] = {}
    for band in range(BANDS):
        lowest, length = mixed(joined, band), 1
        lowest[free] = 0xFFFFFFFF
        for wanted in sorted(index.bands):
            while length < wanted:  # the minimum over twice as many shingles
                lowest[:-length] = np.minimum(lowest[:-length], lowest[length:])
                length *= 2
            values, members = index.bands[wanted][band]
            near = np.minimum(np.searchsorted(values, lowest), len(values) - 1)
            for start in np.flatnonzero((values[near] == lowest) & ~free).tolist():
                text = int(np.searchsorted(firsts, start, side="right")) - 1
                for k in range(int(near[start]), len(values)):
                    if values[k] != lowest[start]:
                        break
                    places.setdefault(text, set()).add((int(members[k]),
                                                        start - int(firsts[text])))
    return places


def find_notices(shingles: np.ndarray, places: set[tuple[int, int]], index: NoticeIndex
                 ) -> list[tuple[int, int, int, float]]:
    """``(notice, first shingle, end, containment)`` of every verified place in a text."""
    found: dict[tuple[int, int], tuple[int, int, int, float]] = {}
    for notice, start in sorted(places):
        own = index.shingles[notice]
        window = shingles[start:start + (1 << (len(own) - 1).bit_length())]
        inside = np.flatnonzero(np.isin(window, own))
        share = len(np.unique(window[inside])) / len(own)
        if share >= LEAST_CONTAINMENT:
            first = start + int(inside[0])
            if (notice, first) not in found or found[notice, first][3] < share:
                found[notice, first] = notice, first, start + int(inside[-1]) + 1, share
    taken: list[tuple[int, int]] = []
    best = [place for place in sorted(found.values(), key=lambda p: (-p[3], p[1], p[0]))
            if take_free(taken, place[1], place[2])]
    return sorted(best, key=lambda p: (p[1], p[0]))


def take_free(taken: list[tuple[int, int]], first: int, end: int) -> bool:
    """Add a span to sorted ones unless it overlaps a neighbour; tells whether it was added."""
    at = bisect.bisect(taken, (first, end))
    if (at and taken[at - 1][1] > first) or (at < len(taken) and taken[at][0] < end):
        return False
    taken.insert(at, (first, end))
    return True


def scan_licences(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
                  ) -> DataFrame:
    """``doc_id``, ``licence``, ``start``, ``end`` and ``containment`` of every notice found.

    Positions are code points, ends exclusive. A notice counts from 80 % of its shingles of
    five words on, one under five words as a whole; of notices that overlap, the most complete
    one counts, and the longer one before one under five words. NULL, empty and unlicensed
    texts have no row.
    """

    def work(ids: list, texts: list[str]) -> dict:
        index, hashes, rows = notice_index(), WordHashes(), []
        hashed = [hashes.of(text) for text in texts]
        shingles = [shingles_of(words) for words in hashed]
        near, short = candidate_places(shingles, index), short_notices(hashed, index)
        for number in sorted(near.keys() | short.keys()):
            places = [(index.names[notice], first, end + SHINGLE_WORDS - 1, share)
                      for notice, first, end, share in
                      find_notices(shingles[number], near.get(number, set()), index)]
            taken = [place[1:3] for place in places]
            places += [place for place in short.get(number, [])
                       if take_free(taken, place[1], place[2])]
            if places:
                words = [match.span() for match in re.finditer(r"\S+", texts[number])]
                rows += [(ids[number], name, words[first][0], words[end - 1][1], share)
                         for name, first, end, share in sorted(places, key=lambda p: p[1])]
        names = ("doc_id", "licence", "start", "end", "containment")
        return {name: [row[k] for row in rows] for k, name in enumerate(names)}

    return map_texts(documents, work, "doc_id long, licence string, start long, end long, "
                                      "containment double", id_column, text_column)
