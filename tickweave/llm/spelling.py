"""Groups the spelling variants of a corpus' words under their most frequent form."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil
from operator import ne

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.batches import map_texts
from tickweave.llm.saved import saved

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS, LEAST_USES = 5, 3
# Letters fall into groups by their code points. A word's key packs its count of each group,
# the first one highest; larger counts are packed as MOST.
GROUPS, BITS = 12, 5
MOST = (1 << BITS) - 1
# Words in one part of the trie, which one task searches.
PART_WORDS = 20_000


def count_words(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts.

    Words are whole runs of letters, with only A-Z in lower case.
    """
    # Shorter runs never match, as the expression takes every run from its first letter on.
    run = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def work(ids: list, texts: list[str]) -> dict:
        counts: Counter = Counter()
        for text in texts:
            counts.update(run.findall(text.encode().lower().decode()))
        return {"word": list(counts), "n": list(counts.values())}

    return (map_texts(documents, work, "word string, n long", id_column, text_column)
            .groupBy("word").agg(F.sum("n").alias("n")))


def group_counts(words: list[str]) -> np.ndarray:
    """A row for each word with its number of letters from every group."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
    owner = np.repeat(np.arange(len(words)), [len(word) for word in words])
    return np.bincount(owner * GROUPS + letters % GROUPS,
                       minlength=len(words) * GROUPS).reshape(-1, GROUPS)


def packed(counts: np.ndarray) -> np.ndarray:
    """Counts as whole numbers that sort like the rows themselves."""
    return np.minimum(counts, MOST) @ (1 << BITS * np.arange(GROUPS - 1, -1, -1))


def keys_in_reach(counts: np.ndarray) -> np.ndarray:
    """Keys of the words that one edit may lead to, a row for each word.

    An edit adds a letter to one group, takes one from another, or both. Of two words that
    are near each other, only the one that sorts first looks for the other, so the first
    group that differs always gains.
    """
    shifts = BITS * np.arange(GROUPS - 1, -1, -1)
    own, kept = packed(counts), np.minimum(counts, MOST)
    gain = (np.minimum(counts + 1, MOST) - kept) << shifts
    loss = (np.minimum(np.maximum(counts - 1, 0), MOST) - kept) << shifts
    first, second = np.triu_indices(GROUPS, 1)
    return np.concatenate([own[:, None], own[:, None] + gain,
                           own[:, None] + gain[:, first] + loss[:, second]], axis=1)


def reachable_leaves(trie: np.ndarray, wanted: np.ndarray
                     ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Leaves that wanted counts reach with one surplus and one deficit letter.

    The sorted rows of ``trie`` are its leaves, and rows that begin alike share a path. The
    search goes down once for all wanted rows together and drops each where its budget is
    spent. It yields a leaf's first and last row, the wanted rows that reach it, and the
    surplus less the deficit of each.
    """
    none = np.zeros(len(wanted), np.int8)
    stack = [(0, len(trie), 0, np.arange(len(wanted)), none, none)]
    while stack:
        start, end, level, alive, surplus, deficit = stack.pop()
        if level == trie.shape[1]:
            yield start, end, alive, surplus - deficit
            continue
        column, needed = trie[start:end, level], wanted[alive, level]
        edges = [0, *(np.flatnonzero(column[1:] != column[:-1]) + 1).tolist(), end - start]
        for a, b in zip(edges, edges[1:]):
            apart = column[a] - needed
            more, less = surplus + (apart > 0), deficit + (apart < 0)
            kept = np.flatnonzero((np.abs(apart) <= 1) & (more <= 1) & (less <= more))
            if len(kept):
                stack.append((start + a, start + b, level + 1, alive[kept], more[kept],
                              less[kept]))


def one_edit_apart(short: str, long: str) -> bool:
    """Whether one replaced or inserted code point turns the first word into the second."""
    if len(short) == len(long):
        return sum(map(ne, short, long)) == 1
    place = next((k for k, pair in enumerate(zip(short, long)) if pair[0] != pair[1]), len(short))
    return len(long) == len(short) + 1 and short[place:] == long[place + 1:]


def half_marks(words: list[str], spare: int) -> np.ndarray:
    """Hashes of both halves of each word, ``spare`` letters in the middle left out.

    An edit leaves one half whole: words one edit apart agree in the first or second mark.
    """
    middle = [(len(word) - spare) // 2 for word in words]
    return np.array([[hash(word[:half]) for word, half in zip(words, middle)],
                     [hash(word[half + spare:]) for word, half in zip(words, middle)]],
                    dtype=np.int64).view(np.uint64)


def near_pairs(members: list[str], seekers: list[str]) -> list[tuple[int, int]]:
    """Places ``(seeker, member)`` of words one edit apart, each two words once.

    A leaf's words are compared with the seekers that reach it: those that share a half are
    verified letter by letter.
    """
    counts, wanted = group_counts(members), group_counts(seekers)
    order = np.lexsort(counts.T[::-1])
    trie = counts[order]
    leaf = np.zeros(len(members), dtype=np.uint64)
    seeker, reached, longer = [], [], []
    for start, end, alive, gained in reachable_leaves(trie, wanted):
        leaf[order[start:end]] = start
        seeker.append(alive)
        reached.append(np.full(len(alive), start, np.uint64))
        longer.append(gained)
    if not seeker:
        return []
    seeker, reached, longer = map(np.concatenate, (seeker, reached, longer))
    mixer, own = np.uint64(0x9E3779B97F4A7C15), half_marks(seekers, 0)
    found = [np.zeros(0, np.int64)]
    for spare in (0, 1):
        looking = np.flatnonzero(longer == spare)
        for theirs, mine in zip(half_marks(members, spare), own):
            marks = theirs ^ leaf * mixer
            by_mark = np.argsort(marks)
            marks, sought = marks[by_mark], mine[seeker[looking]] ^ reached[looking] * mixer
            first = np.searchsorted(marks, sought)
            many = np.searchsorted(marks, sought, side="right") - first
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            found.append(np.repeat(seeker[looking], many) * len(members)
                         + by_mark[np.repeat(first, many) + place])
    a, b = np.divmod(np.unique(np.concatenate(found)), len(members))
    tied = (wanted[a] == counts[b]).all(axis=1)  # either word may look for the other
    return [(x, y) for x, y, both in zip(a.tolist(), b.tolist(), tied.tolist())
            if one_edit_apart(seekers[x], members[y]) and not (both and seekers[x] > members[y])]


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every word and each word one edit away.

    The trie is cut into parts by a range partitioning of the sorted keys. Words travel only
    to the parts that their reach touches, so no task holds more than one part and its seekers.
    """
    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = packed(group_counts(batch.column("word").to_pylist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], ["word", "n", "key"])

    parts = max(1, ceil(words.count() / part_words))
    members = saved(words.select("word", "n").mapInArrow(add_keys, "word string, n long, key long")
                    .repartitionByRange(parts, "key", "word")
                    .withColumn("part", F.spark_partition_id()), "trie-parts")
    # One row for each part, sorted like the keys.
    ranges = np.array(members.groupBy("part").agg(F.min("key"), F.max("key")).orderBy("part")
                      .collect(), dtype=np.int64).reshape(-1, 3)

    def seek(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = keys_in_reach(group_counts(batch.column("word").to_pylist()))
            first = np.searchsorted(ranges[:, 2], reach.ravel())
            many = np.searchsorted(ranges[:, 1], reach.ravel(), side="right") - first
            place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            owner = np.repeat(np.arange(reach.size) // reach.shape[1], many)
            visits = np.unique(owner * len(ranges) + np.repeat(first, many) + place)
            row, part = np.divmod(visits, max(len(ranges), 1))
            row = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(row), batch.column("n").take(row),
                 pa.array(ranges[part, 0], pa.int32())], ["word", "n", "part"])

    def search(members: pa.Table, seekers: pa.Table) -> pa.Table:
        pairs = near_pairs(members.column("word").to_pylist(), seekers.column("word").to_pylist())
        seeker, member = (pa.array(side, pa.int64()) for side in (zip(*pairs) if pairs else ((), ())))
        one, other = seekers.take(seeker), members.take(member)
        return pa.concat_tables(
            pa.table([a.column("word"), b.column("word"), b.column("n")], ["word", "near", "near_n"])
            for a, b in ((one, other), (other, one)))

    seekers = members.select("word", "n").mapInArrow(seek, "word string, n long, part int")
    return (members.groupBy("part").cogroup(seekers.groupBy("part"))
            .applyInArrow(search, "word string, near string, near_n long"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for links ``word``, ``form`` that never lead back.

    Every round doubles the number of links that a root is ahead of its word.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = saved(roots.join(ahead, "root", "left")
                      .select("word", F.coalesce("further", "root").alias("root")), "roots")


def group_variants(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   least_letters: int = LEAST_LETTERS, least_uses: int = LEAST_USES) -> DataFrame:
    """The words of all texts, each with the more frequent word that it is a variant of.

    ``form`` is the most frequent of the words one edit away (the first in code-point order
    among equals) if it occurs at least twice as often as the word; else NULL. ``root`` follows
    the forms to the last. ``n`` counts the word, ``n_near`` the words one edit away and
    ``form_n`` the form. NULL and empty texts have no words; repeated rows count again.
    """
    words = saved(count_words(documents, id_column, text_column, least_letters)
                  .filter(F.col("n") >= least_uses), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = (near_words(words).groupBy("word")
            .agg(F.count("*").alias("n_near"), best.alias("best")))
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    told = saved(words.join(near, "word", "left")
                 .select("word", F.when(is_form, F.col("best.near")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                         F.when(is_form, -F.col("best.rank")).alias("form_n")), "variants")
    roots = last_forms(told.filter(F.col("form").isNotNull()))
    return told.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
