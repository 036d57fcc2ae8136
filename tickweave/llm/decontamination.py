"""Finds documents that hold benchmark items, word for word or paraphrased."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.batches import in_blocks, map_texts
from tickweave.llm.saved import saved

# Passages are windows of twice this many words, one from each multiple of it on.
STRIDE = 16
# Items that share one decomposition; a larger benchmark is searched in several groups.
GROUP_ITEMS = 256
EXTRA_DIMENSIONS = 64
ITEM_WEIGHT = 1_000.0
LEAST_COSINE = 0.3
# Shares of an item's words, in order, and of its rarest terms that a document must hold.
LEAST_SEQUENCE, LEAST_ANSWER = 0.7, 0.6
ANSWER_TERMS = 5
EDGES = string.punctuation + "“”„«»…–—"
OTHER = -1
RESULT = "doc_id long, item_id long, cosine double, sequence_share double"


def words_of(text: str) -> list[str]:
    """Lower-case words without punctuation at their edges."""
    return [word.strip(EDGES) or word for word in text.lower().split()]


class TermCodes(dict):
    """Code of every raw word: its term in the benchmark, or ``OTHER``."""

    KEPT_WORDS = 100_000

    def __init__(self, terms: dict[str, int]):
        super().__init__()
        self.terms = terms

    def __missing__(self, word: str) -> int:
        code = self.terms.get(word.strip(EDGES) or word, OTHER)
        self[word] = code
        return code

    def of(self, text: str) -> np.ndarray:
        words = text.lower().split()
        if len(self) > self.KEPT_WORDS:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def longest_common_subsequence(item: list, region: list) -> int:
    """Number of words that both sequences share in the same order (bit-parallel)."""
    places: dict = {}
    for place, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << place
    whole = (1 << len(item)) - 1
    open_places = whole
    for word in region:
        match = open_places & places.get(word, 0)
        open_places = ((open_places + match) | (open_places - match)) & whole
    return len(item) - open_places.bit_count()


@dataclass(frozen=True)
class LatentIndex:
    """Benchmark items in the latent space, and what it takes to compare passages with them.

    ``codes`` has the row of every benchmark term; words outside the benchmark have the last
    row. ``nearness`` is what a term adds to a passage's product with each item, and
    ``squares`` what it adds to the passage's squared length. The items that have a term among
    their rarest are ``holders[first[row]:first[row + 1]]``.
    """

    items: list[tuple[int, list[int], frozenset[int]]]
    codes: np.ndarray
    nearness: np.ndarray
    squares: np.ndarray
    own_terms: list[np.ndarray]
    first: np.ndarray
    holders: np.ndarray


def laid_out(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of many texts behind each other, and the block of every word.

    A passage is a block of ``STRIDE`` words and the next one. A block is left free behind
    each text, so that no passage reaches into another text.
    """
    lengths = np.array([len(codes) for codes in texts])
    first = np.concatenate([[0], np.cumsum(lengths // STRIDE + 2)])
    within = np.concatenate([np.arange(length) for length in lengths]) if len(texts) else lengths
    block = within // STRIDE + np.repeat(first[:-1], lengths)
    return np.concatenate([*texts, np.zeros(0, np.int32)]), block.astype(np.int64)


def grouped_sums(rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of runs of rows, which begin at ``starts``: all first rows, all second rows, ..."""
    sizes = np.diff(np.append(starts, len(rows)))
    order = np.argsort(-sizes, kind="stable")
    sums = rows[starts[order]]
    longer = np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0)), side="left")
    for place, count in enumerate(longer.tolist(), start=1):
        sums[:count] += rows[starts[order[:count]] + place]
    result = np.empty_like(sums)
    result[order] = sums
    return result


def passage_sums(codes: np.ndarray, block: np.ndarray, values: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """First blocks of all passages with known words, and their sums of ``values[code]``."""
    starts = np.flatnonzero(np.diff(block, prepend=-1))
    sums = grouped_sums(values[codes], starts)
    present = block[starts]
    joined = np.flatnonzero(np.diff(present) == 1)
    passages = sums.copy()
    passages[joined] += sums[joined + 1]
    return present, passages


def encode_texts(documents: DataFrame, terms: dict[str, int], id_column: str, text_column: str
                 ) -> DataFrame:
    """``id`` and ``codes`` of every document: the benchmark term of each word, or ``OTHER``.

    Texts are split into words only here; all later passes read the written codes.
    """
    known = TermCodes(terms)

    def work(ids: list, texts: list[str]) -> dict:
        return {"id": ids, "codes": [known.of(text).tobytes() for text in texts]}

    return saved(map_texts(documents, work, "id long, codes binary", id_column, text_column),
                 "term-codes")


def coded_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and codes of some documents at a time."""
    for batch in in_blocks(batches, "codes"):
        yield (batch.column("id").to_pylist(),
               [np.frombuffer(codes, np.int32) for codes in batch.column("codes").to_pylist()])


def count_terms(coded: DataFrame, size: int) -> tuple[np.ndarray, int]:
    """Number of blocks of words with each term, and of all blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, free = np.zeros(size + 1, dtype=np.int64), np.full(STRIDE, OTHER, np.int32)
        for _, texts in coded_blocks(batches):
            blocks = np.concatenate([part for codes in texts for part in
                                     (codes, free[:-len(codes) % STRIDE])]).reshape(-1, STRIDE)
            blocks.sort(axis=1)
            first = np.diff(blocks, axis=1, prepend=OTHER) != 0
            counts[:size] += np.bincount(blocks[first], minlength=size)
            counts[size] += len(blocks)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])],
                                         ["term", "passages"])

    counts = np.zeros(size + 1, dtype=np.int64)
    for row in (coded.mapInArrow(run, "term long, passages long")
                .groupBy("term").agg(F.sum("passages").alias("passages")).collect()):
        counts[row.term] = row.passages
    return counts[:size], int(counts[size])


def sketch_passages(coded: DataFrame, known: np.ndarray, weighted: np.ndarray) -> np.ndarray:
    """Product of the transposed TF-IDF matrix of all passages, itself and a thin matrix.

    ``known`` has the row of every code, negative for words that do not count. ``weighted`` is
    the thin matrix with a row per term, times the term's weight. Every task sums up its own passages; the sums meet in slices of terms, so no task holds more than
    one slice of each other task.
    """
    size, width = weighted.shape
    rows = 256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, width), dtype=np.float32)
        for _, texts in coded_blocks(batches):
            found, block = laid_out(texts)
            found = known[found]
            block, found = block[found >= 0], found[found >= 0]
            for start in range(0, len(found), 5_000):  # bounds the memory for the sums
                part, near = found[start:start + 5_000], block[start:start + 5_000]
                present, sums = passage_sums(part, near, weighted)
                order = np.argsort(part, kind="stable")
                ends = np.flatnonzero(np.diff(part[order], prepend=-1))
                place = np.searchsorted(present, near[order])
                total[part[order][ends]] += grouped_sums(sums[place], ends)
        slices = [total[start:start + rows].tobytes() for start in range(0, size, rows)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(slices)), pa.int64()),
                                          pa.array(slices, pa.binary())], ["slice", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, sums in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.frombuffer(sums, np.float32).astype(np.float64)
                totals[part] = totals[part] + values if part in totals else values
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int64()),
             pa.array([sums.tobytes() for sums in totals.values()], pa.binary())],
            ["slice", "sums"])

    parts = (coded.mapInArrow(run, "slice long, sums binary").repartition("slice")
             .mapInArrow(add, "slice long, sums binary").collect())
    return np.concatenate([np.frombuffer(row.sums).reshape(-1, width)
                           for row in sorted(parts, key=lambda row: row.slice)])


def build_index(coded: DataFrame, items: list[tuple[int, list[int]]], counts: np.ndarray,
                passages: int) -> LatentIndex:
    """Latent space of the corpus' passages together with the given benchmark items.

    The passages' TF-IDF matrix has a column for each term of the items. A randomised
    decomposition takes its leading directions in one pass over the corpus; the items are
    rows of large weight, so that each of them is represented. ``counts`` has the number of
    blocks with each term of the benchmark, out of ``passages``. Every term keeps a positive
    weight, so that an item is found however often it was copied.
    """
    terms = np.unique(np.concatenate([words for _, words in items]))
    weight = np.log((passages + 1) / (counts[terms] + 1)) + 1
    wanted = np.zeros((len(items), len(terms)))
    for row, (_, words) in enumerate(items):
        np.add.at(wanted[row], np.searchsorted(terms, words), 1)
    wanted *= weight
    wanted /= np.linalg.norm(wanted, axis=1, keepdims=True)
    # The last place is that of OTHER, which is -1.
    codes = np.full(len(counts) + 1, OTHER, dtype=np.int32)
    codes[terms] = np.arange(len(terms))
    rank = min(len(terms), len(items) + EXTRA_DIMENSIONS)
    thin = np.random.default_rng(11).normal(size=(len(terms), rank))
    sums = sketch_passages(coded, codes, (thin * weight[:, None]).astype(np.float32))
    sums = sums * weight[:, None]
    scale = ITEM_WEIGHT * max(np.linalg.norm(sums), 1.0)
    basis = np.linalg.svd(sums + scale * wanted.T @ (wanted @ thin), full_matrices=False)[0]
    told, own_terms = [], []
    for number, words in items:
        own = sorted(set(words), key=lambda word: (-weight[codes[word]], word))
        told.append((number, words, frozenset(own[:ANSWER_TERMS])))
        own_terms.append(codes[np.array(own)])
    rarest = sorted((int(codes[word]), row) for row, (_, _, answer) in enumerate(told)
                    for word in answer)
    return LatentIndex(told, codes,
                       ((basis * weight[:, None]) @ (wanted @ basis).T).astype(np.float32),
                       np.append(weight ** 2, np.mean(weight ** 2)), own_terms,
                       np.searchsorted([row for row, _ in rarest], np.arange(len(terms) + 1)),
                       np.array([item for _, item in rarest]))


def likely_items(found: np.ndarray, owner: np.ndarray, index: LatentIndex
                 ) -> list[tuple[int, int]]:
    """``(text, item)`` wherever a text holds enough of the item's rarest terms.

    ``found`` has the rows of all words and ``owner`` the text of each.
    """
    uses = np.append(np.diff(index.first), 0)
    telling = uses[found] > 0
    text, term = np.divmod(np.unique(owner[telling] * len(uses) + found[telling]), len(uses))
    uses = uses[term]
    place = np.arange(uses.sum()) - np.repeat(np.cumsum(uses) - uses, uses)
    item = index.holders[np.repeat(index.first[term], uses) + place]
    pairs, held = np.unique(np.repeat(text, uses) * len(index.items) + item, return_counts=True)
    text, item = np.divmod(pairs, len(index.items))
    sizes = np.array([len(answer) for _, _, answer in index.items])
    enough = held >= LEAST_ANSWER * sizes[item]
    return list(zip(text[enough].tolist(), item[enough].tolist()))


def passage_cosines(found: np.ndarray, number: int, index: LatentIndex) -> np.ndarray:
    """Cosine of an item and each passage of a text, by the passage's first block.

    Copies of an item lower the weight of its words. Other words therefore count at most as
    much as the item's own do on average; else the text around a copy would hide it.
    """
    own = index.own_terms[number]
    squares = index.squares[found]
    squares = np.where(np.isin(found, own), squares,
                       np.minimum(squares, index.squares[own].mean()))
    block = np.arange(len(found)) // STRIDE
    size = int(block[-1]) + 2
    product = np.bincount(block, np.where(found >= 0, index.nearness[found, number], 0), size)
    length = np.bincount(block, squares, size)
    return (product[:-1] + product[1:]) / np.sqrt(length[:-1] + length[1:])


def matches(texts: list[np.ndarray], index: LatentIndex
            ) -> dict[tuple[int, int], tuple[float, float]]:
    """By text and item: cosine of the best passage and share of the item's words in order."""
    ends = np.cumsum([len(codes) for codes in texts])
    found = index.codes[np.concatenate([*texts, np.zeros(0, np.int32)])]
    owner = np.repeat(np.arange(len(texts)), [len(codes) for codes in texts])
    held: dict[tuple[int, int], tuple[float, float]] = {}
    for text, number in likely_items(found, owner, index):
        item, wanted, answer = index.items[number]
        cosine = passage_cosines(found[ends[text] - len(texts[text]):ends[text]], number, index)
        for passage in np.flatnonzero(cosine >= LEAST_COSINE).tolist():
            place = passage * STRIDE
            region = texts[text][max(0, place - len(wanted)):
                                 place + 2 * STRIDE + len(wanted)].tolist()
            if len(answer.intersection(region)) < LEAST_ANSWER * len(answer):
                continue
            share = longest_common_subsequence(wanted, region) / len(wanted)
            if share >= LEAST_SEQUENCE:
                best = held.get((text, item), (0.0, 0.0))
                held[text, item] = max(best[0], float(cosine[passage])), max(best[1], share)
    return held


def find_contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text", item_column: str = "item_id",
                       item_text_column: str = "text") -> DataFrame:
    """``doc_id``, ``item_id``, ``cosine`` and ``sequence_share`` of every item held.

    Passages near an item in the latent space are candidates. A candidate counts when the
    document holds enough of the item's words in order, and of its rarest terms, which stand
    for its answer. Documents and items that are NULL or empty never match. The benchmark must
    fit the driver; documents are only read by executors.
    """
    items = [(number, words_of(text)) for number, text in sorted(
        {(row[0], row[1]) for row in benchmark.select(item_column, item_text_column)
         .dropna().collect() if row[1].split()})]
    terms = {word: code for code, word in
             enumerate(sorted({word for _, words in items for word in words}))}
    coded = encode_texts(documents, terms, id_column, text_column)
    counts, passages = count_terms(coded, len(terms))
    told = [(number, [terms[word] for word in words]) for number, words in items]
    result = coded.sparkSession.createDataFrame([], RESULT)
    for start in range(0, len(told), GROUP_ITEMS):
        index = build_index(coded, told[start:start + GROUP_ITEMS], counts, passages)
        result = result.union(search(coded, index))
    return result


def search(coded: DataFrame, index: LatentIndex) -> DataFrame:
    """The items of one index that the documents hold."""
    shared = coded.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in coded_blocks(batches):
            rows = [(ids[text], item, *scores)
                    for (text, item), scores in matches(texts, shared.value).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(
                    (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                ["doc_id", "item_id", "cosine", "sequence_share"])

    return coded.mapInArrow(run, RESULT)
