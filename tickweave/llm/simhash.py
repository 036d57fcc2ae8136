"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.batches import map_texts
from tickweave.llm.components import connected_components
from tickweave.llm.saved import saved

SHINGLE_WORDS = 4
MOST_BITS = 4
HASH_SEED = 42
# Fingerprints are cut into pairs of bits, and the pairs into this many blocks. More blocks
# make smaller cells but more of them: 7 suit up to some 100 million distinct fingerprints.
BLOCKS = 7
SMALL_CELL = 32


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """Majority of every bit over the hashes of all word shingles; 0 without any word."""
    # bytes.lower and bytes.split know ASCII letters and white space only, as meant here.
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    size = min(words, len(tokens))
    shingles = map(b" ".join, zip(*(tokens[start:] for start in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, HASH_SEED) for shingle in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    def work(ids: list, texts: list[str]) -> dict:
        return {"doc_id": ids, "print": [fingerprint(text, words) for text in texts]}

    return map_texts(documents, work, "doc_id long, print long", id_column, text_column)


def cells(prints: np.ndarray, most_bits: int, blocks: int) -> np.ndarray:
    """Grid cells of fingerprints: one row each, a column per choice of blocks.

    A fingerprint is embedded as the bit counts of its 32 pairs of bits. The Manhattan
    distance of two embeddings never exceeds the number of differing bits, so at most
    ``most_bits`` blocks of coordinates differ between linked fingerprints. They agree in
    the others and share the cell that those counts name.
    """
    values = prints.astype("<i8").view("<u8")
    low = np.uint64(0x5555555555555555)
    counts = (values & low) + (values >> np.uint64(1) & low)  # two bits for each count
    edges = np.linspace(0, 32, blocks + 1).astype(int) * 2
    parts = [counts >> np.uint64(a) & np.uint64((1 << int(b - a)) - 1)
             for a, b in zip(edges, edges[1:])]
    found = []
    for number, choice in enumerate(itertools.combinations(range(blocks), blocks - most_bits)):
        key = np.full(len(values), number, dtype=np.uint64)
        for block in choice:
            key = key << np.uint64(int(edges[block + 1] - edges[block])) | parts[block]
        found.append(key.view(np.int64))
    return np.stack(found, axis=1)


def linked_prints(cell: np.ndarray, prints: np.ndarray, most_bits: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected within each cell; rows are ordered by cell.

    In small cells every pair is compared, all cells at once. In a large one, each newly
    reached fingerprint is compared with those not reached yet, so that a crowd of near
    copies costs little more than its size and yields one link for each member.
    """
    values = prints.view(np.uint64)
    starts = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1 if len(cell) else 0))
    sizes = np.diff(np.append(starts, len(cell)))
    left, right = [], []
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for apart in range(1, int(min(sizes.max(initial=0), SMALL_CELL))):
        near = np.flatnonzero((cell[:-apart] == cell[apart:]) & small[apart:])
        near = near[np.bitwise_count(values[near] ^ values[near + apart]) <= most_bits]
        left.append(prints[near])
        right.append(prints[near + apart])
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        waiting = values[start:start + size]
        reached: list[np.uint64] = []
        while len(waiting):
            if not reached:
                reached.append(waiting[0])
                waiting = waiting[1:]
            centre = reached.pop()
            near = np.bitwise_count(waiting ^ centre) <= most_bits
            if near.any():
                found = waiting[near]
                left.append(np.full(len(found), centre).view(np.int64))
                right.append(found.view(np.int64))
                reached.extend(found)
                waiting = waiting[~near]
    if not left:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(left), np.concatenate(right)


def print_links(prints: DataFrame, most_bits: int = MOST_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` that connect distinct fingerprints (column ``print``).

    Only links within ``most_bits`` are returned, and enough of them to hold every connected
    group of fingerprints together.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            grid = cells(values, most_bits, blocks)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grid.ravel()), pa.array(np.repeat(values, grid.shape[1]))],
                ["cell", "print"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, values = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                waiting.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
                if not len(waiting[-1][0]) or waiting[0][0][:1] == waiting[-1][0][-1:]:
                    continue  # a cell may go on in the next batch
            if not waiting:
                return
            cell = np.concatenate([part for part, _ in waiting])
            values = np.concatenate([part for _, part in waiting])
            whole = len(cell) if batch is None else int(np.searchsorted(cell, cell[-1]))
            waiting = [(cell[whole:], values[whole:])] if whole < len(cell) else []
            left, right = linked_prints(cell[:whole], values[:whole], most_bits)
            yield pa.RecordBatch.from_arrays([pa.array(left), pa.array(right)], ["a", "b"])

    return (prints.select("print").mapInArrow(spread, "cell long, print long")
            .repartition("cell").sortWithinPartitions("cell", "print")
            .mapInArrow(link, "a long, b long"))


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    blocks: int = BLOCKS, id_column: str = "doc_id", text_column: str = "text"
                    ) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    Documents are linked when their fingerprints differ in at most ``most_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Documents without words share
    the fingerprint zero. Repeated rows stay repeated; NULL ids never name a component.
    """
    prints = saved(fingerprints(documents, words, id_column, text_column), "fingerprints")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    reached = connected_components(print_links(distinct, most_bits, blocks))
    named = (distinct.join(reached.withColumnRenamed("node", "print"), "print")
             .groupBy("component").agg(F.min("first").alias("named")))
    linked = reached.join(named, "component").select(F.col("node").alias("print"), "named")
    owners = (distinct.join(linked, "print", "left")
              .select("print", F.coalesce("named", "first").alias("component_id")))
    return prints.join(owners, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
