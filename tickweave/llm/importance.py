"""Draws the documents that look most like a target corpus, by importance resampling."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.batches import in_blocks, map_texts
from tickweave.llm.saved import saved

BUCKETS, LONGEST_RUN = 10_000, 1
LEAST_WORDS, DRAWN_PERCENT, SEED = 20, 10, 2024
SCALE = 1_000
# Bytes of ASCII that belong to words: digits and letters. All other characters do as well.
LETTERS = bytes(byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)).lower()


def words_of(text: str) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z in lower case."""
    return text.encode().translate(LETTERS).split()


def bucket_numbers(words: list[bytes], buckets: int, longest_run: int) -> np.ndarray:
    """Bucket of every run of up to ``longest_run`` consecutive words."""
    features = [words]
    features += [[b" ".join(run) for run in zip(*(words[k:] for k in range(length)))]
                 for length in range(2, longest_run + 1)]
    return np.fromiter((zlib.crc32(feature) for runs in features for feature in runs),
                       np.int64) % buckets


def count_buckets(texts: DataFrame, text_column: str = "text", buckets: int = BUCKETS,
                  longest_run: int = LONGEST_RUN) -> np.ndarray:
    """Features of all texts in each bucket; every task adds up its own texts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for block in in_blocks(batches, "text"):
            for text in block.column("text").to_pylist():
                if text:
                    counts += np.bincount(bucket_numbers(words_of(text), buckets, longest_run),
                                          minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    totals = np.zeros(buckets, np.int64)
    for row in (texts.select(F.col(text_column).alias("text")).mapInArrow(run, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed shares in the target and the source, in thousandths."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array([math.floor(SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], dtype=np.int64)


def bit_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Row k holds bit k of every value, 64 values to a word."""
    bits = values >> np.arange(planes)[:, None] & 1
    packed = np.packbits(bits.astype(np.uint8), axis=1, bitorder="little")
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view("<u8")


def signed_planes(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Planes of the gains in two's complement and the worth of each; the last one is negative."""
    planes = int(np.abs(gains).max(initial=0)).bit_length() + 1
    worth = 1 << np.arange(planes)
    worth[-1] *= -1
    return bit_planes(gains, planes), worth


def summed_gains(buckets: np.ndarray, gains: np.ndarray, worth: np.ndarray, size: int) -> int:
    """Sum of the gains of all given buckets, repeats included.

    The buckets' counts become bit planes. A plane of counts and one of gains share as many
    buckets as their AND has bits, and each of these adds the product of both powers of two.
    """
    counts = np.bincount(buckets, minlength=size)
    planes = bit_planes(counts, int(counts.max()).bit_length())
    shared = np.bitwise_count(planes[:, None] & gains[None]).sum(axis=2, dtype=np.int64)
    return int((1 << np.arange(len(planes))) @ shared @ worth)


def weigh_documents(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id",
                    text_column: str = "text", longest_run: int = LONGEST_RUN) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the features' gains."""
    planes, worth = signed_planes(gains)

    def work(ids: list, texts: list[str]) -> dict:
        n_words, n_features, weights = [], [], []
        for words in map(words_of, texts):
            found = bucket_numbers(words, len(gains), longest_run)
            n_words.append(len(words))
            n_features.append(len(found))
            weights.append(summed_gains(found, planes, worth, len(gains)) if len(found) else 0)
        return {"doc_id": ids, "n_words": n_words, "n_features": n_features, "weight": weights}

    return map_texts(documents, work, "doc_id long, n_words long, n_features long, weight long",
                     id_column, text_column)


def numbered(rows: DataFrame, *order: F.Column) -> DataFrame:
    """Add ``place``, every row's place from 1 in the given order, without one global task.

    Rows are range-partitioned and numbered within their partitions; the partitions' sizes
    then tell where each one begins.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            places = np.arange(before + 1, before + batch.num_rows + 1)
            before += batch.num_rows
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)],
                                             [*batch.schema.names, "place"])

    schema = rows.withColumn("part", F.lit(0)).withColumn("place", F.lit(0).cast("long")).schema
    parts = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("part", F.spark_partition_id()).mapInArrow(count, schema), "places")
    begins, before = [], 0
    for part, size in parts.groupBy("part").count().orderBy("part").collect():
        begins.append((part, before))
        before += size
    begins = rows.sparkSession.createDataFrame(begins, "part int, before long")
    return parts.join(F.broadcast(begins), "part").select(
        *rows.columns, (F.col("place") + F.col("before")).alias("place"))


def resample(documents: DataFrame, target: DataFrame, id_column: str = "doc_id",
             text_column: str = "text", target_text_column: str = "text",
             buckets: int = BUCKETS, longest_run: int = LONGEST_RUN, least_words: int = LEAST_WORDS,
             drawn_percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """Draw ``drawn_percent`` of the documents with ``least_words`` words, without replacement.

    A document's ``weight`` is the log of its likelihood ratio between the target's and the
    corpus' word features, in thousandths; ``score`` adds noise drawn from its id, so that the
    highest scores are a sample in proportion to the ratios. Drawn documents have their
    ``rank``, all others NULL. NULL texts are empty; repeated rows are drawn separately, and
    documents without id have no score and are never drawn.
    """
    gains = bucket_gains(count_buckets(documents, text_column, buckets, longest_run),
                         count_buckets(target, target_text_column, buckets, longest_run))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    weighed = weigh_documents(documents, gains, id_column, text_column, longest_run)
    scored = saved(weighed.withColumn(
        "score", F.col("weight") + F.floor(-SCALE * F.log(-F.log(share)))), "weights")
    eligible = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    drawn = scored.filter(eligible).count() * drawn_percent // 100
    placed = numbered(scored.withColumn("eligible", eligible),
                      F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    return placed.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))
