"""Token ids of a corpus as compact files, in the order of the documents."""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickweave.llm.batches import in_blocks
from tickweave.llm.rans import FrequencyTable, decode_block, encode_block
from tickweave.llm.saved import saved

VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0
# Ids in one block; a longer document still has a block of its own.
BLOCK_IDS = 1_000_000
KEPT_WORDS = 1_000_000

# White space other than the single blanks and line ends of ordinary text.
OTHER_SPACE = ("\t\v\f\r\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000"
               + "".join(map(chr, range(0x2000, 0x200B))))
DOUBLED = ("  ", " \n", "\n ", "\n\n")
SPACES = f"\n {OTHER_SPACE}"
# No merge rule crosses from other characters into white space, so texts may be cut there.
CHUNK = re.compile(f"[{SPACES}]*[^{SPACES}]+|[{SPACES}]+")
# Letters and the marks behind them are always encoded apart.
LETTERS_MARKS = re.compile("([A-Za-zÀ-ÖØ-öø-ɏ]+)([!-/:-@[-`{-~]*)")
# Byte-level vocabularies write each byte as a character that can be seen.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = dict(zip([*VISIBLE, *sorted(set(range(256)) - set(VISIBLE))],
                           [*VISIBLE, *range(256, 512)]))


class WordEncoder:
    """Encodes whole texts with the tokenizers library, each distinct word once.

    Texts are split and put together as columns, so a word that repeats costs no Python step.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.size = self.library.get_vocab_size()
        self.kind = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        self.opens_word = np.zeros(self.size, dtype=bool)
        for token, number in self.library.get_vocab().items():
            self.opens_word[number] = token.startswith("Ġ")
        self.coded = [np.array(number, self.kind).tobytes() for number in range(self.size)]
        self.known: dict[str, bytes] = {}

    def words(self, texts: list[str]) -> pa.ListArray:
        """The texts in pieces that are encoded apart, each by its name (see ``word_text``)."""
        odd = [any(pair in text for pair in DOUBLED) or any(space in text for space in OTHER_SPACE)
               for text in texts]
        marked = pa.array([None if cut else "\t" + text for text, cut in zip(texts, odd)],
                          pa.string())
        words = pc.split_pattern(pc.replace_substring(marked, "\n", " \n"), " ")
        if any(odd):
            words = pc.coalesce(words, pa.array(
                [[word_name(piece) for piece in CHUNK.findall(text)] if cut else None
                 for text, cut in zip(texts, odd)], pa.list_(pa.string())))
        return words

    def learn(self, new: list[str]) -> None:
        plain, rest, marked = [], [], []
        tokenize, coded = self.library.model.tokenize, self.coded
        for word in new:
            match = LETTERS_MARKS.fullmatch(word)
            if match:
                letters, marks = match.groups()
                if letters not in self.known:
                    text = f" {letters}".encode().decode("latin-1").translate(BYTE_CHARACTERS)
                    self.known[letters] = b"".join([coded[token.id] for token in tokenize(text)])
                if marks:
                    marked.append((word, letters, f"\t{marks}"))
                continue
            (plain if "<|" not in word and word.split() == [word] else rest).append(word)
        width = self.kind.itemsize
        for start in range(0, len(plain), 1000):
            group = plain[start:start + 1000]
            [found] = self.library.encode_batch_fast([" " + " ".join(group)],
                                                     add_special_tokens=False)
            ids = np.array(found.ids)
            data = ids.astype(self.kind).tobytes()
            starts = (np.flatnonzero(self.opens_word[ids]) * width).tolist()
            self.known.update(zip(group, map(data.__getitem__,
                                             map(slice, starts, [*starts[1:], len(data)]))))
        rest += {marks for _, _, marks in marked}.difference(self.known, rest)
        for word, found in zip(rest, self.library.encode_batch_fast(
                [word_text(word) for word in rest], add_special_tokens=False)):
            self.known[word] = np.array(found.ids, dtype=self.kind).tobytes()
        for word, letters, marks in marked:
            self.known[word] = self.known[letters] + self.known[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text as little-endian integers of ``kind``."""
        split = self.words(texts)
        places = split.values.dictionary_encode()
        words = places.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, words))
        new = [word for word, ids in zip(words, found) if ids is None]
        if len(self.known) + len(new) > KEPT_WORDS:
            self.known = {word: ids for word, ids in zip(words, found) if ids is not None}
        self.learn(new)
        ids = pa.array([self.known[word] if ids is None else ids
                        for word, ids in zip(words, found)], pa.binary())
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids.take(places.indices)),
                              b"").to_pylist()


def word_name(piece: str) -> str:
    """The name of a piece of text: the word alone if just a blank comes before it."""
    return piece[1:] if piece[:1] == " " and piece[1:2] not in SPACES else "\t" + piece


def word_text(name: str) -> str:
    """The piece of text behind a name: as it is after a tab or with a line end, else after a
    blank."""
    return name[1:] if name[:1] == "\t" else name if name[:1] == "\n" else " " + name


@functools.lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def write_token_files(documents: DataFrame, path: str, vocabulary_path: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text, end it with id 0, and write all ids under ``path``.

    ``path/blocks`` holds coded blocks of whole documents with their ids and lengths, in
    ascending order of the document id (NULL first, repeated ids behind each other);
    ``path/frequencies`` the counts that the code is built on. NULL texts count as empty.
    """
    vocabulary = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    end = END_OF_DOCUMENT
    ordered = (documents.select(F.col(id_column).cast("long").alias("doc_id"),
                                F.coalesce(F.col(text_column), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .withColumn("place", F.monotonically_increasing_id()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        closing = np.array([end], dtype=encoder.kind).tobytes()
        for block in in_blocks(batches):
            found = encoder.encode(block.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [block.column("place"), block.column("doc_id"),
                 pa.array([ids + closing for ids in found], pa.binary())],
                ["place", "doc_id", "ids"])

    encoder = word_encoder(vocabulary)
    size, kind = encoder.size, encoder.kind
    tokens = saved(ordered.mapInArrow(encode, "place long, doc_id long, ids binary"), "tokens")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind),
                                 minlength=size)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])],
                                         ["token", "uses"])

    (tokens.select("ids").mapInArrow(count, "token long, uses long")
     .groupBy("token").agg(F.sum("uses").alias("uses"))
     .coalesce(1).write.parquet(f"{path}/frequencies"))
    table = frequency_table(documents.sparkSession, path, size)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places: list[int] = []
        owners: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def block() -> pa.RecordBatch:
            symbols = np.concatenate(parts).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([places[0]]), pa.array([owners], pa.list_(pa.int64())),
                 pa.array([[len(part) for part in parts]], pa.list_(pa.int64())),
                 pa.array([len(symbols)]), pa.array([encode_block(symbols, table)])],
                ["place", "doc_ids", "lengths", "n_tokens", "body"])

        for batch in batches:
            for place, owner, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if parts and (held + len(ids) // kind.itemsize > BLOCK_IDS
                              or place >> 33 != places[0] >> 33):
                    yield block()
                    places, owners, parts, held = [], [], [], 0
                places.append(place)
                owners.append(owner)
                parts.append(np.frombuffer(ids, kind))
                held += len(parts[-1])
        if parts:
            yield block()

    (tokens.mapInArrow(pack, "place long, doc_ids array<long>, lengths array<long>, "
                             "n_tokens long, body binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def frequency_table(spark: SparkSession, path: str, size: int) -> FrequencyTable:
    """The shared table behind all blocks; it has a row for every token in use."""
    counts = np.zeros(size, dtype=np.int64)
    for row in spark.read.parquet(f"{path}/frequencies").collect():
        counts[row.token] = row.uses
    return FrequencyTable.of(counts)


def read_token_files(spark: SparkSession, path: str, vocabulary_path: str | None = None,
                     with_ids: bool = True) -> DataFrame:
    """Documents from their files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``, ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` is left out on request.
    """
    vocabulary = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    table = frequency_table(spark, path, word_encoder(vocabulary).size)
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("part", F.shiftright("place", 33))
    # One row for each part of the corpus, so a single ordered sum stays small.
    before = (blocks.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
              .select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids"))
                      .alias("before")))
    starts = (blocks.select("place", "part", "n_tokens").join(before, "part")
              .select("place", (F.col("before") - F.col("n_tokens") + F.sum("n_tokens").over(
                  Window.partitionBy("part").orderBy("place"))).alias("block_start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, owners, lengths, body in zip(
                    *(batch.column(k).to_pylist() for k in range(4))):
                symbols = decode_block(body, table).astype("<u4")
                ends = np.cumsum(lengths)
                documents = np.split(symbols, ends[:-1])
                columns = [pa.array([place] * len(owners)), pa.array(owners, pa.int64()),
                           pa.array(ends - lengths), pa.array(lengths, pa.int64()),
                           pa.array([zlib.crc32(ids.tobytes()) for ids in documents])]
                names = ["place", "doc_id", "inner_start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array([ids.tolist() for ids in documents],
                                            pa.list_(pa.int64())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "place long, doc_id long, inner_start long, n_tokens long, ids_crc32 long"
    read = (blocks.select("place", "doc_ids", "lengths", "body")
            .mapInArrow(unpack, schema + ", ids array<long>" * with_ids)
            .join(starts, "place"))
    return read.select("doc_id", (F.col("block_start") + F.col("inner_start")).alias("start"),
                       "n_tokens", "ids_crc32", *["ids"] * with_ids)
