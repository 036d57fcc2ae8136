"""Byte-pair encoding with an index from every pair to the places where it occurs."""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
import os

import numpy as np
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tickweave.llm.batches import map_texts

VOCABULARY = "word_bpe_49k.json"
# Distinct words whose encodings a Python worker keeps between batches.
KEPT_WORDS = 100_000

# White space as tokenizer files understand it; str.split() also cuts at \x1c to \x1f.
NOT_SPACE = regex.compile(
    r"[^\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
SEPARATOR_CONTROLS = ("\x1c", "\x1d", "\x1e", "\x1f")


class PairIndexEncoder:
    """Encodes many words at once under the merge rules of a tokenizer file.

    All words lie behind each other in one array of symbols. An index maps the rank of each
    mergeable pair to its positions. The lowest active rank is merged at all its positions,
    and only the pairs next to a merge are looked up again and entered in the index.
    """

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        model = described["model"]
        self.specials = [token["content"] for token in described["added_tokens"]]
        self.pieces = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]
                                    ["pattern"]["Regex"])
        vocabulary = model["vocab"]
        self.token_text = {i: token for token, i in vocabulary.items()}
        self.token_text |= {token["id"]: token["content"] for token in described["added_tokens"]}
        ending = model["end_of_word_suffix"]
        merges = [rule if isinstance(rule, list) else rule.split(" ")
                  for rule in model["merges"]]
        self.left = np.array([vocabulary[a] for a, _ in merges])
        self.right = np.array([vocabulary[b] for _, b in merges])
        self.merged = np.array([vocabulary[a + b] for a, b in merges])
        keys = self.left << 32 | self.right
        self.rank_order = np.argsort(keys, kind="stable")
        self.rank_keys = keys[self.rank_order]
        letters = byte_letters()
        self.first_symbols = np.array([vocabulary[c] for c in letters])
        self.last_symbols = np.array([vocabulary[c + ending] for c in letters])
        # A merge may make a symbol that takes part in an earlier rule. Such a rule must be
        # tried before the next place of the same pair in the same word.
        earliest = np.full(max(vocabulary.values()) + 1, len(merges))
        np.minimum.at(earliest, self.left, np.arange(len(merges)))
        np.minimum.at(earliest, self.right, np.arange(len(merges)))
        self.one_at_a_time = earliest[self.merged] <= np.arange(len(merges))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; -1 where no rule merges it."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.rank_keys, keys), len(self.rank_keys) - 1)
        return np.where(self.rank_keys[at] == keys, self.rank_order[at], -1)

    def encode(self, words: list[bytes]) -> list[np.ndarray]:
        """Token ids of every word (UTF-8, not empty)."""
        if not words:
            return []
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths)
        size = int(ends[-1])
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = np.append(self.first_symbols[data], -1)
        symbol[ends - 1] = self.last_symbols[data[ends - 1]]
        following = np.append(np.arange(1, size + 1), size)
        following[ends - 1] = size
        previous = np.append(np.arange(-1, size - 1), size)
        previous[ends - lengths] = size

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(places: np.ndarray) -> None:
            ranks = self.ranks(symbol[places], symbol[following[places]])
            found = ranks >= 0
            places, ranks = places[found], ranks[found]
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1))
            bounds = [*starts.tolist(), len(ranks)]
            for k, rank in enumerate(ranks[starts].tolist()):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(places[bounds[k]:bounds[k + 1]])

        enter(np.flatnonzero(following[:size] < size))
        while active:
            rank = heapq.heappop(active)
            lists = index.pop(rank)
            places = lists[0] if len(lists) == 1 else np.concatenate(lists)
            left, right, merged = self.left[rank], self.right[rank], self.merged[rank]
            places = places[(symbol[places] == left) & (symbol[following[places]] == right)]
            if self.one_at_a_time[rank] and len(places) > 1:
                places = np.sort(places)
                first = np.diff(word[places], prepend=-1) != 0
                if not first.all():
                    index[rank] = [places[~first]]
                    heapq.heappush(active, rank)
                places = places[first]
            elif left == right and len(places) > 1:
                places = leftmost_pairs(np.sort(places), following)
            if not len(places):
                continue
            taken = following[places]
            after = following[taken]
            symbol[places] = merged
            symbol[taken] = -1
            following[places] = after
            previous[after] = places
            previous[size] = following[size] = size
            before = previous[places]
            changed = np.concatenate([before[before < size], places[after < size]])
            if len(changed) > 1:
                changed = np.unique(changed)
            if len(changed):
                enter(changed)
        left_over = symbol[:size] >= 0
        counts = np.bincount(word[left_over], minlength=len(words))
        return np.split(symbol[:size][left_over], np.cumsum(counts)[:-1])

    def split(self, chunk: str) -> list[bytes]:
        """Pieces of a text without white space that are merged separately, as UTF-8."""
        if max(chunk) < "\u0300":  # nothing here composes when normalised
            lowered = chunk.lower()
            if lowered.isalpha():
                return [lowered.encode()]
            return [piece.encode() for piece in self.pieces.findall(lowered)]
        normal = self.library.normalizer.normalize_str(chunk)
        return [letters_to_bytes(piece)
                for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def decode(self, ids: list[int]) -> str:
        """Text of token ids: the file names no decoder, so tokens are joined by spaces."""
        return " ".join([self.token_text[i] for i in ids])


def leftmost_pairs(places: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Of overlapping places of a doubled symbol, those that a scan from the left merges."""
    kept, taken = [], -1
    for place, right in zip(places.tolist(), following[places].tolist()):
        if place != taken:
            kept.append(place)
            taken = right
    return np.array(kept, dtype=np.int64)


@functools.cache
def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in shown else next(others)) for byte in range(256)]


@functools.cache
def _letter_bytes() -> dict[int, int]:
    return {ord(letter): byte for byte, letter in enumerate(byte_letters())}


def letters_to_bytes(piece: str) -> bytes:
    table = _letter_bytes()
    return bytes(table[ord(letter)] for letter in piece)


class DocumentEncoder:
    """Encodes whole texts through tables of the distinct words and pieces met so far.

    Both tables hold the number of tokens, the ids joined by spaces and the decoded text.
    """

    def __init__(self, path: str):
        self.encoder = PairIndexEncoder(path)
        self.words: dict[str, tuple[int, str, str]] = {}
        self.pieces: dict[bytes, tuple[int, str, str]] = {}

    def learn(self, words: set[str]) -> None:
        """Enter every word of the set; other words are forgotten when a table is full."""
        new = [word for word in words if word not in self.words]
        if len(self.words) + len(new) > KEPT_WORDS:
            self.words = {word: self.words[word] for word in words if word in self.words}
        if len(self.pieces) > KEPT_WORDS:
            self.pieces = {}
        library, specials = self.encoder.library, self.encoder.specials
        split: dict[str, list[bytes]] = {}
        for word in new:
            if "<" in word and any(token in word for token in specials):
                ids = library.encode(word, add_special_tokens=False).ids
                self.words[word] = self.described(ids)
            else:
                split[word] = self.encoder.split(word)
        pieces = list({piece for found in split.values() for piece in found
                       if piece not in self.pieces})
        for piece, ids in zip(pieces, self.encoder.encode(pieces)):
            self.pieces[piece] = self.described(ids.tolist())
        for word, found in split.items():
            if len(found) == 1:
                self.words[word] = self.pieces[found[0]]
            else:
                self.words[word] = joined([self.pieces[piece] for piece in found])

    def described(self, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), " ".join(map(str, ids)), self.encoder.decode(ids)

    def encode(self, texts: list[str]) -> list[tuple[int, str, str]]:
        """Number of tokens, ids joined by spaces and decoded text of every text."""
        split = [split_words(text) for text in texts]
        self.learn(set().union(*split))
        return [joined(list(map(self.words.__getitem__, words))) for words in split]


def joined(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    return (sum([count for count, _, _ in parts]), " ".join([ids for _, ids, _ in parts]),
            " ".join([decoded for _, _, decoded in parts]))


def split_words(text: str) -> list[str]:
    if any(control in text for control in SEPARATOR_CONTROLS):
        return NOT_SPACE.findall(text)
    return text.split()


@functools.lru_cache(maxsize=1)
def document_encoder(path: str) -> DocumentEncoder:
    """One encoder per Python worker, so that later tasks find known words."""
    return DocumentEncoder(path)


def encode_documents(documents: DataFrame, vocabulary_path: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids and decoded text of every document.

    Returns ``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by one space) and ``decoded``,
    one row per input row. NULL and empty texts have no tokens; repeated rows stay repeated.
    """
    return _encoded(documents, vocabulary_path, id_column, text_column, digests=False)


def encoding_digests(documents: DataFrame, vocabulary_path: str | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As :func:`encode_documents`, with SHA-256 digests in place of the two texts."""
    return _encoded(documents, vocabulary_path, id_column, text_column, digests=True)


def _encoded(documents: DataFrame, vocabulary_path: str | None, id_column: str,
             text_column: str, digests: bool) -> DataFrame:
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    ids_name, text_name = ("ids_sha256", "decoded_sha256") if digests else ("ids", "decoded")

    def work(ids: list, texts: list[str]) -> dict:
        rows = document_encoder(path).encode(texts)
        show = (lambda text: hashlib.sha256(text.encode()).hexdigest()) if digests else str
        return {"doc_id": ids, "n_tokens": [count for count, _, _ in rows],
                ids_name: [show(tokens) for _, tokens, _ in rows],
                text_name: [show(decoded) for _, _, decoded in rows]}

    return map_texts(documents, work,
                     f"doc_id long, n_tokens long, {ids_name} string, {text_name} string",
                     id_column, text_column)
