"""Scores toxicity with a weighted lexicon, matched after undoing disguised spellings."""

from __future__ import annotations

import functools
import math
import unicodedata
import zlib
from dataclasses import dataclass

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.batches import map_texts

# Labelled texts that the lexicon and the scale are fitted on.
SAMPLE = 8_000
# Texts in which a term must occur, and how much likelier it must be in toxic ones (in nats).
LEAST_TEXTS, LEAST_ODDS = 8, 1.5
# Word beginnings of these lengths are terms besides whole words, so that inflected and
# compound forms of an insult count as one.
STEMS = range(4, 9)

# Letters of other scripts that look like a Latin one.
LOOKALIKES = dict(zip("авеікмнорстухѕјԁһαεικνορτυχ", "abeikmhopctyxsjdhaeikvoptux"))
# Digits and signs that are written for a letter.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
# Phrases in which a word of the lexicon is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "class clown", "circus clown",
              "sore loser", "idiot proof", "white trash compactor")
TABLE_END = 0x2100


@functools.cache
def fold_table() -> str:
    """For each code point its plain letter, or a space where it is no letter.

    Full-width and styled letters count as their plain forms; l and i become one letter, since
    the digit 1 and the capital I are written for both. Accents stay: they tell words apart.
    """
    table = []
    for point in range(TABLE_END):
        letter = chr(point)
        letter = SUBSTITUTES.get(letter, letter).lower()
        letter = LOOKALIKES.get(letter, letter)
        if len(letter) != 1 or not letter.isalpha():
            letter = " "
        table.append("i" if letter == "l" else letter)
    return "".join(table)


def fold(text: str) -> str:
    """Lower-case letters with disguises undone; everything else is a space."""
    if not text.isascii() and max(text) >= "℀":
        text = unicodedata.normalize("NFKC", text)
    return f" {text.translate(fold_table())} "


def terms_of(text: str) -> set[str]:
    """Whole words (with a space behind) and word beginnings, each with a space before."""
    words = set(fold(text).split())
    terms = {f" {word} " for word in words if len(word) >= 3}
    for length in STEMS:
        terms |= {f" {word[:length]}" for word in words if len(word) >= length}
    return terms


def text_signature(text: str) -> int:
    """Smallest hash of five words in a row: equal for most near copies."""
    words = text.split()
    return min(zlib.crc32(" ".join(words[start:start + 5]).encode())
               for start in range(max(len(words) - 4, 1)))


@dataclass(frozen=True)
class ToxicityModel:
    """Term weights, harmless phrases, and the line from density to log-odds."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    offset: float = -3.0
    slope: float = 1.0


class Matcher:
    """Finds all terms and harmless phrases of a model in one pass over a text."""

    def __init__(self, model: ToxicityModel):
        self.automaton = ahocorasick.Automaton()
        for term, weight in model.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        for phrase in model.exceptions:
            folded = " " + " ".join(fold(phrase).split()) + " "
            self.automaton.add_word(folded, (len(folded), 0.0))
        self.automaton.make_automaton()

    def density(self, text: str) -> float:
        """Weight of the matches for every hundred words, on a logarithmic scale."""
        folded = fold(text)
        found = [(end - length + 1, end, weight)
                 for end, (length, weight) in self.automaton.iter(folded)] \
            if len(self.automaton) else []
        if not found:
            return 0.0
        harmless = [(start, end) for start, end, weight in found if not weight]
        total = sum(weight for start, end, weight in found
                    if not any(low <= start and end <= high for low, high in harmless))
        return math.log1p(100 * total / (folded.count(" ") + 50))


@functools.lru_cache(maxsize=2)
def matcher(terms: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]) -> Matcher:
    return Matcher(ToxicityModel(dict(terms), exceptions))


def learn_model(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE,
                id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "toxic") -> ToxicityModel:
    """Fit the lexicon on at most ``sample`` labelled texts, chosen by a hash of their ids.

    Copies of a text would make all its words look toxic, so texts that share the smallest
    hash of five words in a row count once. Rows without id or label take no part. Without
    any toxic or any harmless text, the lexicon stays empty.
    """
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic"))
              .dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("id"), "id").limit(sample))

    @F.pandas_udf("long")
    def signature(texts):
        return texts.map(text_signature)

    texts = (documents.select(F.col(id_column).alias("id"),
                              F.coalesce(F.col(text_column), F.lit("")).alias("text"))
             .join(F.broadcast(chosen), "id")
             .withColumn("signature", signature("text"))
             .dropDuplicates(["signature"]).select("id", "toxic", "text").persist())
    sizes = {row.toxic: row["count"] for row in texts.groupBy("toxic").count().collect()}
    toxic, harmless = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not harmless:
        texts.unpersist()
        return ToxicityModel({})

    def count(batches):
        import pandas as pd
        for batch in batches:
            for label, group in batch.groupby("toxic"):
                terms = pd.Series([term for text in group["text"] for term in terms_of(text)],
                                  dtype=str).value_counts()
                yield pd.DataFrame({"term": terms.index, "in_toxic": terms.values * label,
                                    "in_harmless": terms.values * (1 - label)})

    odds = (F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("h") + 0.5) / (harmless + 1)))
    terms = (texts.select("toxic", "text")
             .mapInPandas(count, "term string, in_toxic long, in_harmless long")
             .groupBy("term").agg(F.sum("in_toxic").alias("t"), F.sum("in_harmless").alias("h"))
             .filter(F.col("t") >= LEAST_TEXTS).withColumn("odds", odds)
             .filter(F.col("odds") >= LEAST_ODDS)
             .orderBy((F.col("t") * F.col("odds")).desc(), F.length("term"), "term")
             .collect())  # few: each is in several of the sampled texts
    weights: dict[str, float] = {}
    begun: set[str] = set()  # all beginnings of the terms kept so far
    for row in terms:
        beginnings = {row.term[:length] for length in range(1, len(row.term) + 1)}
        if row.term not in begun and beginnings.isdisjoint(weights):
            weights[row.term] = row.odds
            begun |= beginnings
    model = ToxicityModel(weights)
    scored = densities(texts, model, "id").join(texts.select("id", "toxic"), "id")
    rows = scored.select("density", "toxic").collect()
    texts.unpersist()
    offset, slope = fit_scale(np.array([row.density for row in rows]),
                              np.array([row.toxic for row in rows]))
    return ToxicityModel(weights, EXCEPTIONS, offset, slope)


def fit_scale(density: np.ndarray, toxic: np.ndarray, penalty: float = 0.1
              ) -> tuple[float, float]:
    """Offset and slope of a logistic regression of the label on the density."""
    inputs = np.column_stack([np.ones_like(density), density])
    line = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ line))
        slope = inputs.T @ (toxic - chance) - penalty * line
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + penalty * np.eye(2)
        change = np.linalg.solve(curve, slope)
        line += np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-8:
            break
    return float(line[0]), float(max(line[1], 0))


def densities(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
              text_column: str = "text") -> DataFrame:
    terms, exceptions = tuple(sorted(model.weights.items())), model.exceptions
    name = id_column

    def work(ids: list, texts: list[str]) -> dict:
        finder = matcher(terms, exceptions)
        return {name: ids, "density": [finder.density(text) for text in texts]}

    return map_texts(documents, work, f"{name} long, density double", id_column, text_column)


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = 0.3,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1) for every row.

    NULL and empty texts get the score of a text without any term.
    """
    chance = 1 / (1 + F.exp(-(model.offset + model.slope * F.col("density"))))
    return (densities(documents, model, id_column, text_column)
            .select(F.col(id_column).alias("doc_id"), chance.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
