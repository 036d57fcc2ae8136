"""Names the language of texts by weighing several kinds of evidence against each other."""

from __future__ import annotations

import html
import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickweave.llm.saved import saved

# The letter model is fitted on about this many texts of each language, chosen by a hash of
# their ids; on all of them where a language has fewer.
SAMPLE = 2_000
BUCKETS = 1 << 15
# A long text counts as this many independent letter groups, so that it never drowns the rest.
TEXT_WEIGHT = 60
# Pages' worth of evidence that the next wider level (domain, suffix, all) lends to a host.
PRIOR_PAGES = 5.0
DECLARED_PAGES = 20.0
UNKNOWN = "und"

TAG = re.compile(r"(?i)<(?:(script)\b|(style)\b|(nav)\b|(!--))?")
# What ends a script, a style, a menu and a comment.
ENDS = [re.compile(end) for end in (r"(?i)</script\s*>", r"(?i)</style\s*>", r"(?i)</nav\s*>", "-->")]


@dataclass(frozen=True)
class LetterModel:
    """Log-likelihood of hashed groups of three letters in each language.

    The last language, ``und``, gives every group the same chance: it wins where a text looks
    like none of the others.
    """

    languages: tuple[str, ...]
    chances: np.ndarray


def letter_groups(text: str) -> np.ndarray:
    """Hashed groups of three letters; runs of anything else count as one blank."""
    points = np.frombuffer(f"  {text.lower()} ".encode("utf-32-le"), np.uint32)
    letters = np.where((points > 96) & (points != 215) & (points != 247), points, 32)
    letters = letters[(letters != 32) | (np.roll(letters, 1) != 32)]
    if len(letters) < 3:
        return np.zeros(0, dtype=np.int64)
    mixed = (letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77)
             + letters[2:] * np.uint32(0xC2B2AE3D))
    return (mixed >> np.uint32(17)).astype(np.int64)


def learn_letters(documents: DataFrame, sample: int = SAMPLE, id_column: str = "doc_id",
                  text_column: str = "text", language_column: str = "lang") -> LetterModel:
    """Fit the letter model on about ``sample`` texts of every language that is given.

    However rare a language is among the documents, the model knows it.
    """
    known = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                             F.lower(F.trim(language_column)).alias("language")).dropna().filter("language != ''")
    sizes = known.groupBy("language").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) / float(1 << 40)

    def count(batches):
        import pandas as pd
        for batch in batches:
            for language, texts in batch.groupby("language")["text"]:
                total = sum((np.bincount(letter_groups(text), minlength=BUCKETS)
                             for text in texts), np.zeros(BUCKETS, dtype=np.int64))
                used = np.flatnonzero(total)
                yield pd.DataFrame({"language": language, "bucket": used, "uses": total[used]})

    rows = (known.join(F.broadcast(sizes), "language")
            .filter(place * F.col("size") < sample).select("language", "text")
            .mapInPandas(count, "language string, bucket long, uses long")
            .groupBy("language", "bucket").agg(F.sum("uses").alias("uses")).collect())
    languages = sorted({row.language for row in rows})
    counts = np.full((BUCKETS, len(languages) + 1), 0.5)
    for row in rows:
        counts[row.bucket, languages.index(row.language)] += row.uses
    counts[:, -1] = 1
    return LetterModel((*languages, UNKNOWN),
                       np.log(counts / counts.sum(axis=0)).astype(np.float32))


def text_evidence(text: str, model: LetterModel) -> list[float]:
    """Log-likelihood of a text in every language; all zero for a text without letters."""
    groups = letter_groups(text)
    if not len(groups):
        return [0.0] * len(model.languages)
    mean = model.chances[groups].mean(axis=0, dtype=np.float64)
    return (mean * min(len(groups), TEXT_WEIGHT)).tolist()


def without_markup(page: str) -> str:
    """A page with a blank for every tag, comment, script, style and menu.

    The page is read once from left to right; what is never closed counts as a plain tag.
    """
    parts, at, unclosed = [], 0, set()
    while tag := TAG.search(page, at):
        kind, end = tag.lastindex, None
        if kind and kind not in unclosed:
            end = ENDS[kind - 1].search(page, tag.end())
            if not end:
                unclosed.add(kind)
        after = end.end() if end else page.find(">", tag.start()) + 1
        if not after:
            break
        parts.append(page[at:tag.start()])
        at = after
    return " ".join([*parts, page[at:]])


def page_text(page: str) -> str:
    """The visible text of a page, without menus and scripts."""
    return html.unescape(without_markup(page))


def page_evidence(pages: DataFrame) -> DataFrame:
    """Adds to pages (``url``, ``html``) what they declare and where they come from."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z]+://([^/:?#]+)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")),
                                r"(?i)<html[^>]*\blang\s*=\s*[\"']?([A-Za-z]{2,3})", 1)
    return pages.select("page_id", "html", host.alias("host"), F.lower(declared).alias("declared"),
                        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))


def add(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda x, y: x + y)


def shares(evidence: Column) -> Column:
    """Log-likelihoods as probabilities that add up to 1."""
    top = F.array_max(evidence)
    raised = F.transform(evidence, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def sums(rows: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Summed probabilities of every group, in one array ``n``."""
    return (rows.groupBy(*keys).agg(*[F.sum(F.get("share", F.lit(k))).alias(f"n{k}")
                                      for k in range(size)])
            .select(*keys, F.array(*[f"n{k}" for k in range(size)]).alias("n")))


def smoothed(own: Column, wider: Column, weight: float) -> Column:
    """Chances from summed probabilities and ``weight`` pages of the wider level's chances."""
    total = F.aggregate(own, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(own, wider, lambda n, p: (n + weight * p) / (total + weight))


def host_priors(rows: DataFrame, size: int) -> DataFrame:
    """Chances of every language on each host, smoothed by its domain, suffix and all pages."""
    hosts = saved(sums(rows, ["suffix", "domain", "host"], size), "hosts").withColumnRenamed(
        "n", "host_n")
    level = hosts.withColumn("share", F.col("host_n"))
    everywhere = sums(level, [], size).select(F.col("n").alias("all_n"))
    even = F.array(*[F.lit(1.0 / size)] * size)
    suffixes = (sums(level, ["suffix"], size).crossJoin(F.broadcast(everywhere))
                .select("suffix", smoothed(F.col("n"), smoothed(F.col("all_n"), even, PRIOR_PAGES),
                                           PRIOR_PAGES).alias("suffix_p")))
    domains = (sums(level, ["suffix", "domain"], size).join(suffixes, "suffix")
               .select("suffix", "domain",
                       smoothed(F.col("n"), F.col("suffix_p"), PRIOR_PAGES).alias("domain_p")))
    return (hosts.join(domains, ["suffix", "domain"])
            .select("suffix", "domain", "host",
                    smoothed(F.col("host_n"), F.col("domain_p"), PRIOR_PAGES).alias("prior")))


def declared_chances(rows: DataFrame, languages: tuple[str, ...]) -> DataFrame:
    """For every declared language, how likely it is declared in each true language.

    Learned from the texts themselves. Until pages speak against it, a declaration is taken
    to be right nine times in ten.
    """
    size = len(languages)
    counts = sums(rows, ["declared"], size)
    totals = sums(counts.withColumn("share", F.col("n")), [], size).select(
        F.col("n").alias("total"))
    chance = F.array(*[(F.get("n", F.lit(k)) + DECLARED_PAGES * F.when(
        F.col("declared") == language, 0.9).otherwise(0.1 / size))
        / (F.get("total", F.lit(k)) + DECLARED_PAGES) for k, language in enumerate(languages)])
    return (counts.crossJoin(F.broadcast(totals))
            .select("declared", F.when(F.col("declared") == "", F.array(*[F.lit(1.0)] * size))
                    .otherwise(chance).alias("said")))


def fuse(rows: DataFrame, languages: tuple[str, ...], kept: list[str]) -> DataFrame:
    """``language``, ``confidence`` and ``rejected`` from text, declaration and host.

    ``rows`` has ``evidence`` (of the text), ``declared``, ``host``, ``domain`` and
    ``suffix``, none of them NULL. Columns in ``kept`` are passed on.
    """
    size = len(languages)
    shared = rows.select("declared", "suffix", "domain", "host",
                         shares(F.col("evidence")).alias("share"))
    priors = saved(host_priors(shared, size), "priors")
    said = saved(declared_chances(shared, languages), "declared")
    fused = add(F.col("evidence"), F.zip_with(
        "prior", "said", lambda prior, chance: F.log(prior) + F.log(chance)))
    judged = (rows.join(priors, ["suffix", "domain", "host"]).join(said, "declared")
              .withColumn("chances", shares(fused))
              .withColumn("confidence", F.array_max("chances")))
    names = F.array(*map(F.lit, languages))
    language = F.get(names, (F.array_position("chances", F.col("confidence")) - 1).cast("int"))
    silent = F.forall("evidence", lambda x: x == 0)
    return judged.select(*kept, language.alias("language"), "confidence",
                         (silent | (language == UNKNOWN)).alias("rejected"))


def identify_pages(pages: DataFrame, model: LetterModel) -> DataFrame:
    """``page_id``, ``host``, ``declared``, ``language``, ``confidence`` and ``rejected``.

    One row per page. A page without url, declaration or text is judged by what it has; one
    without any letters is rejected.
    """
    described = page_evidence(pages)
    evidence = F.pandas_udf(lambda texts: texts.fillna("").map(
        lambda page: text_evidence(page_text(page), model)), "array<double>")
    rows = saved(described.withColumn("evidence", evidence("html")).drop("html"), "pages")
    return fuse(rows, model.languages, ["page_id", "host", "declared"])


def identify_documents(documents: DataFrame, model: LetterModel, id_column: str = "doc_id",
                       text_column: str = "text", declared_column: str = "lang",
                       host_column: str = "source") -> DataFrame:
    """``language``, ``confidence`` and ``rejected`` of every distinct ``doc_id`` and text.

    ``text_hash`` tells texts with the same id apart; it is the xxhash64 of the text.
    """
    evidence = F.pandas_udf(lambda texts: texts.fillna("").map(
        lambda text: text_evidence(text, model)), "array<double>")
    host = F.coalesce(F.col(host_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash"),
        F.lower(F.coalesce(F.col(declared_column), F.lit(""))).alias("declared"),
        host.alias("host"), host.alias("domain"), F.lit("").alias("suffix"),
        evidence(F.col(text_column)).alias("evidence"))
    return fuse(saved(rows, "texts"), model.languages, ["doc_id", "text_hash"])


def keep_identified(documents: DataFrame, model: LetterModel) -> DataFrame:
    """The documents whose language is recognised, with all their columns."""
    rejected = (identify_documents(documents, model).filter("rejected")
                .select("doc_id", "text_hash").distinct())
    rejected = saved(rejected, "rejected")
    same = (documents["doc_id"].eqNullSafe(rejected["doc_id"])
            & (F.xxhash64(documents["text"]) == rejected["text_hash"]))
    return documents.join(rejected, same, "left_anti")
