"""Scans for credentials: one automaton, compiled from all rules, finds every match."""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickweave.llm.automaton import Automaton, StartFinder, compile_rules, scan
from tickweave.llm.batches import map_texts


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    The automaton holds the whole ``pattern``. Its matches are taken from left to right without
    overlaps, each as long as possible, and those whose ``group`` is shorter than ``least``
    bytes are dropped. A pattern ends in fixed text or in one repeated class of characters.
    """

    kind: str
    pattern: str
    least: int
    group: int = 0


# "password", "passwd", "secret", "token", "apikey" or "api_key", in either case.
KEYWORDS = ("([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"
            "|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])")
ASSIGN = KEYWORDS + r"""["']?\x20*[:=]\x20*["']?"""

BASE_RULES = (
    Rule("assign", ASSIGN + r"([A-Za-z0-9+/_.=-]+)", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{6,}", 16),  # six keep common words out and the automaton small
)
# Public prefixes of credentials that services issue, and private keys in PEM form.
ISSUED_RULES = (
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abeprs]-[A-Za-z0-9-]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", r"sk_live_[A-Za-z0-9]+", 32),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN\x20([A-Z]+\x20)*PRIVATE\x20KEY-----", 1),
)
RULES = BASE_RULES + ISSUED_RULES


@functools.cache
def rule_automaton(rules: tuple[Rule, ...]) -> Automaton:
    return compile_rules([rule.pattern for rule in rules])


@functools.cache
def start_finder(rule: Rule) -> StartFinder:
    return StartFinder(rule.pattern)


@functools.cache
def groups_of(rule: Rule) -> re.Pattern[bytes]:
    return re.compile(rule.pattern.encode())


def matches(rule: Rule, data: bytes, last: np.ndarray) -> Iterator[tuple[int, int]]:
    """Starts and ends of a rule's matches, given all last bytes that the automaton reports.

    A match goes on to the end of a run of such bytes. It begins at the first possible place
    after the match before it, dropped ones included.
    """
    ends = last[np.append(np.diff(last) != 1, True)] + 1 if len(last) else last
    free = 0
    for end in ends.tolist():
        start = start_finder(rule).leftmost(data, free, end)
        if start is None:
            continue
        free = end
        length = end - start
        if rule.group:
            low, high = groups_of(rule).fullmatch(data, start, end).span(rule.group)
            length = high - low
        if length >= rule.least:
            yield start, end


def find_spans(texts: list[str], rules: tuple[Rule, ...], automaton: Automaton
               ) -> list[list[tuple[int, int, int]]]:
    """``(start, rule number, end)`` of every secret in each text, in code points, in order."""
    encoded = [text.encode() for text in texts]
    data = b"\n".join(encoded) + b"\n"
    borders = np.cumsum([len(text) + 1 for text in encoded])
    codes = np.frombuffer(data, np.uint8)
    last, bits = scan(automaton, codes)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for number, rule in enumerate(rules):
        for start, end in matches(rule, data, last[bits >> number & 1 == 1]):
            text = int(np.searchsorted(borders, start, side="right"))
            found[text].append((start, number, end))
    for text, spans in enumerate(found):
        if spans:
            begin = int(borders[text]) - len(encoded[text]) - 1
            # Bytes 10xxxxxx continue a character, so the others count code points.
            points = np.cumsum((codes[begin:int(borders[text])] & 0xC0) != 0x80)
            found[text] = sorted((int(points[start - begin]) - 1, number,
                                  int(points[end - begin]) - 1) for start, number, end in spans)
    return found


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document with its secrets: ``doc_id``, ``spans`` and ``kinds``.

    ``spans`` has ``kind:start:end`` joined by commas, ordered by start and then by the order
    of the rules; positions are code points, ends exclusive. Documents without secrets, and
    NULL or empty texts, have an empty string. ``kinds`` counts matches in the rules' order.
    """
    automaton = rule_automaton(rules)

    def work(ids: list, texts: list[str]) -> dict:
        found = find_spans(texts, rules, automaton)
        return {"doc_id": ids,
                "kinds": [[sum(n == k for _, n, _ in spans) for k in range(len(rules))]
                          for spans in found],
                "spans": [span_list(spans, [rule.kind for rule in rules]) for spans in found]}

    return map_texts(documents, work, "doc_id long, kinds array<long>, spans string",
                     id_column, text_column)


def span_list(spans: list[tuple[int, int, int]], kinds: list[str]) -> str:
    return ",".join(f"{kinds[number]}:{start}:{end}" for start, number, end in spans)


def base_span_digest(spans: str, kinds: tuple[str, ...]) -> F.Column:
    """SHA-256 of those entries of a span list whose kind is named."""
    entries = F.filter(F.split(spans, ","),
                       lambda entry: F.substring_index(entry, ":", 1).isin(*kinds))
    return F.sha2(F.concat_ws(",", entries), 256)
