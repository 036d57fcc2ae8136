"""Finds and masks personal data: fixed patterns, and a tagger for other ways of writing it."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from tickweave.llm.batches import in_blocks, map_texts
from tickweave.llm.secrets import span_list
from tickweave.llm.tagger import EDGES, Tagger, train_tagger

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)

# The labelled table that the tagger learns from. Every name and number is made up.
# <kind words> marks personal data.
LABELLED = """
Write to <email anna.berg@example.org> before Friday .
Mail <email j_smith(at)example.com> for details
contact: <email sales[at]example[dot]net>
Her address is <email mara.diaz(at)example(dot)org>, not the old one.
Send it to <email bob+news@mail.example.com>.
<email info@example.de> oder <email hilfe(at)example.de>
Meet me at noon at the bridge
We met (at) the station
Call <phone +49 30 5550 1234> tomorrow
phone <phone (017) 555-7713>
Tel. <phone 030 555 01 234>
Ring <phone 555-010-7788> after six.
<phone (212) 555-0143> is the office
reach us on <phone 0044 20 5550 1234> or by post
Fax <phone +1 (646) 555-0110>, room 12
Telefon: <phone 0171/5550123>
Llame al <phone 91 555 01 23> hoy
Appelez le <phone 01.55.50.12.34> demain
server <ip 192.168.10.24> is down
from <ip 10.0.0.7> to <ip 10.0.0.9>
host <ip 172.16.254.1>:
ping <ip 8.8.4.4>
Pay with <card 4111 1111 1111 1111> please
card <card 5500-0000-0000-0004>,
Karte <card 4012888888881881> läuft ab
number <card 3400 000000 00009> expires 12/29
<card 6011.0000.0000.0004> was charged 20 euros
In 1999 they sold 250 cars
the year 2024 was warm
On 2024-05-17 we opened 3 shops
at 10:30 on 17.05.2024
version 4.1.2 of Spark 3.5
chapter 12 , page 345
It cost 1,250.00 dollars in total
order 88231 shipped on 12/05/2023
between 1914 - 1918 many left
room 12 - 14 and 16
score 3-2 after 90 minutes
ISBN 978-3-16-148410-0 is a book
about 12000 people and 450 dogs
12345 steps in 60 minutes
see section 4.2 or table 7.1
from 2001 2002 2003 2004 to 2005
Nothing to see here , move along !
The quick brown fox jumps over the lazy dog .
Das ist ein schöner Tag für alle .
La maison est à côté de l'école .
El niño come pan en la cocina .
"""
MARKED = re.compile(r"<(email|ip|card|phone) ([^>]*)>")

# Local parts of mail addresses are read backwards from "@": see find_emails.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits, so the look-behind only saves time.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"\S+")
LETTER = re.compile(r"[^\W\d_]")
# Every word of personal data has a digit or an "at" sign, written as such or in brackets.
TELLING = re.compile(r"[0-9@]|[(\[]at[)\]]", re.I)
MASKED_MAIL = re.compile(r"[^\s@]+(@|[(\[]at[)\]])[^\s@]+(\.|[(\[]dot[)\]])[A-Za-z]{2,}", re.I)

Span = tuple[int, int, int]


@functools.cache
def shape_tagger() -> Tagger:
    """The tagger trained on the labelled table above."""
    return train_tagger(labelled_rows(LABELLED), LABELS)


def labelled_rows(table: str) -> list[tuple[list[str], list[str]]]:
    """Words and labels of every line of a table with ``<kind words>`` marks."""
    rows = []
    for line in table.strip().split("\n"):
        words, labels, at = [], [], 0
        for mark in [*MARKED.finditer(line), None]:
            plain = line[at:mark.start() if mark else len(line)].split()
            words += plain
            labels += ["other"] * len(plain)
            if mark:
                words += mark[2].split()
                labels += [mark[1]] * len(mark[2].split())
                at = mark.end()
        rows.append((words, labels))
    return rows


def digits_of(text: str) -> str:
    return "".join(letter for letter in text if "0" <= letter <= "9")


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def is_card(text: str) -> bool:
    digits = digits_of(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
               for part in text.split("."))


def is_phone(text: str) -> bool:
    return 9 <= len(digits_of(text)) <= 15


def find_emails(text: str) -> list[tuple[int, int]]:
    """Spans of mail addresses from left to right, in time linear in the text."""
    found, last = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        if domain:
            last = domain.end()
            found.append((start, last))
        at = text.find("@", max(at + 1, last))
    return found


def fixed_spans(text: str) -> list[Span]:
    """``(start, kind number, end)`` of personal data in its usual written forms."""
    spans = [(start, 0, end) for start, end in find_emails(text)]
    for kind, pattern, holds in ((1, ADDRESS, is_address), (2, CARD, is_card),
                                 (3, PHONE, is_phone)):
        spans += [(match.start(), kind, match.end()) for match in pattern.finditer(text)
                  if holds(match[0])]
    return sorted(spans)


# What a tagged span must satisfy, so that dates or prices never pass as personal data.
HOLDS = (lambda text: MASKED_MAIL.fullmatch(text) is not None,
         lambda text: text.count(".") == 3 and len(digits_of(text)) == len(text) - 3
         and is_address(text),
         lambda text: is_card(text) and not LETTER.search(text),
         lambda text: is_phone(text) and not LETTER.search(text))


class PersonalDataFinder:
    """Tags whole texts; words without a digit or "at" sign always count as outside."""

    KEPT_WORDS = 100_000

    def __init__(self, tagger: Tagger):
        self.tagger = tagger
        self.plain: set[str] = set()

    def doubtful(self, words: list[str]) -> list[int]:
        """Positions of words that may belong to personal data."""
        if len(self.plain) > self.KEPT_WORDS:
            self.plain = set()
        self.plain.update(word for word in set(words) - self.plain if not TELLING.search(word))
        plain = self.plain
        return [place for place, word in enumerate(words) if word not in plain]

    def find(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """Spans in fixed forms, and all spans, for every text."""
        runs, owners = [], []
        for number, text in enumerate(texts):
            words = text.split()
            doubtful = self.doubtful(words)
            if not doubtful:
                continue
            places = [match.span() for match in WORD.finditer(text)]
            run: list[int] = []
            for place in doubtful:
                if run and place != run[-1] + 1:
                    runs.append([(words[k], *places[k]) for k in run])
                    owners.append(number)
                    run = []
                run.append(place)
            runs.append([(words[k], *places[k]) for k in run])
            owners.append(number)
        labels = self.tagger.decode([[self.tagger.emission(word) for word, _, _ in run]
                                     for run in runs])
        tagged: dict[int, list[Span]] = {}
        for run, owner, marks in zip(runs, owners, labels):
            start = 0
            for place in range(1, len(run) + 1):
                if place < len(run) and marks[place] == marks[start]:
                    continue
                if marks[start]:
                    tagged.setdefault(owner, []).append(
                        (run[start][1], int(marks[start]) - 1, run[place - 1][2]))
                start = place
        found = []
        for number, text in enumerate(texts):
            fixed = fixed_spans(text)
            more = [span for span in map(functools.partial(trimmed, text),
                                         tagged.get(number, []))
                    if HOLDS[span[1]](text[span[0]:span[2]])
                    and not any(span[0] < end and start < span[2] for start, _, end in fixed)]
            found.append((fixed, sorted(fixed + more)))
        return found


def trimmed(text: str, span: Span) -> Span:
    """The span without punctuation at its edges."""
    start, kind, end = span
    while start < end and text[start] in EDGES:
        start += 1
    while end > start and text[end - 1] in EDGES:
        end -= 1
    return start, kind, end


@functools.cache
def finder() -> PersonalDataFinder:
    return PersonalDataFinder(shape_tagger())


def find_personal_data(documents: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """One row per document: counts of the fixed forms and ``kind:start:end`` span lists.

    ``base_spans`` holds mail and network addresses, card and phone numbers in their fixed
    forms, ``spans`` also what the tagger adds. Positions are code points, ends exclusive,
    ordered by start and then kind. NULL and empty texts have empty lists.
    """

    def work(ids: list, texts: list[str]) -> dict:
        found = finder().find(texts)
        counts = {f"n_{kind}": [sum(k == number for _, k, _ in fixed) for fixed, _ in found]
                  for number, kind in enumerate(KINDS)}
        return {"doc_id": ids, **counts,
                "base_spans": [span_list(fixed, list(KINDS)) for fixed, _ in found],
                "spans": [span_list(spans, list(KINDS)) for _, spans in found]}

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return map_texts(documents, work, f"doc_id long, {counts}, base_spans string, spans string",
                     id_column, text_column)


def mask_text(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind, such as ``[EMAIL]``."""
    parts, last = [], 0
    for start, kind, end in spans:
        if start < last:  # overlaps the span before: the longer reach stays masked
            last = max(last, end)
            continue
        parts += [text[last:start], f"[{KINDS[kind].upper()}]"]
        last = end
    return "".join([*parts, text[last:]])


def mask_personal_data(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with personal data in the text replaced by its kind.

    Texts without personal data, NULL and empty ones included, stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in in_blocks(batches, text_column):
            texts = block.column(text_column).to_pylist()
            found = finder().find([text or "" for text in texts])
            masked = [text and mask_text(text, spans) for text, (_, spans) in zip(texts, found)]
            place = block.schema.get_field_index(text_column)
            yield block.set_column(place, block.schema.field(place),
                                   pa.array(masked, block.schema.field(place).type))

    return documents.mapInArrow(run, documents.schema)
