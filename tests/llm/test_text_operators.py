"""Text operators against plain versions of themselves. All texts here are made up."""

from __future__ import annotations

import dataclasses
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickweave.llm import (bpe, decontamination, languages, licences, personal_data, rans, secrets,
                           simhash, token_files, toxicity)

ODD_TEXTS = [None, "", " ", "\n\n", "a", "Straße ΣΑΣ İstanbul 日本語 🤖 don't", "x" * 30_000,
             "a b c d e f g " * 3_000, "same text here", "same text here",
             "<|endoftext|> token = 'abcdef0123456789' \x1c 　 end"]


def documents(spark, texts):
    rows = [(k, text, "clash") for k, text in enumerate(texts)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def vocabulary(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_bpe_equals_the_library(spark):
    library = vocabulary(bpe.VOCABULARY)
    found = bpe.encode_documents(documents(spark, ODD_TEXTS)).collect()
    assert len(found) == len(ODD_TEXTS) + 1
    for row in found:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        ids = library.encode(text, add_special_tokens=False).ids
        assert row.ids == " ".join(map(str, ids)) and row.n_tokens == len(ids)
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_round_trip(spark, scratch_dir):
    library = vocabulary(token_files.VOCABULARY)
    frame = documents(spark, ODD_TEXTS)
    token_files.write_token_files(frame, f"{scratch_dir}/tokens")
    rows = token_files.read_token_files(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    assert [row.doc_id for row in rows] == [None, *range(len(ODD_TEXTS))]
    start = 0
    for row in rows:
        text = "no id" if row.doc_id is None else ODD_TEXTS[row.doc_id] or ""
        ids = [*library.encode(text, add_special_tokens=False).ids, 0]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_repeated_words_are_looked_up_once():
    class Known(dict):
        asked = 0

        def __getitem__(self, word):
            Known.asked += 1
            return super().__getitem__(word)

        def get(self, word):
            Known.asked += 1
            return super().get(word)

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)
    encoder = token_files.WordEncoder(path)
    encoder.known = Known()
    texts = ["one two " * 1000 + "end", *[text or "" for text in ODD_TEXTS], "a\nb c", "\na b\n"]
    found = encoder.encode(texts)
    assert [np.frombuffer(ids, encoder.kind).tolist() for ids in found] == [
        vocabulary(token_files.VOCABULARY).encode(text, add_special_tokens=False).ids
        for text in texts]
    assert Known.asked < 200


def test_blocks_decode_from_any_checkpoint_and_notice_damage():
    symbols = np.random.default_rng(1).zipf(1.5, 1_300_000) % 300
    table = rans.FrequencyTable.of(np.bincount(symbols, minlength=300))
    block = rans.encode_block(symbols, table)
    step = rans.CHECKPOINT_STEPS * rans.LANES
    assert (rans.decode_block(block, table) == symbols).all()
    assert (rans.decode_section(block, table, 1) == symbols[step:2 * step]).all()
    damaged = block[:-5] + bytes([block[-5] ^ 1]) + block[-4:]
    with pytest.raises(ValueError):
        rans.decode_block(damaged, table)


def test_secrets_equal_plain_expressions(spark):
    random = np.random.default_rng(2)
    parts = ["token", "=", " ", '"', ":", "passwd", "AKIA", "api_key", "é", "\n", "a1b2c3",
             "ABCDEF12", "0123456789abcdef", "x", ".", "日"]
    texts = ODD_TEXTS + ["".join(random.choice(parts, 40)) for _ in range(300)]
    plain = [re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                        r"([A-Za-z0-9+/_.=-]+)", re.A),
             re.compile("(AKIA[A-Z0-9]+)"), re.compile("([0-9a-f]+)")]
    for row in secrets.scan_secrets(documents(spark, texts), secrets.BASE_RULES).collect():
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        spans = sorted((m.start(), k, m.end()) for k, pattern in enumerate(plain)
                       for m in pattern.finditer(text) if len(m[1]) >= (12, 18, 16)[k])
        kinds = [rule.kind for rule in secrets.BASE_RULES]
        assert row.spans == ",".join(f"{kinds[k]}:{a}:{b}" for a, k, b in spans)


def test_every_rule_of_the_automaton_equals_its_plain_expression():
    random = np.random.default_rng(4)
    # Made-up pieces of credentials.
    parts = ["token", "=", " ", ":", "secret", "AKIA", "é", "\n", "eyJab", ".", "ghp_", "xoxb-",
             "AIza", "sk_live_", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", "0123456789abcdef",
             "abcdefghijklmnopqrstuv0123", "ABCDEFGHIJKLMNOPQRS123"]
    texts = ["".join(random.choice(parts, 40)) for _ in range(2000)]
    texts.append("(eyJ0123456789abcdef.eyJ0123456789abcdef.0123456789abcdef)")
    automaton = secrets.rule_automaton(secrets.RULES)
    found = secrets.find_spans(texts, secrets.RULES, automaton)
    for text, spans in zip(texts, found):
        assert spans == sorted(
            (m.start(), k, m.end()) for k, rule in enumerate(secrets.RULES)
            for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least)
    assert {k for spans in found for _, k, _ in spans} == set(range(len(secrets.RULES)))
    # Without the automaton's ends there are no spans.
    blind = dataclasses.replace(automaton, found=automaton.found * 0)
    assert not any(secrets.find_spans(texts, secrets.RULES, blind))


def test_personal_data_in_fixed_and_other_forms(spark):
    texts = ODD_TEXTS + ["Mail ann@example.org, ring (017) 555-7713 or +49 30 5550 1234.",
                         "from 10.0.0.7 pay 4111 1111 1111 1111 on 2024-05-17 10:30"]
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(
        documents(spark, texts)).collect()}
    assert masked[len(texts) - 2] == "Mail [EMAIL], ring [PHONE] or [PHONE]."
    assert masked[len(texts) - 1] == "from [IP] pay [CARD] on 2024-05-17 10:30"
    assert [masked[k] for k in range(len(ODD_TEXTS) - 1)] == ODD_TEXTS[:-1]


def test_near_duplicates_equal_all_pairs(spark):
    random = np.random.default_rng(3)
    base = [f"w{k}" for k in random.integers(0, 5000, 400)]
    texts = list(ODD_TEXTS)
    for copy in range(80):
        words = list(base)
        words[copy % 400] = "changed"
        texts.append(" ".join(words))
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {row.doc_id: int(row.fingerprint, 16) for row in rows if row.doc_id is not None}
    group = {k: k for k in prints}
    for _ in range(len(prints)):
        new = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
               for a in prints}
        if new == group:
            break
        group = new
    assert {row.doc_id: row.component_id for row in rows if row.doc_id is not None} == group


def test_benchmark_items_are_found_word_for_word_and_changed(spark):
    random = np.random.default_rng(4)
    prose = [" ".join(f"v{k}" for k in random.integers(0, 20_000, 200)) for _ in range(60)]
    item = " ".join(f"q{k}" for k in range(40))
    changed = item.replace("q7 ", "so ").replace("q20 ", "")
    texts = ODD_TEXTS + prose + [f"{prose[0]} {item} {prose[1]}", f"{prose[2]} {changed}"]
    benchmark = spark.createDataFrame([(5, item), (6, None), (7, ""), (8, "other words")],
                                      "item_id long, text string")
    found = decontamination.find_contamination(documents(spark, texts), benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [
        (len(texts) - 2, 5), (len(texts) - 1, 5)]
    assert decontamination.find_contamination(documents(spark, texts),
                                              benchmark.limit(0)).count() == 0


def test_benchmark_items_are_found_however_often_they_were_copied(spark):
    random = np.random.default_rng(7)
    item = " ".join(f"q{k}" for k in range(20))
    benchmark = spark.createDataFrame([(5, item), (6, " ".join(f"v{k}" for k in range(900)))],
                                      "item_id long, text string")
    for copies, others in ((2, 1), (40, 60)):
        texts = [" ".join([*(f"v{k}" for k in random.integers(0, 20_000, 50)),
                           *[item] * (number < copies)]) for number in range(copies + others)]
        found = decontamination.find_contamination(documents(spark, texts), benchmark).collect()
        assert sorted((row.doc_id, row.item_id) for row in found) == [
            (number, 5) for number in range(copies)]


def test_licence_notices(spark):
    texts = ODD_TEXTS + ["We say: Released under the MIT License. Bye",
                         "This work is licensed under the GNU General Public License, version 3."]
    found = licences.scan_licences(documents(spark, texts)).collect()
    assert sorted((row.licence, texts[row.doc_id][row.start:row.end]) for row in found) == [
        ("GPL-3.0", texts[-1]), ("MIT", "Released under the MIT License.")]


def test_short_and_related_licence_notices(spark):
    affero = ("under the terms of the GNU Affero General Public License as published by the Free "
              "Software Foundation, either version 3 of the License, or (at your option) any "
              "later version")
    notices = {"All rights reserved.": "All-rights-reserved", "CC0 1.0 Universal": "CC0-1.0",
               "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", affero: "AGPL-3.0",
               affero.replace("Affero", "Lesser"): "LGPL-3.0"}
    texts = [f"Some words before it. {notice} And after" for notice in notices]
    texts += ["All rights reserved.", "they have all rights", "reserved. all"]
    found = licences.scan_licences(documents(spark, texts)).collect()
    assert sorted((row.doc_id, row.licence, texts[row.doc_id][row.start:row.end])
                  for row in found) == [
        *((k, name, notice) for k, (notice, name) in enumerate(notices.items())),
        (5, "All-rights-reserved", "All rights reserved.")]


def test_markup_is_dropped_as_by_one_expression():
    random = np.random.default_rng(6)
    plain = re.compile(r"(?is)<(script|style|nav)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")
    parts = ["<script>", "</SCRIPT >", "<nav a='b'>", "</nav>", "<!--", "-->", "<", ">", "text",
             "<style", "</style>", "<b>", "\n", " "]
    for _ in range(5000):
        page = "".join(random.choice(parts, random.integers(0, 14)))
        assert languages.without_markup(page) == plain.sub(" ", page)


def test_work_grows_with_the_text_on_hostile_input(spark):
    # Made up: scripts that are never closed, and one notice over and over.
    page = "<script> <!-- < " * 200_000
    assert len(languages.without_markup(page + ">")) < len(page)
    notice = "Released under the MIT License. "
    found = licences.scan_licences(documents(spark, [notice * 20_000]))
    assert found.filter("licence = 'MIT'").count() == 20_000


def test_toxicity_learns_and_undoes_disguises(spark):
    random = np.random.default_rng(5)
    texts = [" ".join(f"n{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in random.integers(0, 600, 60))
             + (" you moron" if number % 3 == 0 else "") for number in range(120)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(120)],
                                   "doc_id long, toxic int")
    model = toxicity.learn_model(documents(spark, texts), labels)
    tests = ODD_TEXTS + ["what a m0r0n you are", "what a mоron", "what a nice day"]
    found = {row.doc_id: row.predicted for row in toxicity.score_toxicity(
        documents(spark, tests), model).collect()}
    assert [found[len(tests) - k] for k in (3, 2, 1)] == [1, 1, 0] and found[0] == 0


def test_language_evidence(spark):
    english, german = "the house and the garden of the king ", "das haus und der garten des königs "
    rows = [(k, (english if k % 2 else german) * 5, "en" if k % 2 else "de", "s") for k in range(40)]
    rows += [(90, None, None, None), (91, "", "en", "s"), (92, "12 34 --", "de", "s"),
             (93, english, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    model = languages.learn_letters(frame)
    found = {row.doc_id: row for row in languages.identify_documents(frame, model).collect()}
    assert {found[k].language for k in range(0, 40, 2)} == {"de"} and found[93].language == "en"
    assert [k for k, row in sorted(found.items()) if row.rejected] == [90, 91, 92]
    kept = languages.keep_identified(frame, model)
    assert kept.columns == frame.columns and kept.filter("text = ''").count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(k, "the house and the garden of the king", "en") for k in range(2_000)]
    rows += [(5_000 + k, "talo ja kuninkaan puutarha", "fi") for k in range(2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert languages.learn_letters(frame, sample=50).languages == ("en", "fi", "und")


def test_digest_of_no_span_is_that_of_an_empty_text(spark):
    row = secrets.scan_secrets(documents(spark, [""])).select(
        secrets.base_span_digest("spans", ("hex",)).alias("digest")).first()
    assert row.digest == hashlib.sha256(b"").hexdigest()
