"""The corpus operators on small made-up tables, against brute-force versions, libraries and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from staylake.llm import bpe, decontamination, jobs, language_id, license_scan
from staylake.llm import quality_rules, simhash, substring_dedup, token_counts, warc

WORDS = "a b the of and one two three Four FIVE größe été x1 , . naïve".split()
SCHEMA = "doc_id long, text string, score string, fingerprint string"


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    """Random texts with shared passages, copies, blanks and one very long text."""
    draw = random.Random(seed)
    passage = " ".join(draw.choices(WORDS, k=40))
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 3000]
    while len(texts) < n:
        text = draw.choice([" ", "\n", "  "]).join(draw.choices(WORDS, k=draw.randint(1, 80)))
        texts.append(draw.choice([text, text + "\n" + passage, passage[draw.randint(0, 60) :] + " " + text, draw.choice(texts)]))
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Texts under odd ids: NULL ones, repeated ones and whole repeated rows; other columns' names clash with results."""
    texts = made_up_texts(1)
    rows = [(i if i % 17 else None, t, "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[5:9] + [(7, "another text with the id seven", "own", "own")], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def order(doc_id):
    return float("inf") if doc_id is None else doc_id


def test_repeated_passages_equal_brute_force(docs, none):
    window = 20
    rows = [(order(r.doc_id), (r.text or "").encode().split()) for r in docs.collect()]
    first: dict[tuple, tuple] = {}
    for doc_id, words in rows:
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, (float("inf"), i)), (doc_id, i))
    expected = []
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < (doc_id, i):
                gone |= set(range(i, i + window))
        expected.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    found = substring_dedup.remove_repeated_passages(docs, window=window)
    got = [(order(r.doc_id), r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in found.collect()]
    assert sorted(got) == sorted(expected) and sum(r[2] for r in got)
    assert found.columns == [*docs.columns, "n_words", "n_removed"]
    assert substring_dedup.remove_repeated_passages(none).count() == 0


def test_anchors_do_not_depend_on_the_place_of_a_passage():
    draw = random.Random(9)
    for _ in range(300):
        passage, before, after = (" ".join(str(draw.random()) for _ in range(20)) for _ in range(3))
        words, _ = substring_dedup._read([passage.encode(), f"{before} {passage} {after}".encode()])
        starts, anchors, _ = substring_dedup._anchors(words, 20)
        assert anchors[0] == anchors[starts == words.starts[1] + 20][0]


def test_window_hashes_depend_on_content_only():
    names = np.random.default_rng(3).integers(0, 2**63, 90, dtype=np.uint64)
    both = np.concatenate([names, names[10:60]])
    for window in (1, 2, 3, 7, 20, 33):
        hashes = substring_dedup._hashes(both, window, substring_dedup.MIX)
        assert len(hashes) == len(both) - window + 1
        assert hashes[90] == hashes[10] and len(set(hashes[: 90 - window])) == 90 - window


def fingerprint(text: str | None) -> int:
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicates_equal_brute_force(docs, none):
    rows = [(r.doc_id, fingerprint(r.text)) for r in docs.collect()]
    group = {f: f for _, f in rows}
    for _ in group:
        group = {f: min(g for o, g in group.items() if (o ^ f).bit_count() <= 2) for f in group}
    least = {g: min((d for d, f in rows if group[f] == g and d is not None), default=None) for g in set(group.values())}
    expected = sorted((order(d), f, order(least[group[f]])) for d, f in rows)
    found = simhash.near_duplicates(simhash.add_fingerprints(docs)).collect()
    assert sorted((order(r.doc_id), r.fingerprint % 2**64, order(r.component_id)) for r in found) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(order(r.doc_id) for r in kept.collect()) == sorted(map(order, least.values()))
    assert simhash.drop_near_duplicates(none).count() == 0


def test_links_are_found_for_every_pair_of_bits(spark):
    base = 0x0123456789ABCDEF
    near = [base ^ (1 << a) ^ (1 << b) for a, b in [(0, 1), (0, 63), (8, 9), (31, 32), (40, 55)]]
    rows = [(i, simhash._signed(v)) for i, v in enumerate([base, *near, base ^ 0xFF00FF])]
    found = simhash.group_fingerprints(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert sorted(r.component_id for r in found) == [0] * 6 + [6]


def test_test_passages_equal_brute_force(spark, docs, none):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    texts = [r.text for r in docs.collect()]
    items = [(1, texts[-3]), (2, "two; three"), (10, texts[20]), (3, None), (4, "..."), (None, "naïve été"), (2, "Two three")]
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i : i + 13]), set()).add(item)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_test_passages(docs, benchmark)
    for row in found.collect():
        w, hit, ids = words(row.text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if met := windows.get(tuple(w[i : i + size])):
                    hit |= set(range(i, i + size))
                    ids |= met
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(str(i) for i in ids if i is not None))
        assert row.contaminated == (bool(hit) and 20 * len(hit) >= len(w))
        assert [x for s in row.spans for x in words(row.text[s.start : s.end])] == [w[i] for i in sorted(hit)]
    assert decontamination.find_test_passages(none, benchmark).count() == 0
    assert not decontamination.find_test_passages(docs, benchmark.limit(0)).where("n_hit > 0").count()


def test_encoding_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file(jobs.WORD_TOKENIZER)
    library, source = Tokenizer.from_file(path), bpe.read_tokenizer(spark, path)
    own = bpe.WordTokenizer(source)
    draw = random.Random(5)
    letters = "aAbc İIıΣςσß\x1c\x85​\t\n'sS’é́ﬁǅ中१½²_%&$<|>👩‍👧ẞ0123\x00"
    texts = ["".join(draw.choices(letters, k=draw.randint(0, 40))) for _ in range(3000)]
    texts += ["a<|endoftext|>b", "x" * 3000 + "y" * 999, "%" * 5000]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert own.encode(text).tolist() == ids
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)
    for row in bpe.decode(bpe.encode(docs, source), source).collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.decoded == library.decode(row.ids, skip_special_tokens=False)


def test_languages_are_learned_from_text(spark, none):
    draw = random.Random(2)
    speech = {"xx": ["ka", "ko", "ku", "ki"], "yy": ["sch", "ung", "ein", "er"], "zz": ["ção", "lh", "ões", "a"]}
    say = lambda lang, n: " ".join("".join(draw.choices(speech[lang], k=3)) for _ in range(n))
    sample = [(lang, say(lang, 40).encode()) for lang in speech for _ in range(40)]
    model = language_id.train(sample, steps=200)
    rows = [(lang, say(lang, draw.choice([5, 50, 3000]))) for lang in speech for _ in range(20)]
    found = language_id.identify_languages(spark.createDataFrame(rows, "lang string, text string"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.95 and all(0 <= r.score <= 1 for r in found)
    empty = spark.createDataFrame([(None,), ("",), ("12 !?",)], "text string")
    assert {r.lang_pred for r in language_id.identify_languages(empty, model).collect()} == {"und"}
    untrained = language_id.train(language_id.sample_labelled(none, "text", "score", 10))
    assert {r.lang_pred for r in language_id.identify_languages(empty, untrained).collect()} == {"und"}


def test_statistics_and_rules(docs, none):
    for row in quality_rules.add_statistics(docs).collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, run in enumerate(runs) if runs.count(run) > 1 for j in range(i, i + 3)} if len(runs) < 500 else set(range(len(words)))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_dup_lines, row.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
    assert quality_rules.add_statistics(none).count() == 0
    draw = random.Random(4)
    rows = [{m: draw.random() for m in quality_rules.MEASURES} for _ in range(3000)]
    rule = lambda r: r["n_symbols / n_words"] > 0.7 and r["words"] <= 0.5 or r["n_capitals / word_chars"] > 0.9
    rules = quality_rules.learn_rules([r | {"poor": rule(r)} for r in rows])
    values = {m: np.array([r[m] for r in rows]) for m in quality_rules.MEASURES}
    found = np.any([quality_rules._covered(r, values, len(rows)) for r in rules], axis=0)
    assert np.mean(found == [rule(r) for r in rows]) > 0.97
    assert quality_rules.learn_rules([]) == []


def test_archives_round_trip(spark, scratch_dir):
    rows = [("http://a/1", "urn:1", None, b"<p>x</p>" * 400), ("http://a/2", "urn:2", "urn:1", b"<p>x</p>" * 400), (None, "urn:3", None, None)]
    records = spark.createDataFrame(rows, "uri string, record_id string, refers_to string, payload binary").coalesce(1)
    for name, dictionary in (("plain", b""), ("trained", b"HTTP/1.1 200 OK <p>x</p>" * 40)):
        warc.write_archives(records, f"{scratch_dir}/{name}", dictionary, "2021-01-01T00:00:00Z")
        found = {r.record_id: r for r in warc.read_archives(spark, f"{scratch_dir}/{name}").collect()}
        assert {k: r.record_type for k, r in found.items()} == {"urn:1": "response", "urn:2": "revisit", "urn:3": "response"}
        assert found["urn:1"].payload == rows[0][3] and found["urn:2"].payload is None and found["urn:3"].payload == b""
        assert found["urn:2"].payload_bytes == 3200 and found["urn:2"].payload_digest == hashlib.sha1(rows[0][3]).hexdigest()
        assert found["urn:2"].refers_to == "urn:1"


def test_archives_stay_small(spark, scratch_dir):
    pages = {f"urn:{i}": random.Random(i).randbytes(3000) for i in range(50)}
    records = spark.createDataFrame([("http://a", k, None, v) for k, v in pages.items()], "uri string, record_id string, refers_to string, payload binary")
    warc.write_archives(records.coalesce(1), f"{scratch_dir}/small", b"", "2021-01-01T00:00:00Z", archive_bytes=20_000)
    sizes = [r.length for r in spark.read.format("binaryFile").load(f"{scratch_dir}/small").select("length").collect()]
    assert len(sizes) == 8 and max(sizes) < 24_000
    assert {r.record_id: r.payload for r in warc.read_archives(spark, f"{scratch_dir}/small").collect()} == pages
    warc.write_archives(records.limit(0), f"{scratch_dir}/none", b"", "2021-01-01T00:00:00Z")
    assert warc.read_archives(spark, f"{scratch_dir}/none").isEmpty()


def test_broken_archives_are_rejected():
    record = warc._record("http://a", "urn:1", None, b"payload", "2021-01-01T00:00:00Z")
    assert warc._parse(record)[-1] == b"payload"
    for broken in (record[:-5], record.replace(b"WARC/1.1", b"HTTP/1.1"), record.replace(b"payload", b"pAyload")):
        with pytest.raises(warc.BadArchive):
            warc._parse(broken)
    frame = warc.zstandard.compress(record)
    assert list(warc._frames(frame + frame)) == [record, record]
    with pytest.raises(warc.BadArchive):
        list(warc._frames(frame[:-3]))


def test_licence_notices(spark, none):
    filler = " ".join(f"word{i}" for i in range(300))
    texts = [f"{filler[: 7 * i]} {notice} {filler}" for i, notices in enumerate(license_scan.NOTICES.values()) for notice in notices]
    changed = license_scan.NOTICES["GPL-3.0"][1].replace("any later version", "every later version")
    docs = spark.createDataFrame(list(enumerate([*texts, changed, filler, "", None])), "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(docs).collect()}
    names = [name for name, notices in license_scan.NOTICES.items() for _ in notices]
    assert {(i, name) for i, name in enumerate([*names, "GPL-3.0"])} <= found
    assert max(i for i, _ in found) == len(texts)
    assert license_scan.find_notices(none).count() == 0


def test_licences_of_nearly_the_same_wording(spark):
    notices = license_scan.NOTICES
    names = ["AGPL-3.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0"]
    texts = [(name, notice) for name in names for notice in notices[name]]
    opening, second, third = (notices[name][0] for name in ("LicenseRef-BSD", "BSD-2-Clause", "BSD-3-Clause"))
    texts += [("BSD-2-Clause", f"{opening}: {second} the copyright holders")]
    texts += [("BSD-3-Clause", f"{opening}: {second.replace('THIS SOFTWARE', f'Neither name may be {third}. THIS SOFTWARE')} the copyright holders")]
    docs = spark.createDataFrame([(i, f"Some words before. {text}") for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    found = {(r.doc_id, r.license) for r in license_scan.find_notices(docs).collect() if r.license != "LicenseRef-BSD"}
    assert found == {(i, name) for i, (name, _) in enumerate(texts)}


def test_common_wordings_of_licences(spark):
    stated = [
        ("Apache-2.0", "Licensed under the Apache License 2.0."),
        ("MIT", "This package is licensed under the MIT license"),
        ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
        ("EPL-2.0", "made available under the Eclipse Public License 2.0"),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("MIT", "// SPDX-License-Identifier: MIT"),
        ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0 */"),
        ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only."),
    ]
    both = "SPDX-License-Identifier: (Zlib OR LGPL-2.1+)\nand more text"
    rows = [*enumerate(text for _, text in stated), (100, both), (101, "the SPDX-License-Identifier: is empty here?")]
    found = license_scan.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license) for r in found if r.doc_id < 101} == {*((i, name) for i, (name, _) in enumerate(stated)), (100, "Zlib"), (100, "LGPL-2.1")}


def test_changed_licence_notices_equal_brute_force(spark, monkeypatch):
    draw = random.Random(6)
    plain = lambda text: re.sub(r"[\W_]+", " ", text.lower()).split()
    shingles = lambda words: {tuple(words[i : i + 5]) for i in range(len(words) - 4)}
    notices = {f"{name} {n}": [text] for name, texts in license_scan.NOTICES.items() for n, text in enumerate(texts) if len(plain(text)) >= 12}
    rows, expected = [], set()
    for name, [notice] in notices.items():
        for _ in range(12):
            words = plain(notice)
            for _ in range(draw.randint(0, 2)):
                at = draw.randrange(len(words))
                words[at : at + draw.randint(0, 1)] = ["changed"]
            around = [[f"w{draw.randrange(10**9)}" for _ in range(draw.randint(0, 40))] for _ in range(2)]
            text = [*around[0], *words, *around[1]]
            expected |= {(len(rows), other) for other, [t] in notices.items() if len(shingles(plain(t)) & shingles(text)) >= 0.8 * len(shingles(plain(t)))}
            rows.append((len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert len(expected) > len(rows) / 3
    assert {(r.doc_id, r.license) for r in license_scan.find_notices(docs, notices, telling={}).collect()} == expected
    monkeypatch.setattr(license_scan, "MOST_NOTICES", 9)  # several groups
    assert {(r.doc_id, r.license) for r in license_scan.find_notices(docs, notices, telling={}).collect()} == expected


def test_short_licence_notices_are_never_missed(spark):
    draw = random.Random(4)
    words = lambda n: " ".join(f"w{draw.randrange(10**9)}" for _ in range(n))
    notices = {f"licence {i}": [words(5)] for i in range(100)}
    texts = [f"{words(draw.randint(4, 9))} {notice}. {words(9)}" for [notice] in notices.values() for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.find_notices(docs, notices)
    assert {tuple(r) for r in found.collect()} == {(i, f"licence {i // 30}", 1.0) for i in range(3000)}


def test_licence_notices_of_few_words(spark):
    texts = ["Some text. All rights\nreserved.", "(c) ALL RIGHTS RESERVED", "all rights reservedly", "Overall rights reserved", "CC0 1.0 Universal"]
    found = license_scan.find_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    reserved = "LicenseRef-All-Rights-Reserved"
    assert {tuple(r) for r in found.collect()} == {(0, reserved, 1.0), (1, reserved, 1.0), (4, "CC0-1.0", 1.0)}


def test_token_totals_count_each_batch_once(spark, scratch_dir):
    schema = "source string, lang string, tokenizer string, n_tokens long, sign int"
    came = spark.createDataFrame([("a", "en", "t", 5, 1), ("a", "en", "t", 7, 1), (None, None, "t", 1, 1)], schema)
    revised = spark.createDataFrame([("a", "en", "t", 5, -1), ("a", "en", "t", 9, 1), (None, None, "t", 1, -1)], schema)
    applied = [token_counts.apply_changes(f"{scratch_dir}/totals", name, b) for name, b in (("1", came), ("2", revised), ("2", revised), ("1", came))]
    assert applied == [True, True, False, False]
    assert [tuple(r) for r in token_counts.read_totals(spark, f"{scratch_dir}/totals").collect()] == [("a", "en", "t", 2, 16)]


def test_merged_token_totals_stay_the_same(spark, scratch_dir):
    schema = "source string, lang string, tokenizer string, n_tokens long, sign int"
    batch = lambda n, sign=1: spark.createDataFrame([("a", "en", "t", n, sign), (None, "en", "t", None, sign)], schema)
    totals = lambda: sorted((tuple(r) for r in token_counts.read_totals(spark, scratch_dir).collect()), key=str)
    for n in range(4):
        token_counts.apply_changes(scratch_dir, f"batch {n}", batch(10**n))
    before = totals()
    assert sorted(before, key=str) == sorted([("a", "en", "t", 4, 1111), (None, "en", "t", 4, 0)], key=str)
    # A merge that stopped before it was complete.
    spark.createDataFrame([("a", "en", "t", 9, 9, "stopped")], "source string, lang string, tokenizer string, n_docs long, n_tokens long, attempt string").write.parquet(f"{scratch_dir}/merged-1/totals")
    assert totals() == before
    for _ in range(2):
        token_counts.merge_batches(spark, scratch_dir)
        assert totals() == before
    read = token_counts.read_totals(spark, scratch_dir).inputFiles()
    assert read and all("/merged-2/" in f for f in read)
    assert not token_counts.apply_changes(scratch_dir, "batch 2", batch(100))
    assert token_counts.apply_changes(scratch_dir, "batch 4", batch(1000, -1))
    assert ("a", "en", "t", 3, 111) in totals()


def test_held_out_accuracy(spark, data_root):
    found = jobs.document_languages(spark, f"{data_root}/sf0.01").where("held_out AND lang_pred != 'und'")
    truth = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").where("lang IS NOT NULL").select("doc_id", "lang")
    assert found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_tokenizer_folder_is_a_parameter():
    assert jobs.tokenizer_file("x.json", "/some/folder") == os.path.join("/some/folder", "x.json")
