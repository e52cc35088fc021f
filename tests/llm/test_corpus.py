"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import hashlib
import os
import re
from collections import Counter
from math import comb
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from marketlens.llm import boosted_trees, licenses, quality_model, sharding, simple8b
from marketlens.llm.components import connected_components
from marketlens.llm.decontamination import find_contamination
from marketlens.llm.license_templates import NOTICES
from marketlens.llm.licenses import Scanner, align, find_notices
from marketlens.llm.mixing import fit_lengths, mix_sources, repeat_by_copies
from marketlens.llm.quality_model import fit_quality, score_quality
from marketlens.llm.quality_rules import judge_documents, measure_documents
from marketlens.llm.sharding import hypergeometric, partition_row, shuffle_into_shards, split_counts
from marketlens.llm.simhash import add_fingerprints, drop_near_duplicates, link_near_duplicates
from marketlens.llm.token_counts import count_tokens
from marketlens.llm.token_files import read_token_files, write_token_files
from marketlens.llm.warc import MAGIC, read_warc, write_warc

SCHEMA = "doc_id long, text string, source string, kept int, size int, __extra string"
WORDS = "ant bee cat dog eel fox gnu hen ibis jay kite lark mole newt owl pig quail rat seal toad".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    texts = [sentence(rng, n) for n in rng.integers(1, 90, 40)]
    texts += [None, "", " \n\t", "a", "AbÉ b.\nAbÉ b.\n", "ant bee " * 3000, texts[0], texts[0] + " x", "<|endoftext|> <|ENDOFTEXT|> it's 12.", "ADİ. dİ?! Éa."]
    made = [(i, t, [None, "a", "b"][i % 3], 1, 2, "x") for i, t in enumerate(texts)]
    return [*made, made[3], (None, texts[1], "a", 1, 2, "x"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "docs")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def test_quality_rules(docs, rows, empty):
    def expected(text):
        words = (text or "").split()
        runs = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if runs[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)

    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    got = judge_documents(measure_documents(docs))
    assert Counter(tuple(r) for r in got.select("doc_id", *names).collect()) == Counter((r[0], *expected(r[1])) for r in rows)
    assert got.where("kept and base_failed").count() == 0
    assert judge_documents(measure_documents(empty)).count() == 0


def test_hosts_that_mostly_fail_go_as_a_whole(spark):
    good = " ".join(f"w{i}" for i in range(30))
    made = [(i, "short" if i % 10 else good, "bad") for i in range(200)] + [(i, good, "fine") for i in range(200, 400)]
    got = judge_documents(measure_documents(spark.createDataFrame(made, "doc_id long, text string, source string")))
    assert {(r.source, r.kept) for r in got.collect()} == {("bad", False), ("fine", True)}


def test_benchmark_passages(spark, docs, rows, empty):
    rng = np.random.default_rng(7)
    items = [(1, rows[2][1]), (2, (rows[4][1] or "") + " " + sentence(rng, 9)), (3, "ant BEE ant"), (None, rows[5][1]), (5, None), (6, "!"), (10, rows[2][1])]
    runs = {}
    for item, text in items:
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            runs.setdefault(tuple(words[i : i + size]), set()).update([] if item is None else [str(item)])
    expected = Counter()
    for r in rows:
        words = re.findall(r"[0-9a-z\u0080-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        hit = [(i, n, runs[tuple(words[i : i + n])]) for n in {len(x) for x in runs} for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in runs]
        inside = {j for i, n, _ in hit for j in range(i, i + n)}
        expected[r[0], len(words), len(inside), tuple(sorted(set().union(*(x for *_, x in hit)))), bool(inside)] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert Counter((r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got) == expected
    assert find_contamination(docs, benchmark.where("false")).where("contaminated").count() == 0
    assert find_contamination(empty, benchmark).count() == 0


def test_near_duplicates(spark, docs, rows, empty):
    def simhash(text):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").split()
        runs = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashed = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashed) > len(hashed))

    got = add_fingerprints(docs).select("doc_id", "fingerprint").collect()
    assert Counter((r[0], r[1] % 2**64) for r in got) == Counter((r[0], simhash(r[1])) for r in rows)
    # Chains of fingerprints one to four bits apart, and their components by brute force.
    rng, prints = np.random.default_rng(1), []
    for start in rng.integers(-(2**63), 2**63, 30):
        for _ in range(12):
            start ^= np.int64(sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 5), replace=False)))
            prints.append(int(start))
    component = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if ((a ^ b) % 2**64).bit_count() <= 3 and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    linked = link_near_duplicates(spark.createDataFrame(list(enumerate(prints)), "doc_id long, fingerprint long"))
    assert {(r.doc_id, r.component_id) for r in linked.collect()} == set(enumerate(component))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == add_fingerprints(kept).select("fingerprint").distinct().count() < docs.count()
    assert drop_near_duplicates(empty).count() == 0


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    assert {tuple(r) for r in connected_components(links).collect()} == {*((i, 0) for i in range(41)), (100, 100), (101, 100)}


def test_shards(docs, rows, empty):
    got = shuffle_into_shards(docs, 5, blocks=2).collect()
    shards = [sorted(r.slot for r in got if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in shards) and max(map(len, shards)) - min(map(len, shards)) <= 1
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert shuffle_into_shards(empty, 5).count() == 0
    before, counts = np.array([0, 7, 7, 30, 41]), np.array([11, 10, 10, 10])
    matrix = np.stack([partition_row(p, before, counts, 3) for p in range(4)])
    assert (matrix.sum(axis=0) == counts).all() and (matrix.sum(axis=1) == np.diff(before)).all()


def test_draws_from_large_tables(monkeypatch):
    rng, rows = np.random.default_rng(4), 2 * 10**9
    drawn = [split_counts(rng, np.array([rows // 10, rows - rows // 10]), 3)[0] for _ in range(4000)]
    assert np.bincount(drawn, minlength=4) / 4000 == pytest.approx([0.729, 0.243, 0.027, 0.001], abs=0.03)
    counts = np.array([10**9, 0, 3 * 10**9, 5])
    drawn = np.array([split_counts(rng, counts, 10**9) for _ in range(1000)])
    assert (drawn.sum(axis=1) == 10**9).all() and (drawn >= 0).all() and (drawn <= counts).all()
    assert drawn[:, 0].std() == pytest.approx((10**9 * 0.25 * 0.75 * 0.75) ** 0.5, rel=0.1)
    # The same draws with a low limit, against exact probabilities.
    monkeypatch.setattr(sharding, "EXACT_ROWS", 20)
    monkeypatch.setattr(sharding, "FEW_ROWS", 2)
    for take in (5, 40, 75):
        drawn = np.bincount([hypergeometric(rng, 30, 50, take) for _ in range(20_000)], minlength=31) / 20_000
        exact = [comb(30, k) * comb(50, take - k) / comb(80, take) if k <= take else 0 for k in range(31)]
        assert drawn == pytest.approx(exact, abs=0.015)


def test_tokens(spark, docs, rows, empty, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    ids = [[*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 1] for r in rows]
    assert Counter((r.doc_id, r.n_tokens) for r in count_tokens(docs, path).collect()) == Counter((r[0], len(i) - 1) for r, i in zip(rows, ids, strict=True))
    write_token_files(docs, str(tmp_path / "files"), path, 1)
    got = sorted(read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, bytes(r.ids)) for r in got) == Counter((r[0], np.array(i, "<u4").tobytes()) for r, i in zip(rows, ids, strict=True))
    assert [r.start for r in got] == np.cumsum([0] + [r.n_tokens for r in got])[:-1].tolist()
    order = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert order == sorted(order)
    assert count_tokens(empty, path).count() == 0


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 1025, 5000])
@pytest.mark.parametrize("largest", [1, 300, 50_000, 2**60, 2**64 - 1])
def test_packing(n, largest):
    values = np.random.default_rng(n).integers(0, largest, n, dtype=np.uint64, endpoint=True)
    packed = simple8b.encode(values)
    assert (simple8b.decode(packed) == values).all()
    if n > 1024:
        assert (simple8b.decode(packed, 1, 2) == values[1024:2048]).all()


def test_mixture(docs, empty):
    mixed = mix_sources(docs.where("text is null or length(text) < 1000")).cache()
    got = mixed.collect()
    for source in (None, "a", "b"):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 100
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    assert repeat_by_copies(mixed).count() == sum(r.copies for r in got)
    assert mix_sources(empty).count() == 0
    lengths, counts = np.array([3, 50, 7, 11]), np.array([40, 9, 30, 20])
    for budget in (0, 1, 3, 500, 777, 5000):
        taken = fit_lengths(lengths, counts, budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert int(taken @ lengths) == {1: 0, 5000: int(counts @ lengths)}.get(budget, budget)


def test_quality_scores(spark, docs, empty):
    rng = np.random.default_rng(2)
    made = [(i, sentence(rng, 60) if i % 2 else "ANT!! " * 50, i % 2) for i in range(400)]
    known = spark.createDataFrame(made, "doc_id long, text string, quality int")
    model = fit_quality(known.drop("quality"), known.where("doc_id < 300").select("doc_id", "quality"))
    held_out = score_quality(known.where("doc_id >= 300"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.quality for r in held_out]) > 0.95
    assert all(0 <= r.score <= 1 for r in score_quality(docs, model).collect())
    nothing = fit_quality(docs, known.where("false"))
    assert {r.score for r in score_quality(docs, nothing).collect()} == {0.5}
    x = rng.random((500, 3))
    y = (x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)
    assert np.mean((boosted_trees.score(boosted_trees.fit(x, y.astype(float)), x) > 0.5) == y) > 0.95


def test_repeated_documents_are_fitted_once(spark, monkeypatch):
    made = [(i % 5 if i < 10 else 7, f"ant {i}") for i in range(300)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(10)], "doc_id long, quality int")
    fitted = []
    monkeypatch.setattr(quality_model, "fit", lambda x, y: fitted.append((len(x), sum(y))))
    fit_quality(spark.createDataFrame(made, "doc_id long, text string"), labels)
    assert fitted == [(6, 3)]


def test_license_notices(spark, docs):
    made = [
        (1, "Foo bar.\nReleased under the MIT License.\nant " + "bee " * 50 + "released under the mit license"),
        (2, "x Licensed under the very Apache License, version 2.0 y"), (3, "licensed under the sea"), (4, None),
    ]
    got = {r.doc_id: [(n.license, n.first_word) for n in r.notices] for r in find_notices(spark.createDataFrame(made, "doc_id long, text string")).collect()}
    assert got == {1: [("MIT", 2), ("MIT", 58)], 2: [("Apache-2.0", 1)], 3: [], 4: []}
    assert find_notices(docs).where("size(notices) > 0").count() == 0
    assert align(list("xaybzc"), list("abc")) == [(1, 0), (3, 1), (5, 2)]


# Notices made up for the test, with the licenses that they name.
NOTICE_KINDS = [
    ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
    ("(c) 2001 Ant. Все права защищены.", "LicenseRef-All-Rights-Reserved"),
    ("all the rights he reserved", ""),
    ("some rights reserved", ""),
    ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
    ("Licensed under CC BY 3.0.", "CC-BY-3.0"),
    ("Licensed under CC BY-ND 4.0.", "CC-BY-ND-4.0"),
    ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND-4.0"),
    ("Licensed under CC BY-NC-SA 4.0.", "CC-BY-NC-SA-4.0"),
    ("Licensed under CC BY-NC.", "LicenseRef-CC-BY-NC"),
    ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
    ("This work is licensed under a Creative Commons Attribution-Share Alike 3.0 Unported License.", "CC-BY-SA-3.0"),
    ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
    ("This work is licensed under the GNU General Public License, version 3 or any later version.", "GPL-3.0-or-later"),
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0-only"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0-only"),
    ("Distributed under the terms of the GPLv2", "GPL-2.0-only"),
    ("Released under the 2-clause BSD license", "BSD-2-Clause"),
    ("Released under the MIT No Attribution License", "MIT-0"),
    ("Licensed under the Apache License, Version 2.0 or the MIT license", "Apache-2.0 MIT"),
    ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
     "the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL-2.0-or-later"),
    ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
     "by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.", "LGPL-2.1-or-later"),
    ("it is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by "
     "the Free Software Foundation.", "GPL-2.0-only"),
    ("# SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note\nimport ant", "GPL-2.0-only WITH Linux-syscall-note"),
    ("/* SPDX-License-Identifier: MIT */ ant\n// spdx-license-identifier: (BSD-3-Clause OR ISC).", "MIT (BSD-3-Clause OR ISC)"),
]


def test_each_kind_of_notice():
    texts = [text for text, _ in NOTICE_KINDS]
    found = Scanner(NOTICES).scan(pa.array(["ant bee. " + t + " the cow" for t in texts]))
    assert dict(zip(texts, (" ".join(n["license"] for n in f) for f in found), strict=True)) == dict(NOTICE_KINDS)
    spdx = Scanner(NOTICES).scan(pa.array([" ant\nSPDX-License-Identifier: MIT\nbee SPDX-License-Identifier: ISC"]))[0]
    assert [(n["first_word"], n["last_word"]) for n in spdx] == [(2, 5), (7, 10)]


def test_full_license_texts():
    full = {path.stem: path.read_text() for path in (Path(licenses.__file__).parent / "license_texts").glob("*.txt")}
    rng = np.random.default_rng(6)
    around = [f"{sentence(rng, 300)} the of and to in a {text} {sentence(rng, 300)}" for text in full.values()]
    found = Scanner(NOTICES).scan(pa.array(around))
    assert {name: [(n["license"], n["coverage"]) for n in f] for name, f in zip(full, found, strict=True)} == {name: [(name, 1.0)] for name in full}


def test_archive_with_records_inside_payloads(spark, tmp_path):
    # Payloads made up to look like records.
    fake = MAGIC + "WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    rng = np.random.default_rng(3)
    pages = [(i, "http://a/\r\nb", "".join(rng.choice([fake, "x" * 300, MAGIC, "é\r\n\r\n", fake[:60]], rng.integers(0, 8)))) for i in range(80)]
    pages += [(100, None, "y" * 100), (90, None, "y" * 100), (101, None, None), (None, None, "z" * 200), (102, None, MAGIC * 500)]
    firsts = {}
    for i, _, html in pages:
        if html and len(html.encode()) >= 100 and i is not None:
            firsts[html] = min(i, firsts.get(html, i))
    write_warc(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), str(tmp_path / "warc"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        got = read_warc(spark, str(tmp_path / "warc")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = Counter()
    for i, _, html in pages:
        data, first = (html or "").encode(), firsts.get(html)
        revisit = first is not None and first != i
        expected[None if i is None else str(i), str(first) if revisit else None, None if revisit else data, hashlib.sha256(data).hexdigest(), len(data)] += 1
    assert Counter((r.page_id, r.refers_to, r.payload if r.payload is None else bytes(r.payload), r.payload_digest, r.payload_bytes) for r in got) == expected
