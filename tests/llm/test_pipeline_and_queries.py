"""The chain of corpus jobs and the columns of every query, on small tables made up for the tests."""

import os
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

import corpus_pipeline
from marketlens.llm import queries

WORDS = "ant bee cat dog eel fox gnu hen ibis jay kite lark mole newt owl pig quail rat seal toad yak zebu".split()
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(8)
    texts = [" ".join(rng.choice(WORDS, rng.integers(30, 80))) + "." for _ in range(60)]
    texts += [texts[0]] * 3 + ["too short", None, "", texts[5] + " " + PASSAGE.upper()]
    # Columns that share their names with what the operators add.
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), "mine", 777, "kept by me", i * 10) for i, t in enumerate(texts)]
    base = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string, size int, contaminated string, copies long").write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([("q1", PASSAGE)], "item_id string, text string").write.parquet(f"{base}/benchmark.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    pages = [(i, f"http://a/{i}", h) for i, h in enumerate(["<p>" + "x" * 200, "<p>" + "x" * 200, "", None, "<b>é"])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{base}/pages.parquet")
    return base


def test_stages_keep_documents_as_they_are(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: r for r in docs.collect()}
    gone = [{63, 64, 65}, {60, 61, 62}, {66}]
    for (_, stage), missing in zip(corpus_pipeline.STAGES[:3], gone, strict=True):
        before = set(rows)
        got = stage(spark, docs, folder)
        assert got.schema == docs.schema
        rows = {r.doc_id: r for r in got.collect()}
        assert before - set(rows) == missing
        kept = list(rows)
        docs = docs.where(docs.doc_id.isin(kept))
        assert rows == {r.doc_id: r for r in docs.collect()}
    mixed = corpus_pipeline.mix_to_targets(spark, docs, folder)
    assert mixed.schema == docs.schema and set(mixed.collect()) <= set(rows.values())
    words = Counter()
    for r in mixed.collect():
        words[r.source] += len(r.text.split())
    assert words["b"] == pytest.approx(2 * words["a"], rel=0.1)
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert Counter(r.doc_id for r in tokens) == Counter(r.doc_id for r in mixed.collect())


def test_an_empty_corpus_passes_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0


COLUMNS = {
    queries.uniform_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int",
    queries.document_token_counts: "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean",
    queries.packed_token_files: "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    queries.benchmark_overlap: "doc_id bigint, n_words bigint, n_hit bigint, n_items bigint, items_sha256 string, contaminated boolean",
    queries.source_mixture: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.near_duplicate_components: "doc_id bigint, fingerprint string, component_id bigint",
    queries.document_quality_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_quality_rules: "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    queries.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.dataset_manifest: "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    queries.license_notices: "doc_id bigint, n_notices bigint, licenses string, coverage double",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_each_document_has_one_row_of_the_stated_columns(spark, folder, query):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    frame = query(spark, folder)
    types = dict(frame.dtypes)
    assert [f"{c} {types[c]}" for c in types][: COLUMNS[query].count(",") + 1] == COLUMNS[query].split(", ")
    got = {r.doc_id: r.asDict() for r in frame.collect()}
    assert got.keys() == texts.keys()
    for doc, r in got.items():
        text = texts[doc]
        checks = {
            "text_crc32": crc32(text.encode()), "over_limit": False, "n_bytes": len(text.encode()),
            "items_sha256": sha256(b"q1" if doc == 66 else b"").hexdigest(),
            "held_out": crc32(str(doc).encode()) % 3 == 1 if query is queries.document_quality_scores else crc32(str(doc).encode()) % 5 == 0,
            "verified": crc32(str(doc).encode()) % 5 != 0 or text == text.lower(),
        }
        assert all(r[name] == value for name, value in checks.items() if name in r), (doc, r)
        if "score" in r:
            assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5)


def test_pages_and_phrases_have_the_stated_columns(spark, folder):
    got = {r.page_id: tuple(r)[1:] for r in queries.page_archive(spark, folder).collect()}
    long, none = sha256(b"<p>" + b"x" * 200).hexdigest(), sha256(b"").hexdigest()
    assert got == {
        0: (203, long, "response", None), 1: (203, long, "revisit", 0), 2: (0, none, "response", None), 3: (0, none, "response", None),
        4: (5, sha256("<b>é".encode()).hexdigest(), "response", None),
    }
    phrases = queries.phrase_collocations(spark, folder)
    assert phrases.dtypes == [("lang", "string"), ("rank", "bigint"), *[(c, "string" if c == "phrase" else "bigint") for c in ("phrase", "a", "l", "r", "n", "score")]]
    assert os.environ["TOKENIZER_DIR"] and phrases.count()
