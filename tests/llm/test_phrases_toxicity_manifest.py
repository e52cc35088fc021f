"""Phrases, toxic spans and the manifest against brute-force versions, on small rows made up for the tests."""

import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlens.llm import merkle
from marketlens.llm.collocations import find_collocations
from marketlens.llm.merkle import build_manifest
from marketlens.llm.mixing import mix_sources
from marketlens.llm.random_field import Chain, marginals
from marketlens.llm.toxicity import fit_toxicity, score_toxicity
from marketlens.llm.words import cut_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, words string, score double, tree string"
WORDS = "ant bee cat dog eel fox gnu hen ibis jay kite lark mole newt owl pig quail rat seal toad".split()
SLURS = ("blargh", "snork", "vexoid")


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    texts = [" ".join(w + rng.choice(["", "", "", ".", ",", "\n"]) for w in rng.choice(WORDS[: rng.integers(4, 20)], n)) for n in rng.integers(1, 300, 90)]
    texts += [None, "", " \n\t", "a", "ÉA b. É a b", "ant bee " * 900, *[texts[0]] * 12, "Ant BEE cat! ant. bee cat " * 9]
    made = [(i, t, [None, "en", "fr"][i % 3], [None, "b", "a", "é"][i * i % 4], i, "x", 1.0, "t") for i, t in enumerate(texts)]
    return [*made, *[made[3]] * 20, (None, "ant bee", None, "b", None, None, None, None), (None,) * 8]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def strongest(rows, k):
    counts, n = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts[lang].update(tuple(words[i : i + size]) for size in (1, 2, 3) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {q for p, a in found.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in found.keys() - inside:
            score, _, left, right = min((10**6 * f[p] ** 2 // (f[p[:c]] * f[p[c:]]), c, f[p[:c]], f[p[c:]]) for c in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, n[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:k], 1)]
    return set(out)


def test_phrases(docs, rows):
    for k in (40, 5000):
        got = find_collocations(docs, k=k).collect()
        assert {tuple(r) for r in got} == strongest(rows, k) and len(got) == len(strongest(rows, k))
    assert find_collocations(docs.where("false")).count() == 0


def test_long_texts_are_cut_at_gaps():
    texts = ["ab", None, "abc def. ghi jkl mno.", "x", "no gap at all here".replace(" ", ""), ""]
    parts = [(int(r), int(o), t) for rows, offsets, part in cut_texts(pa.array(texts), ".", 6) for r, o, t in zip(rows, offsets, part.to_pylist(), strict=True)]
    for i, text in enumerate(texts):
        own = [(o, t) for r, o, t in parts if r == i]
        assert "".join(t for _, t in own) == (text or "")
        assert all((text or "")[o : o + len(t)] == t for o, t in own)
        assert all(t.endswith(".") or "." not in text for _, t in own[:-1])


def test_marginals_add_up_over_all_labellings():
    rng = np.random.default_rng(1)
    chain = Chain(np.zeros(1), np.log([[0.8, 0.2], [0.3, 0.7]]), np.log([0.9, 0.1]))
    gain, lengths = rng.normal(0, 2, 23), [1, 7, 3, 12]
    first = np.zeros(23, bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    expected, start = [], 0
    for n in lengths:
        labels = np.array(list(np.ndindex(*[2] * n)))
        weight = chain.start[labels[:, 0]] + labels @ gain[start : start + n] + chain.links[labels[:, :-1], labels[:, 1:]].sum(axis=1)
        weight = np.exp(weight)
        expected += (weight @ labels / weight.sum()).tolist()
        start += n
    assert marginals(chain, gain, first) == pytest.approx(expected)


def test_toxic_words_are_found_in_unseen_documents(spark):
    # Made-up words stand for slurs.
    rng = np.random.default_rng(2)
    made = []
    for i in range(600):
        words = rng.choice(WORDS, rng.integers(5, 60)).tolist()
        for _ in range(len(words) // 8 + 1 if i % 4 == 0 else 0):
            words.insert(rng.integers(0, len(words)), str(rng.choice(SLURS)) + rng.choice(["", "s", "ing!", "."]))
        made.append((i, " ".join(words), int(i % 4 == 0)))
    docs, labels = spark.createDataFrame(made, "doc_id long, text string, toxic int").drop("toxic"), spark.createDataFrame([(i, t) for i, _, t in made], "doc_id long, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, " \n"), (None, "ant SNORK!! " * 4), (3, made[3][1])], "doc_id long, text string")
    model = fit_toxicity(docs, labels.where("doc_id % 5 != 0").unionByName(spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")))
    got = score_toxicity(docs.unionByName(odd).withColumn("spans", F.lit(1)), model).collect()
    for r in got:
        expected = r.doc_id is None or (r.doc_id < 1000 and r.doc_id % 4 == 0)
        assert (r.score >= 0.5) == expected, r
        spots = [r.text[s.start : s.end].lower() for s in r.spans]
        assert sum(len(re.findall("|".join(SLURS), s)) for s in spots) == len(re.findall("|".join(SLURS), (r.text or "").lower()))
        assert all(word.startswith(SLURS) for s in spots for word in s.split())
    assert score_toxicity(docs.where("false"), model).count() == 0
    unlearned = fit_toxicity(docs, labels.where("false"))
    assert {r.score for r in score_toxicity(docs, unlearned).collect()} == {0.5}


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves, width):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + width]) for i in range(0, len(found[-1]), width)])
    return found


def proof(tree, place, width):
    for nodes in tree[:-1]:
        start = place // width * width
        yield "".join(nodes[start:place]), "".join(nodes[place + 1 : start + width])
        place //= width


@pytest.mark.parametrize("width", [16, 2])  # blocks of 8 nodes make several tables of tops
def test_manifest(docs, rows, monkeypatch, width):
    monkeypatch.setattr(merkle, "WIDTH", width)
    monkeypatch.setattr(merkle, "BLOCK", width**3)

    def leaf(row, text):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[3], row[2], row[4], text)))

    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append(((row[0] is not None, row[0]) if row[0] is not None else (False, 0), leaf(row, row[1]), leaf(row, row[1] and row[1].lower()), row[0]))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels([leaf for _, leaf, *_ in sorted(sources[s], key=lambda x: x[:2])], width) for s in names}
    top = levels([trees[s][-1][0] for s in names], width)
    expected = Counter()
    for at, source in enumerate(names):
        for place, (_, leaf_, changed, doc) in enumerate(sorted(sources[source], key=lambda x: x[:2])):
            steps, folded = [*proof(trees[source], place, width), *proof(top, at, width)], changed
            for left, right in steps:
                folded = digest(left, folded, right)
            expected[doc, leaf_, trees[source][-1][0], top[-1][0], tuple(steps), folded] += 1
    if width == 16:
        got = build_manifest(docs, changes={"text": F.lower("text")}).collect()
        assert Counter((r.doc, r.digest, r.subroot, r.root, tuple(map(tuple, r.path)), r.changed_root) for r in got) == expected
        assert build_manifest(docs.where("false")).count() == 0
    else:
        # Tasks run in processes of their own, which the narrow tree reaches only here.
        node = merkle.grow(trees["b"][0], len(trees["b"]) - 1)
        assert node.digest == trees["b"][-1][0]
        for place in range(len(trees["b"][0])):
            way = merkle.turns(place, len(trees["b"]) - 1)
            assert [tuple(s.values()) for s in merkle.siblings(node, way)] == list(proof(trees["b"], place, width))
            assert merkle.with_leaf(node, way, trees["b"][0][place]) == node


def test_a_source_of_repeated_rows_comes_near_its_target(spark):
    rows = [(1, "ant bee cat", "a", "mine")] * 1000 + [(i, "dog eel " * (i % 7 + 1), "b", "mine") for i in range(2, 400)]
    rows += [(None, "ant " * 5, None, "mine")] * 300
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies string").repartition(4)
    runs = [mix_sources(docs).select("doc_id", "source", "size", "target", "copies").collect() for _ in range(2)]
    assert Counter(runs[0]) == Counter(runs[1]) and len(runs[0]) == len(rows)
    for source in ("a", "b", None):
        own = [r for r in runs[0] if r.source == source]
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 5
