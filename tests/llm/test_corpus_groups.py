"""Phrases, whitening and fingerprint groups against plain versions, odd rows included."""

import collections
import random
import re

import numpy as np
import pytest
import xxhash

from riskloom.llm import phrases, queries, simhash, whitening

ODD = [None, "", " \t", "One", "one, two; one", "a  b\n\nc\x0bd", "été naïve 日本語 x y z", "word " * 3000, "x" * 5000]
SCHEMA = "doc_id long, text string, lang string, n long, mark long, label string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(11)
    texts = list(ODD)
    for _ in range(60):
        said = [rng.choice(["in the red house", "in the red", "in the", "red house", "blue sky", "of", "sky", "the"]) + rng.choice([" ", " ", ". ", ", "]) for _ in range(60)]
        texts += ["".join(said), "".join(said) + " end"]
    rows = [(i, t, [None, "en", "de"][i % 3], 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20], (None, "no id", None, 1, 2, None)], SCHEMA)


def test_phrases_equal_counts_of_all_word_runs(docs):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for r in docs.collect():
        lang = r.lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(r.text)):
            found = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(found)
            counts[lang].update(tuple(found[i : i + k]) for k in range(1, 5) for i in range(len(found) - k + 1))
    want = set()
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= 30}
        inner = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * c[p[i : i + k]]}
        scored = []
        for p, a in frequent.items():
            score, k = min((2000000 * a // (c[p[:k]] + c[p[k:]]), k) for k in range(1, len(p)))
            if p not in inner:
                scored.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        want |= {(lang, i + 1, p.decode(), -a, left, right, sizes[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(scored)[:5])}
    got = phrases.mine_phrases(docs, top=5).collect()
    assert len(got) == len(want) >= 10 and {tuple(r) for r in got} == want
    assert phrases.mine_phrases(docs.limit(0)).count() == 0


def test_fingerprint_groups_equal_brute_force(docs):
    marks = []
    for r in docs.collect():
        found = re.findall(r"[^\x20\x09-\x0D]+", lower(r.text))
        runs = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in runs]
        marks.append((r.doc_id, sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))))
    group = list(range(len(marks)))
    for i, (_, a) in enumerate(marks):
        for j, (_, b) in enumerate(marks[:i]):
            if (a ^ b).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(m[0] for m, h in zip(marks, group) if h == g and m[0] is not None) for g, m in zip(group, marks) if m[0] is not None}
    want = sorted((i, a, first[g]) for (i, a), g in zip(marks, group) if i is not None)
    got = simhash.similar_marks(docs).collect()
    assert sorted((r.doc_id, r.mark % 2**64, r.component_id) for r in got if r.doc_id is not None) == want
    assert len({c for *_, c in want}) < len(want) - 15
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert simhash.similar_marks(docs.limit(0)).count() == 0


def groups_of(marks, links):
    group = {int(m): int(m) for m in marks}
    for a, b in links:
        old, new = group[int(a)], group[int(b)]
        group = {m: new if g == old else g for m, g in group.items()} if old != new else group
    held = collections.defaultdict(set)
    for m, g in group.items():
        held[g].add(m)
    return {frozenset(x) for x in held.values()}


@pytest.mark.parametrize("size", [30, 400])
def test_links_hold_groups_together_without_all_pairs(size):
    rng = np.random.default_rng(size)
    marks = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(62, k, replace=False)) for c, k in zip(rng.choice([5, 2**61 - 7], size), rng.integers(0, 7, size))])
    a, b = simhash.linked(np.zeros(len(marks), np.int64), marks)
    pairs = [(x, y) for x in marks for y in marks if x < y and (int(x) ^ int(y)).bit_count() <= 4]
    assert groups_of(marks, zip(a, b)) == groups_of(marks, pairs)
    assert size <= simhash.SHORT or len(a) < len(marks)


def test_blocks_of_a_crowded_entry_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 8)
    marks = np.unique(np.random.default_rng(4).integers(0, 1 << 9, 60))
    index = spark.createDataFrame([(1, int(m)) for m in marks], "entry int, mark long")
    pairs = [(x, y) for x in marks for y in marks if x < y and (int(x) ^ int(y)).bit_count() <= 4]
    assert groups_of(marks, [(r.a, r.b) for r in simhash.links(index).collect()]) == groups_of(marks, pairs)


@pytest.mark.parametrize("values", [np.ones(24), np.repeat(np.arange(12) + 1.0, 2), np.logspace(0, -8, 24), np.append(1e6, np.ones(23)), np.append(np.arange(5) + 1.0, np.zeros(19))])
def test_largest_components_miss_none(values):
    turned = np.linalg.qr(np.random.default_rng(1).standard_normal((24, 24)))[0]
    matrix = turned * values @ turned.T
    found, basis = whitening.largest((matrix + matrix.T) / 2, 10)
    want = np.sort(values)[::-1][:10]
    assert np.allclose(found, want[want > 0], rtol=1e-8)
    assert np.abs(basis.T @ basis - np.eye(len(found))).max() < 1e-12
    assert np.abs(matrix @ basis - basis * found).max() < 1e-8 * values.max()


def test_whitened_vectors_are_uncorrelated(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 5).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1e30] * 6, [1.0, 2.0], [3.0, 1.0], [2.0, 4.0]]
    rows = [(i, v, 1) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component int")
    got = whitening.whiten(table, components=4).toPandas().sort_values(["vec_id", "component"])
    long = got[got.vec_id < 300]
    steps = np.floor(64 * np.array(vectors)).astype(int)
    white = long.whitened.to_numpy().reshape(300, 4)
    assert np.abs(np.cov(white.T, bias=True) - np.eye(4)).max() < 1e-9 and long.identity_error.max() < 1e-9
    assert [int(x) for x in long.deviation[::4]] == ((300 * steps - steps.sum(axis=0)) ** 2).sum(axis=1).tolist()
    values = np.linalg.eigvalsh(np.cov(steps.T, bias=True))[::-1]
    assert np.allclose(long.explained[:4], values[:4] / values.sum())
    assert set(got[got.vec_id >= 300].vec_id) == {306, 307, 308} and set(got[got.vec_id >= 300].n) == {3}
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("vec_id = 3")).count() == 0


def test_jobs_return_one_row_a_document(spark, sf001):
    documents = queries.read(spark, sf001, "documents")
    groups = queries.similar_fingerprints(spark, sf001).collect()
    assert len(groups) == documents.count() and all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in groups)
    found = queries.common_phrases(spark, sf001)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.where("a < 30 or score > 1000000").isEmpty()
