"""MinHash groups, spelling variants and vector codes against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from reelcraft.llm import jobs, minhash, spelling, vector_codes

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
DOCUMENTS = "doc_id long, text string, node string, component string, n string"


def documents(spark, texts, first=0):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i + first, t, "x", "y", "z") for i, t in enumerate(texts)], DOCUMENTS)


def edited(chance, words, share):
    return [f"{w}{chance.randrange(99)}" if chance.random() < share else w for w in words]


def shingle_set(text, words=3):
    found = (text or "").encode().translate(LOWER).split()
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def plain_groups(texts, percent=85):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_groups_equal_all_pairs(spark, monkeypatch):
    chance = random.Random(7)
    base = [chance.choice("abcdefghijklmnop") * chance.randint(1, 3) for _ in range(120)]
    texts = [" ".join(edited(chance, base, chance.choice([0.01, 0.02, 0.03, 0.05]))) for _ in range(150)]  # a dense group around the limit
    texts += [None, "", " \n\t", "one", "ONE", "one two", "one  two\n", "É é", "é é", texts[0].upper(), texts[3], "w " * 9000, "w " * 9001]
    want = plain_groups(texts)
    assert len({g for _, g, _ in want.values()}) > 20
    for block in (256, 16):  # whole regions, and regions in many blocks
        monkeypatch.setattr(minhash, "BLOCK", block)
        got = minhash.shingle_groups(documents(spark, texts)).collect()
        assert {r.doc_id: tuple(r)[1:] for r in got} == want


def test_groups_keep_rows_without_ids_and_other_columns(spark):
    text = " ".join(map(str, range(50)))
    docs = documents(spark, [text, text + " 51", "else"], first=5).union(spark.createDataFrame([(None, text, "x", "y", "z"), (None, None, "x", "y", "z")], DOCUMENTS))
    rows = minhash.near_duplicates(docs).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("5", "5"), ("6", "5"), ("7", "7"), ("None", "5"), ("None", "None")]
    assert all((r.node, r.component, r.n) == ("x", "y", "z") for r in rows)


def plain_variants(texts, least=5):
    n = Counter()
    for i, text in enumerate(texts):
        for run in "".join(c if "À" <= c <= "ÿ" or c.isascii() and c.isalpha() else " " for c in text or "").split():
            word = run.encode().translate(LOWER).decode()
            code = zlib.crc32(f"{i}:{word}".encode())
            if code % 199 == 0:
                word = word[:code % len(word)] + word[code % len(word) + 1:]
            if len(word) >= 6:
                n[word] += 1
    n = {w: c for w, c in n.items() if c >= least}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))

    close = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in close.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n[w], len(close[w]), n[form[w]] if w in form else None) for w in n}


@pytest.mark.parametrize("frequent", [2, 64])
def test_variants_equal_all_pairs(spark, frequent, monkeypatch):
    chance = random.Random(3)
    letters = "abé"  # few letters, so many words are near each other and hold the same gram twice
    words = ["".join(chance.choice(letters) for _ in range(chance.randint(6, 9))) for _ in range(150)] + ["aaaaaa", "aaaaaaa", "ababab", "abaabab"]
    words += ["receive", "recieve", "receve", "Receive", "ünïcödé×", "ünïcöde×"]
    texts = [" ".join(chance.choices(words, k=60)) for _ in range(60)]
    texts += ["receive " * 400, "receve " * 40, "recevee " * 7, None, "", "short", "word," * 3000, "ÀÈÌÒÙÝ àèìòùý " * 6]
    want = plain_variants(texts)
    assert any(v[0] and v[1] != v[0] for v in want.values())  # a chain of forms
    got = spelling.spelling_variants(documents(spark, texts), frequent=frequent).collect()
    assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def plain_codes(rows, parts=8, entries=16):
    kept = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in kept], np.float32).astype(float) * 4096).astype(np.int64).reshape(len(kept), parts, -1)
    books = whole[:entries].transpose(1, 0, 2).copy()
    for step in range(7):
        apart = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        nearest = apart.argmin(axis=2)
        for p, e in np.ndindex(books.shape[:2]):
            mine = whole[nearest[:, p] == e, p]
            if step < 6 and len(mine):
                books[p, e] = mine.sum(axis=0) // len(mine)
    errors = apart.min(axis=2).sum(axis=1).tolist()
    of_label = Counter()
    for r, error in zip(kept, errors, strict=True):
        of_label[r[2]] += error
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel().tolist()).encode()).hexdigest()
    return sorted((r[0], "".join(f"{e:02x}" for e in n), error, of_label[r[2]], digest) for r, n, error in zip(kept, nearest, errors, strict=True))


VECTORS = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("size", [5, 400])
def test_codes_equal_a_plain_version(spark, size):
    chance = np.random.default_rng(size)
    rows = [(i * 3, (chance.integers(-3, 4, 16) / 4).tolist(), None if i % 7 == 0 else i % 3) for i in range(size)]  # many equal distances
    rows += [(1, None, 1), (2, [None] + [0.5] * 15, 1), (4, [float("nan")] * 16, 1), (5, [float("inf")] * 16, None), rows[-1]]
    got = vector_codes.compressed_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert sorted(map(tuple, got)) == plain_codes(rows)


def test_masks_hold_the_nearest_entry():
    chance = np.random.default_rng(1)
    for width in (1, 3, 8):
        entries, parts = chance.integers(-50, 50, (64, width)), chance.integers(-80, 80, (500, width))
        apart = ((parts[:, None] - entries) ** 2).sum(axis=2)
        nearest, distance = vector_codes.SlicedEntries(entries).nearest(parts)
        assert (nearest == apart.argmin(axis=1)).all() and (distance == apart.min(axis=1)).all()


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert minhash.shingle_groups(none).count() == 0
    assert spelling.spelling_variants(none).count() == 0
    assert vector_codes.compressed_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_jobs_read_their_tables(spark, odd):
    assert jobs.group_similar_texts(spark, odd).columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert jobs.group_spelling_variants(spark, odd).columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert jobs.compress_vectors(spark, odd).columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]


def test_grams_are_as_short_as_they_can_be_without_being_frequent(spark):
    texts = ["letters", "lettered", "letting", "settler", "battery", "flatter", "kettles"]
    padded = {w: f"^{w}$" for w in texts}
    found = Counter(p[i:i + n] for p in padded.values() for i in range(len(p) - 1) for n in range(2, min(6, len(p) - i) + 1))
    want = set()
    for word, p in padded.items():
        for i in range(len(p) - 1):
            lengths = range(2, min(6, len(p) - i) + 1)
            n = next((n for n in lengths if found[p[i:i + n]] < 3), lengths[-1])
            want.add((word, i, i + n, p[i:i + n]))
    grams = spelling.variable_grams(spark.createDataFrame([(w,) for w in texts], "word string"), frequent=3)
    assert {tuple(r) for r in grams.selectExpr("word", "inline(grams)").collect()} == want
    # The words themselves do not travel with every piece that is looked up.
    plan = grams._jdf.queryExecution().executedPlan().toString().splitlines()
    assert not [b for a, b in zip(plan, plan[1:]) if "Exchange hashpartitioning(gram#" in a and "word#" in b]
