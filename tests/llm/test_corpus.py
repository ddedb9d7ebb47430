"""Corpus operators against plain versions, exact round trips and held-out rows."""

from __future__ import annotations

import os
import random
import re
import textwrap
import time
import zlib
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reelcraft.llm import (bpe, contamination, language, licenses, quality, secrets, sharding, simhash, token_counts,
                           toxicity)
from reelcraft.llm.components import connected_components

ODD = ["", None, " \n\t ", "a", "naïve café  déjà\n\nvu", "\x00\x1c 🙂🙂 x", "<|endoftext|> it's 'quoted'", "word " * 3000,
       "日本語のテキスト" * 30, "same text", "same text"]
SCHEMA = "doc_id long, text string, score string, entry string, fingerprint string"


def documents(spark, texts):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "s", "e", "f") for i, t in enumerate(texts)], SCHEMA)


def sentence(chance, syllables, n=40):
    return " ".join("".join(chance.choice(syllables) for _ in range(chance.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def tokenizer_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_bpe_equals_the_library(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    encoded = bpe.encode_documents(documents(spark, ODD), tokenizer_path)
    rows = {r.doc_id: r for r in bpe.decode_documents(encoded, tokenizer_path).collect()}
    for i, text in enumerate(ODD):
        assert rows[i].token_ids == library.encode(text or "", add_special_tokens=False).ids
        assert rows[i].decoded == (text or "")
        assert rows[i].score == "s"


def test_section_counts_add_up(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    texts = ODD + ["one\ntwo\n\nthree", "é\nü 🙂\n日本"]
    counts = Counter()
    for r in token_counts.count_section_tokens(documents(spark, texts), tokenizer_path).collect():
        counts[r.doc_id] += r.n_tokens
        assert "\n" not in texts[r.doc_id][r.start:r.end - 1]
    for i, text in enumerate(texts):
        assert counts[i] == len(library.encode(text or "", add_special_tokens=False).ids)


def test_components(spark):
    links = [(1, 2), (3, 2), (3, 3), (9, 8), (8, 9), (20, 20)] + [(100, 100 + i) for i in range(50)] + [
        (i, i + 1) for i in range(200, 240)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == ({1: 1, 2: 1, 3: 1, 8: 8, 9: 8} | {100 + i: 100 for i in range(51) if i < 50}
                     | {i: 200 for i in range(200, 241)})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_variants_find_every_close_fingerprint(bits):
    chance = random.Random(bits)
    masks = simhash.variant_masks(bits)
    for _ in range(2000):
        apart = sum(1 << b for b in chance.sample(range(64), bits))
        assert any(m & (1 << 64) - 1 & apart == 0 for m in masks)


def test_near_duplicates_equal_all_pairs(spark):
    chance = random.Random(1)
    texts = [sentence(chance, ["ba", "do", "ki"], 60) for _ in range(20)]
    for t in texts[:10]:
        words = t.split()
        for _ in range(4):
            words[chance.randrange(60)] = "changed"
            texts.append(" ".join(words))
    texts += ODD
    rows = simhash.near_duplicates(documents(spark, texts)).collect()
    prints = {r.doc_id: simhash.fingerprint((texts[r.doc_id] or "").encode(), 4) & (1 << 64) - 1 for r in rows}
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.simhash_groups(documents(spark, [])).count() == 0


def test_contamination_equals_all_pairs(spark):
    chance = random.Random(2)
    items = [sentence(chance, ["ba", "do", "ki", "lu"], n) for n in (5, 9, 14, 30, 59, 8)]
    items += ["What, too short?", "grumpfel", "¿Qué es «esto»?", None, "", "?! --"]
    texts = [sentence(chance, ["ba", "do", "ki", "lu"], n) for n in (3, 100, 3000)] + ODD
    texts += [f"{sentence(chance, ['mo'], 500)} {i} {sentence(chance, ['mo'], 70)}".upper() for i in items[:5]]
    texts.append(" ".join(items[4].split()[3:]))
    texts += [f'he asked:"{i}"--and left' for i in items[:9]] + ["what too tall", "too short", "grumpfels", "qué es\nesto"]
    words = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    shingles = lambda t, n: {tuple(words(t)[i:i + n]) for i in range(len(words(t)) - n + 1)}
    want = set()
    for i, x in enumerate(items):
        parts = shingles(x, min(5, len(words(x)))) if words(x) else set()
        want |= {(d, i) for d, t in enumerate(texts) if parts and len(parts & shingles(t, min(5, len(words(x))))) >= 0.8 * len(parts)}
    table = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = contamination.find_contamination(documents(spark, texts), table).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want and len(want) >= 15
    assert {r.item_words for r in found if r.item_id in (6, 7)} == {3, 1}
    assert contamination.find_contamination(documents(spark, []), table).count() == 0


def test_language_of_held_out_texts(spark):
    chance = random.Random(3)
    syllables = {"xx": ["tha", "ing", "wer"], "yy": ["ção", "lho", "mente"], "zz": ["sch", "ung", "keit"]}
    rows = [(lang, sentence(chance, s)) for lang, s in syllables.items() for _ in range(40)]
    net = language.train([t for _, t in rows[::2]], [x for x, _ in rows[::2]], steps=200)
    held = rows[1::2]
    found = language.identify_language(documents(spark, [t for _, t in held] + ["", None, "12 34", "x" * 500]), net)
    found = {r.doc_id: r for r in found.collect()}
    assert sum(found[i].lang_pred == lang for i, (lang, _) in enumerate(held)) >= 0.95 * len(held)
    assert [found[len(held) + i].lang_pred for i in range(3)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_toxicity_of_held_out_and_altered_insults(spark):
    chance = random.Random(4)
    rows = []
    for i in range(300):  # the insults are made up for the test
        words = sentence(chance, ["ba", "do", "ki", "lu", "me"], 30).split()
        if i % 3 == 0:
            words[chance.randrange(30)] = chance.choice(["grumpfel", "snorzack"])
        rows.append((" ".join(words), int(i % 3 == 0)))
    machine = toxicity.train([t for t, _ in rows[:200]], [y for _, y in rows[:200]])
    run = "".join(sentence(chance, ["ba", "do", "ki", "lu", "me"], 14).split())
    texts = [t for t, _ in rows[200:]] + ["", None, "baki grump-fel dolu", "lume snorxzack kido", "baki g r u m p f e l dolu",
                                          f"baki {run[:31]}snorzack{run[31:52]} dolu", f"baki {run} dolu", "a b c d lume"]
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, texts), machine).collect()}
    assert sum(found[i].predicted == y for i, (_, y) in enumerate(rows[200:])) >= 95
    assert [found[100 + i].predicted for i in range(8)] == [0, 0, 1, 1, 1, 1, 0, 0]
    clean = toxicity.train(["a b"], [0])
    assert toxicity.score_toxicity(documents(spark, ["a b", None]), clean).where("predicted = 1").count() == 0


def test_toxicity_in_another_script(spark):
    chance = random.Random(10)
    rows = []
    for i in range(300):  # the insults are made up for the test
        words = sentence(chance, ["ба", "до", "ки", "лу", "ме", "жи", "хо"], 30).split()
        if i % 3 == 0:
            words[chance.randrange(30)] = chance.choice(["грумпфель", "снорцак"])
        rows.append((" ".join(words), int(i % 3 == 0)))
    machine = toxicity.train([t for t, _ in rows[:200]], [y for _, y in rows[:200]])
    found = {r.doc_id: r for r in toxicity.score_toxicity(documents(spark, [t for t, _ in rows[200:]]), machine).collect()}
    assert sum(found[i].predicted == y for i, (_, y) in enumerate(rows[200:])) >= 95


def test_letters_written_apart_are_read_as_a_word():
    words, index, offsets = toxicity.units_of(pa.array(["a b c", None, "x y", "z no p q r s", "it é ü ö"]))
    words = words.to_pylist()
    found = [[words[i] for i in index[a:b]] for a, b in zip(offsets, offsets[1:])]
    assert found == [["abc", "a", "b", "c"], [""], ["x", "y"], ["z", "no", "pqrs", "p", "q", "r", "s"], ["it", "éüö", "é", "ü", "ö"]]
    assert len(toxicity.units_of(pa.array([], pa.string()))[1]) == 0


def test_license_notices(spark):
    texts = ["Some text.\nReleased under the MIT License.\nmore", "licensed under the apache license version 2.0",
             "Released under the old tree", "License", *ODD]
    found = {(r.doc_id, r.line, r.license) for r in licenses.find_licenses(documents(spark, texts)).collect()}
    assert found == {(0, 1, "MIT"), (1, 0, "Apache-2.0")}


def test_licenses_across_and_inside_lines(spark):
    chance = random.Random(8)
    prose = lambda n: sentence(chance, ["ba", "do", "ki", "lu", "me"], n)
    whole = dict(licenses.full_texts())
    grant = next(p for p in whole["MIT"].split("\n\n") if p.startswith("Permission"))
    texts = [" ".join(grant.split()) + "\n" + " ".join(whole["MIT"].split("\n\n", 2)[2].split()),
             f"{prose(30)}\n{prose(9)}\n{textwrap.fill(whole['ISC'], 40)}\n{prose(50)}",
             f"{prose(40)}. Released under the MIT License. {prose(60)}",
             f"{prose(10)}\nThis work is licensed under\nthe GNU Lesser General Public License, version 3.\n{prose(10)}",
             f"{prose(10)}\n\n{whole['GPL-3.0-only']}", f"{whole['BSD-2-Clause']}\n{prose(20)}\n{whole['BSD-3-Clause']}"]
    found = [(r.doc_id, r.line, r.license) for r in licenses.find_licenses(documents(spark, texts)).collect()]
    second = (texts[5].split("\n").index(whole["BSD-3-Clause"].split("\n")[0], 10))
    assert sorted(found) == [(0, 0, "MIT"), (1, 2, "ISC"), (2, 0, "MIT"), (3, 1, "LGPL-3.0-only"), (4, 2, "GPL-3.0-only"),
                             (5, 0, "BSD-2-Clause"), (5, second, "BSD-3-Clause")]


def test_adjoining_licenses_are_all_found(spark):
    whole = dict(licenses.full_texts())
    found = licenses.find_licenses(documents(spark, [(whole["MIT"] + "\n") * 50, whole["ISC"] + whole["MIT"] + whole["ISC"]])).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(0, "MIT"): 50, (1, "ISC"): 2, (1, "MIT"): 1}


def test_best_fit_uses_the_tightest_bin():
    chance = random.Random(5)
    sizes = {i: chance.randint(1, 60) for i in range(400)}
    free, want = [], {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], str(x[0]))):
        fitting = [(f, b) for b, f in enumerate(free) if f >= size]
        b = min(fitting)[1] if fitting else len(free)
        free += [100] * (b == len(free))
        free[b] -= size
        want[item] = b
    found = sharding.best_fit_decreasing(Counter(sizes.values()), 100)
    places = lambda item: [b for b, n in found[sizes[item]] for _ in range(n)]
    for size in set(sizes.values()):
        same = sorted((i for i in sizes if sizes[i] == size), key=str)
        assert places(same[0]) == [want[i] for i in same]
    assert sharding.best_fit_decreasing(Counter(sizes.values()), 100, most=len(free) - 1) is None


def test_a_very_large_group_leaves_the_other_shards_even():
    chance = random.Random(9)
    counts = Counter([1_000_000, 400_000] + [chance.randint(1, 900) for _ in range(4000)])
    load = Counter()
    placed = sharding.pack(counts, 8)
    for size, taken in placed.items():
        assert sum(n for _, n in taken) == counts[size]
        for b, n in taken:
            load[b] += size * n
    *even, second, first = sorted(load.values())
    assert len(load) == 8 and first == 1_000_000 and second == 400_000 and even[-1] - even[0] <= 6
    assert sharding.pack({}, 8) == {}


def test_shards_are_even_and_keep_equal_texts_together(spark):
    chance = random.Random(6)
    texts = [sentence(chance, ["ba", "do"], chance.randint(1, 80)) for _ in range(800)] + ["copy of it"] * 50 + ODD
    rows = sharding.balanced_shards(documents(spark, texts)).collect()
    size, slots, home = Counter(), {}, {}
    for r in rows:
        size[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
        assert home.setdefault(texts[r.doc_id] or "", r.shard) == r.shard or not texts[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").encode()) + 1
        assert r.text_crc32 == (None if texts[r.doc_id] is None else zlib.crc32(texts[r.doc_id].encode()))
    assert len(rows) == len(texts) and set(size) == set(range(8))
    assert all(sorted(s) == [*range(len(s))] for s in slots.values())
    assert max(size.values()) < 1.1 * min(size.values())
    assert sharding.balanced_shards(documents(spark, [])).count() == 0


def test_text_statistics_equal_a_plain_count(spark):
    texts = ODD + ["a b c a b c a b c", "x\nx\n\nx y\n# $", "a b c d a b c e f a b"]
    for r in quality.text_statistics(documents(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_rules_reject_what_labels_call_bad(spark):
    chance = random.Random(7)
    texts = [sentence(chance, ["ba", "do", "ki", "lu", "me", "na"], 80) + (" #" * 30 if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(300)], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in quality.document_quality(documents(spark, texts), labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(400))


def test_secret_scan(spark):
    # The credentials are made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f"é password = '{key}' end", "AKIA" + "AB12" * 5 + " token: abc", f"{key} {key}", *ODD]
    net = secrets.train([], [], steps=150)
    rows = {r.doc_id: r for r in secrets.find_secrets(documents(spark, texts), net).collect()}
    kinds = lambda i: [f.kind for f in rows[i].findings]
    assert kinds(0) == ["assign", "hex"] and kinds(1) == ["access"] and kinds(2) == ["hex", "hex"]
    assert all(not rows[i].findings for i in range(3, len(texts)))
    assert texts[0][rows[0].findings[1].start:rows[0].findings[1].end] == key
    clean = secrets.redact_secrets(documents(spark, texts), net).orderBy("doc_id").collect()
    assert clean[0].text == "é [REDACTED]' end" and clean[2].text == "[REDACTED] [REDACTED]"
    assert [r.text for r in clean[3:]] == ODD


def test_short_and_partly_covered_passwords(spark):
    # The credentials are made up for the test.
    texts = ['x password = "Summer2024!xyz" y', "set password=p@ssw0rd123 now", "postgres://anna:hunter7@db.local/shop",
             "the key QxVbnRtLpWzKsHgFdJcMyTrq here", "city: london, note = 'blue'", "an internationalization effort"]
    clean = secrets.redact_secrets(documents(spark, texts), secrets.train([], [])).orderBy("doc_id").collect()
    assert [r.text for r in clean] == ['x [REDACTED]" y', "set password=[REDACTED] now", "postgres://anna:[REDACTED]@db.local/shop",
                                       "the key [REDACTED] here", *texts[4:]]


def test_long_runs_are_scanned_in_proportion_to_their_length():
    """Made-up values: long dashes before a word, and many hashes in one text."""
    chance = random.Random(3)
    hashes = " ".join(f"{chance.getrandbits(128):032x}" for _ in range(100_000))
    for text in ("k=" + "-" * 10_000 + "HEAD1", "k=" + "_" * 10_000 + "HEAD1", hashes):
        began = time.monotonic()
        apart, _ = secrets.candidates(text, secrets.rule_findings(text))
        assert not any(secrets.is_plain(text[a:b]) for a, b in apart)
        assert time.monotonic() - began < 20
    assert secrets.is_plain("Plain words-and 12.5") and not secrets.is_plain("k3y")
