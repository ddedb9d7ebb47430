"""What the corpus jobs return, column by column, against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from reelcraft.llm import bpe, language, licenses, minhash, quality, secrets, simhash, token_counts, toxicity

from .test_corpus import ODD, documents, sentence, tokenizer_path  # the last is a fixture

__all__ = ["tokenizer_path"]
sha256 = lambda text: hashlib.sha256(text.encode()).hexdigest()
in_fold = lambda doc_id, n, k: zlib.crc32(str(doc_id).encode()) % n == k


def test_token_digests(spark, tokenizer_path):
    library = Tokenizer.from_file(tokenizer_path)
    rows = {r.doc_id: r for r in bpe.token_digests(documents(spark, ODD), tokenizer_path).collect()}
    assert len(rows) == len(ODD)
    for i, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (rows[i].n_tokens, rows[i].ids_sha256) == (len(ids), sha256(",".join(map(str, ids))))
        assert rows[i].decoded_sha256 == sha256(library.decode(ids, skip_special_tokens=False))


def test_fingerprints_as_text(spark):
    texts = [*ODD, "One two three four five", "one two three four five"]
    rows = {r.doc_id: r for r in simhash.simhash_groups(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, r in rows.items():
        assert r.fingerprint == f"{simhash.fingerprint((texts[i] or '').encode(), 4) & (1 << 64) - 1:016x}"
    assert rows[0].fingerprint == "0" * 16 and rows[1].component_id == 0
    assert rows[len(texts) - 1].component_id == rows[len(texts) - 2].component_id


def test_secret_spans(spark):
    # The credentials are made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f"é {key} API_KEY: '{key}' token=abc", "x AKIA" + "AB12" * 5, 'Secret" = "abcdef', *ODD]
    rules = [("assign", re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)"),
              lambda m: len(m[2]) >= 6),
             ("access", re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
             ("hex", re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    rows = {r.doc_id: r for r in secrets.secret_spans(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        found = [(m.start(), k, f"{name}:{m.start()}:{m.end()}") for k, (name, rule, keep) in enumerate(rules)
                 for m in rule.finditer(text or "") if keep(m)]
        spans = [s for _, _, s in sorted(found)]
        number = lambda name: sum(s.startswith(name) for s in spans)
        assert (rows[i].n_assign, rows[i].n_access, rows[i].n_hex) == (number("assign"), number("access"), number("hex"))
        assert rows[i].base_sha256 == sha256(",".join(spans))
        assert set(spans) <= set(rows[i].spans.split(","))


def test_folds_and_scores_of_learned_labels(spark):
    chance = random.Random(12)
    rows = [(i, sentence(chance, ["tha", "ing", "wer"] if i % 2 else ["sch", "ung", "keit"], 30), "xx" if i % 2 else "yy", "s")
            for i in range(120)] + [(500, None, "xx", None), (501, "", None, None), (501, "12 34", None, None), (None, "the", "xx", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = language.predicted_languages(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.held_out == (r.doc_id is not None and in_fold(r.doc_id, 3, 1)) and 0 <= r.score <= 1
        if r.doc_id is not None:
            assert r.lang_pred == ("und" if r.doc_id >= 500 else "xx" if r.doc_id % 2 else "yy")
    labels = spark.createDataFrame([(i, i % 2, 1) for i in range(120)] + [(None, 1, 1), (3, None, None)],
                                   "doc_id long, toxic int, quality int")
    found = toxicity.document_toxicity(docs, labels).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.held_out == (r.doc_id is not None and in_fold(r.doc_id, 5, 0))
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


@pytest.mark.parametrize("job", ["language", "toxicity", "tokens", "licenses", "quality", "sections", "secrets", "similar"])
def test_empty_tables(spark, tokenizer_path, job):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    run = {"language": lambda: language.predicted_languages(docs), "toxicity": lambda: toxicity.document_toxicity(docs, labels),
           "tokens": lambda: bpe.token_digests(docs, tokenizer_path), "licenses": lambda: licenses.license_notices(docs),
           "quality": lambda: quality.document_quality(docs, labels), "secrets": lambda: secrets.secret_spans(docs),
           "sections": lambda: token_counts.count_section_tokens(docs, tokenizer_path),
           "similar": lambda: minhash.shingle_groups(docs)}[job]
    assert run().count() == 0
