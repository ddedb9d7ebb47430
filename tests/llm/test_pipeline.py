"""What the stages of the corpus pipeline keep and change."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_decides_by_its_own_findings(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    chance = random.Random(11)
    prose = lambda: " ".join("".join(chance.choice(["ba", "do", "ki", "lu", "me", "na"]) for _ in range(chance.randint(1, 3)))
                             for _ in range(40))
    item, key = prose(), "9f8e7d6c5b4a39281706f5e4d3c2b1a0"  # the credential and the insult are made up for the test
    texts = [prose() + (" grumpfel " + prose() if i % 3 == 0 else "") for i in range(150)]
    texts += [f'{prose()} "{item}" {prose()}', f"{prose()} password={key} {prose()}", "", None]
    docs = spark.createDataFrame([(i, t, "xx", "s", None if t is None else len(t)) for i, t in enumerate(texts)], COLUMNS)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(150)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    # The second item has one word only, which stands in clean documents by chance.
    spark.createDataFrame([(1, item), (2, "ba")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = lambda rows: {r.doc_id for r in rows}
    clean = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert clean.columns == docs.columns and ids(clean.collect()) == {i for i in range(154) if i >= 150 or i % 3}
    assert ids(corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()) == set(range(154)) - {150}
    redacted = {r.doc_id: r for r in corpus_pipeline.redact_secrets(spark, docs, str(tmp_path)).collect()}
    assert key not in redacted[151].text and redacted[151].n_chars == len(redacted[151].text)
    assert all(redacted[i].text == t for i, t in enumerate(texts) if i != 151)
    result = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(result) <= {i for i in range(154) if i >= 151 or i % 3 and i < 150} and 151 in result
    assert all(r.n_tokens == len(r.token_ids) for r in result.values())


def test_one_row_of_each_group_stays(spark):
    chance = random.Random(4)
    first, second = (" ".join(chance.choice("abcdefgh") * chance.randint(1, 9) for _ in range(60)) for _ in range(2))
    # Rows 1 and 1 repeat each other, 5 is a copy of 1, and the last row shares only its id with 1.
    rows = [(1, first), (1, first), (5, first), (2, second), (1, "other words that no other row has"), (9, None), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(tuple, corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()))
    assert kept == sorted([(1, first), (2, second), (1, "other words that no other row has"), (8, "")])
