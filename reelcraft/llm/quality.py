"""Quality rules for documents, learned from labelled text statistics.

Sequential covering grows one conjunction of thresholds at a time on part of
the labelled rows, prunes it on the rest, and removes the rows it covers.  The
ordered rules become one Spark conditional expression.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sampling import sample_by_key

SPACE = r"[\x20\x09-\x0D]+"
SHARES = {"word_length": "word_chars / n_words", "symbols": "n_symbols / n_words", "repeated": "n_repeat_words / n_words",
          "duplicate_lines": "n_dup_lines / n_lines", "capitals": "n_capitals / word_chars", "words": "double(n_words)"}


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(keys: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more, from the windows' hashes in order."""
    def positions(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: (F.get(s, i - 1)["k"] == x["k"]) | (F.get(s, i + 1)["k"] == x["k"]))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(3), i - a["last"])).alias("n")), lambda a: a["n"])
    ordered = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(keys)) < F.size(keys), covered(_let(ordered, lambda s: positions(s)))).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; a null text counts as empty.

    Words are runs without ASCII white space."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    without = lambda pattern: F.length("text") - F.length(F.regexp_replace("text", pattern, ""))
    counted = text.select(
        "doc_id", F.array_remove(F.split("text", SPACE), "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.length("text") - without(SPACE)).alias("word_chars"), without(r"[#*$%&|<>]+").alias("n_symbols"),
        without(r"\p{Lu}+").alias("n_capitals"))
    keys = F.when(F.size("words") > 2, F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    counted = counted.select("*", keys.alias("keys"))
    return counted.select(
        "doc_id", *[n.cast("bigint").alias(c) for c, n in {
            "n_words": F.size("words"), "word_chars": F.col("word_chars"), "n_symbols": F.col("n_symbols"),
            "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")), "n_repeat_words": _repeated_words(F.col("keys")),
            "n_lines": F.size("lines"), "n_capitals": F.col("n_capitals")}.items()])


def _share(name: str) -> Column:
    top, _, bottom = SHARES[name].partition(" / ")
    return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0)) if bottom else F.expr(top)


def _covers(rule: list[tuple[int, bool, float]], x: np.ndarray) -> np.ndarray:
    return reduce(np.logical_and, [(x[:, j] > cut) == above for j, above, cut in rule], np.ones(len(x), bool))


def _grow(x: np.ndarray, bad: np.ndarray, cuts: int = 24) -> list[tuple[int, bool, float]]:
    """Add the threshold of highest information gain until no good row is covered."""
    rule: list[tuple[int, bool, float]] = []
    inside = np.ones(len(x), bool)
    while (~bad[inside]).any() and bad[inside].any() and len(rule) < 4:
        before, best = np.log2(bad[inside].mean()), (0.0, None)
        for j in range(x.shape[1]):
            for cut in np.unique(np.quantile(np.concatenate([x[inside & bad, j], x[inside, j]]), np.linspace(0, 1, cuts))):
                for above in (True, False):
                    now = inside & ((x[:, j] > cut) == above)
                    hits = (now & bad).sum()
                    if hits and (gain := hits * (np.log2(hits / now.sum()) - before)) > best[0] + 1e-9:
                        best = gain, (j, above, float(cut))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _covers([best[1]], x)
    return rule


def learn_rules(x: np.ndarray, bad: np.ndarray, precision: float = 0.9, most: int = 12,
                seed: int = 2) -> list[list[tuple[int, bool, float]]]:
    """Ordered rejection rules over the columns of ``x``; a rule stays if ``precision`` of what it covers is bad."""
    part = np.random.default_rng(seed).random(len(x)) < 2 / 3
    rules, left = [], np.ones(len(x), bool)
    while len(rules) < most and bad[left & part].sum() > 2:
        rule = _grow(x[left & part], bad[left & part])
        worth = lambda r: (lambda c: (2 * bad[left & ~part][c].sum() - c.sum()) / max(1, c.sum()))(_covers(r, x[left & ~part]))
        while len(rule) > 1 and max(worth(rule[:i]) for i in range(1, len(rule))) >= worth(rule):
            rule = rule[:-1]
        covered = _covers(rule, x) & left
        if not rule or bad[covered].mean() < precision or bad[covered & ~part].sum() < precision * (covered & ~part).sum():
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[list[tuple[int, bool, float]]]) -> Column:
    """The rules as one ordered conditional over the statistics: false where a rule rejects."""
    names = [*SHARES]
    test = lambda j, above, cut: _share(names[j]) > cut if above else _share(names[j]) <= cut
    tests = [reduce(lambda a, b: a & b, [test(*t) for t in rule]) for rule in rules]
    return reduce(lambda c, t: c.when(t, False), tests[1:], F.when(tests[0], False)).otherwise(True) if tests else F.lit(True)


def train_on(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> list[list[tuple[int, bool, float]]]:
    """Learn rules from the statistics of at most ``rows`` labelled documents."""
    known = sample_by_key(labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality")), rows)
    sample = text_statistics(docs.join(F.broadcast(known.select("doc_id")), "doc_id")).join(F.broadcast(known), "doc_id")
    found = sample.select("doc_id", "quality", *[_share(n).alias(n) for n in SHARES]).orderBy("doc_id").collect()
    x = np.array([r[2:] for r in found], dtype=float).reshape(-1, len(SHARES))
    return learn_rules(x, np.array([r.quality == 0 for r in found], dtype=bool))


def document_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, whether it fails the base rules, and whether the learned rules keep it."""
    rules = train_on(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
