"""Group spelling variants of words: find words one character apart and the common form of each.

Candidates come from an index of grams of variable length.  A gram starts at every
character of a word and is as short as it can be without being frequent, so common
letter groups continue in longer, rarer grams.  One changed character can only affect
the grams that cover it; their largest number is known for each word.  Two words one
character apart therefore share all other grams, and at least one of the rarest
grams of both, one more than can be affected.  Only those are indexed.  Candidates that differ
in more than two letters or share too few grams are passed over, and the rest is verified.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.session import materialize

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST, LONGEST = 2, 6  # characters in a gram; words must not be shorter than the longest
FREQUENT = 64             # a gram found so often in the vocabulary is continued
RATIO = 5                 # a form is so many times as common as its variant


def count_words(docs: DataFrame, least: int = LONGEST, spoil: int | None = 199) -> DataFrame:
    """``word`` and ``n``, its number of occurrences in all whole texts: runs of Latin letters, A-Z in lower case.

    Where ``spoil`` divides the CRC-32 of ``<doc_id>:<word>``, the character at that number
    modulo the length is left out, so a known share of misspellings is mixed in; None
    leaves words as they are.  Words under ``least`` characters are not counted.  Null texts
    have no words, and a null id counts as empty.
    """
    run = F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{least},}}"), F.lit(0)))
    words = (docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), run.alias("run"))
             .select("doc_id", F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")))
    if spoil:
        code = F.crc32(F.concat_ws(":", "doc_id", "word"))
        place = (F.col("code") % F.char_length("word")).cast("int")
        cut = F.concat(F.substr("word", F.lit(1), place), F.substr("word", place + 2))
        words = (words.withColumn("code", code)
                 .select(F.when(F.col("code") % spoil == 0, cut).otherwise(F.col("word")).alias("word"))
                 .where(F.char_length("word") >= least))
    return words.groupBy("word").agg(F.count("*").alias("n"))


def variable_grams(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """``word`` and its ``grams``: the start, end and text of one gram for each character.

    A gram depends only on the characters that follow its start, so it is found once for each distinct
    stretch of them.  The dictionary of frequent grams stays a distributed table."""
    stretch = F.substr(F.concat(F.lit("^"), "word", F.lit("$")), F.col("start") + 1, F.lit(LONGEST))
    places = (words.select("word", F.explode(F.sequence(F.lit(0), F.char_length("word"))).alias("start"))
              .select("word", "start", stretch.alias("stretch")))
    pieces = (places.groupBy("stretch").agg(F.count("*").alias("n"))
              .select("stretch", "n", F.explode(F.sequence(F.lit(SHORTEST), F.char_length("stretch"))).alias("length"))
              .select("stretch", "n", F.substr("stretch", F.lit(1), F.col("length")).alias("gram")))
    dictionary = pieces.groupBy("gram").agg(F.sum("n").alias("found")).where(F.col("found") >= frequent).select("gram")
    # Whatever begins a frequent gram is frequent too, so the gram is one character longer than the longest of them.
    known = pieces.select("stretch", "gram").join(dictionary, "gram").groupBy("stretch").agg(F.max(F.char_length("gram")).alias("known"))
    length = F.least(F.coalesce(F.col("known") + 1, F.lit(SHORTEST)), F.char_length("stretch"))
    gram = F.struct("start", (F.col("start") + length).alias("end"), F.substr("stretch", F.lit(1), length).alias("gram"))
    return places.join(known, "stretch", "left").groupBy("word").agg(F.collect_list(gram).alias("grams"))


def _affected(grams: Column, word: Column) -> Column:
    """The largest number of grams that cover one character of the word."""
    covering = lambda i: F.size(F.filter(grams, lambda g: (g.start <= i) & (i < g.end)))
    return F.array_max(F.transform(F.sequence(F.lit(1), F.char_length(word)), covering))


def _letters(word: Column) -> Column:
    """A bit for each character that the word has; one changed character changes two bits at most."""
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("bigint"), F.ascii(c) % 64)
    return F.aggregate(F.split(word, ""), F.lit(0).cast("bigint"), lambda bits, c: bits.bitwiseOR(bit(c)))


def near_words(words: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """All pairs ``a`` < ``b`` of distinct ``word`` values that one inserted, deleted or replaced character tells apart."""
    grams = materialize(variable_grams(words, frequent).withColumn("affected", _affected(F.col("grams"), F.col("word"))))
    placed = grams.select("word", "affected", F.explode("grams").alias("g")).select("word", "affected", "g.gram", "g.start")
    held = placed.groupBy("gram").agg(F.count("*").alias("held"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("held", "gram", "start"))), 1, F.first("affected") + 1)
    # Small numbers stand for the grams.  Grams with the same number count once in both words, so no pair is lost.
    texts = F.array_distinct(F.transform("grams.gram", lambda g: (F.xxhash64(g) % 32768).cast("smallint")))
    index = (placed.join(held, "gram").groupBy("word").agg(rarest.alias("rarest")).join(grams, "word")
             .select("word", _letters(F.col("word")).alias("letters"), texts.alias("grams"), F.greatest(F.size(texts) - F.col("affected"), F.lit(1)).alias("shared"), F.explode("rarest").alias("g"))
             .select("word", "letters", "grams", "shared", "g.gram", "g.start"))
    a, b = index.alias("a"), index.alias("b")
    close = ((F.col("a.gram") == F.col("b.gram")) & (F.col("a.word") < F.col("b.word"))
             & F.col("a.start").between(F.col("b.start") - 1, F.col("b.start") + 1)
             & (F.abs(F.char_length("a.word") - F.char_length("b.word")) <= 1)
             & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
             & (F.size(F.array_intersect("a.grams", "b.grams")) >= F.greatest("a.shared", "b.shared"))
             & (F.levenshtein("a.word", "b.word", 1) == 1))
    return a.join(b, close).select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from ``word`` over ``form``; the word itself without a form.

    Each round doubles the steps taken.  Forms grow more common at every step, so there are no circles."""
    reached = materialize(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        reached = moved.select("word", "root")


def spelling_variants(docs: DataFrame, occurrences: int = 5, frequent: int = FREQUENT) -> DataFrame:
    """Every word with at least ``occurrences``, its number of near words, its form and the root of its forms.

    The form is the most common near word, the first in code-point order among equals, if it is
    five times as common as the word.  Without such a word ``form`` and ``form_n`` are null.
    """
    words = materialize(count_words(docs).where(F.col("n") >= occurrences))
    pairs = near_words(words.select("word"), frequent)
    both = materialize(pairs).select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    near = (both.select(F.col("p.a").alias("word"), F.col("p.b").alias("other"))
            .join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("m"), "other")).alias("best"))
    common = -F.col("best.m") >= RATIO * F.col("n")
    formed = materialize(words.join(best, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.m")).alias("form_n")))
    return formed.join(follow_forms(formed), "word").select("word", "form", "root", "n", "n_near", "form_n")
