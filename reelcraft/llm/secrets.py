"""Find credentials in texts with fixed rules and a character convolutional network.

The rules find assigned passwords, access keys and long hex strings.  Where one
covers part of a value only, the whole value counts.  The network reads every other
value in an assignment, a URL or quotes, and every long key-like string, with the
characters before it.  It is trained on findings labelled by the rules and on made-up
ones, varied in letter case, alphabet and context, so it also finds credentials that
no rule describes.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .annotate import annotate
from .sampling import sample_by_key

ASSIGN = re.compile(r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)")
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
VALUE = re.compile(r"""://[^\s/:@"']*:([^\s/"']+)@"""                                      # the password in a URL
                   r"""|[:=]>?[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|(?!//)((?:(?![;,&][\w.-]+[:=])[^\s"'])+))"""
                   r"""|(?<!\w)(["'`])([^\s"'`]+)\5""")
# Parts of values that are surely no keys: a word in small letters or capitalised, or a number.
PLAIN = re.compile(r"[^\W\d_]?[^\W\d_A-Z]*|[\d,:]*")
FIRST_PLAIN = re.compile(r"[A-Z]{1,12}")  # the first word may also be in capitals
BETWEEN = re.compile(r"[\s'._/-]+")
NAMED = re.compile(r"(?i)pass|pwd|secret|token|key|cred|auth|://")
KINDS = ("assign", "access", "hex", "value", "network")  # order of findings that start together
FINDING = "array<struct<kind:string,start:int,end:int>>"
FINDING_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
BEFORE, WIDTH = 24, 72  # characters of context before a candidate, and of the whole window
UPPER = str.maketrans(ascii_lowercase, ascii_uppercase)  # keeps the length, unlike upper()
REACH = 5               # characters under one filter


def rule_findings(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of what the fixed rules find."""
    found = []
    lower = text.lower()
    if any(h in lower for h in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def values(text: str) -> list[tuple[int, int]]:
    """Spans of the values in assignments, URLs and quotes; closing punctuation of a sentence is not part of them."""
    out = []
    for m in VALUE.finditer(text):
        a, b = m.span(next(g for g in (1, 2, 3, 4, 6) if m[g]))
        if m[4]:
            b = a + len(m[4].rstrip(".,;"))
        if b > a:
            out.append((a, b))
    return out


def is_plain(value: str) -> bool:
    """Whether a value is made of ordinary words and numbers only.  The time grows in proportion to the value."""
    first, *rest = BETWEEN.split(value)
    return bool(PLAIN.fullmatch(first) or FIRST_PLAIN.fullmatch(first)) and all(map(PLAIN.fullmatch, rest))


def candidates(text: str, found: list[tuple[str, int, int]]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Spans that no finding overlaps, for the network to judge, and values that findings cover in part."""
    apart, partly, done = [], [], 0
    inside = set(values(text))
    by_start = sorted((a, b) for _, a, b in found)
    starts = [a for a, _ in by_start]
    furthest = [0, *accumulate((b for _, b in by_start), max)]  # the last end among the first findings
    for a, b in sorted([*inside, *(m.span() for m in CANDIDATE.finditer(text))], key=lambda s: (s[0], -s[1])):
        if furthest[bisect_left(starts, b)] > a:
            if (a, b) in inside and furthest[bisect_right(starts, a)] < b:
                partly.append((a, b))
        elif a >= done:  # not inside the candidate before it
            apart.append((a, b))
            done = b
    return apart, partly


def window(text: str, start: int, end: int) -> str:
    """The characters before a candidate and its own first ones."""
    return text[max(0, start - BEFORE):start].rjust(BEFORE, "\0") + text[start:min(end, start + WIDTH - BEFORE)].ljust(WIDTH - BEFORE, "\0")


def codes_of(windows: list[str]) -> np.ndarray:
    points = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(-1, WIDTH)
    return np.minimum(points, 127).astype(np.int64)


@dataclass
class CharNetwork:
    """One layer of filters, the strongest response of each in the context and in the candidate, and a linear output."""

    filters: np.ndarray   # reach, character, filter
    offset: np.ndarray
    out: np.ndarray
    scale: np.ndarray     # calibration: slope and intercept
    threshold: float = 0.5

    def respond(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pooled responses and the places they come from."""
        n = codes.shape[1] - REACH + 1
        response = self.offset + sum(self.filters[j][codes[:, j:j + n]] for j in range(REACH))
        parts = [response[:, :BEFORE], response[:, BEFORE:]]
        places = np.concatenate([parts[0].argmax(axis=1), parts[1].argmax(axis=1) + BEFORE], axis=1)
        return np.maximum(0, np.concatenate([p.max(axis=1) for p in parts], axis=1)), places

    def raw(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([self.respond(c)[0] @ self.out[:-1] + self.out[-1]
                               for c in np.array_split(codes, len(codes) // 2048 + 1)])

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return _logistic(self.raw(codes) * self.scale[0] + self.scale[1])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def vary(windows: list[str], labels: list[int], seed: int, made_up: int = 300) -> tuple[list[str], np.ndarray]:
    """The labelled windows with variants: upper-case windows, findings in another alphabet or without context.

    Made-up examples of both labels are added, so that rare findings suffice."""
    chance = np.random.default_rng(seed)
    alphabets = ["0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
                 "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"]
    draw = lambda letters, n: "".join(chance.choice([*letters], n))
    texts, out = [*windows], [*labels]
    contexts = [w[:BEFORE] for w in windows] or ["and then the word was "]
    for w in [w for w, y in zip(windows, labels, strict=True) if y][:made_up]:
        texts += [w[:BEFORE] + w[BEFORE:].translate(UPPER), contexts[chance.integers(len(contexts))] + w[BEFORE:]]
        out += [1, 1]
    upper = [w.translate(UPPER) for w, y in zip(windows, labels, strict=True) if not y][:made_up]
    texts, out = texts + upper, out + [0] * len(upper)
    for _ in range(made_up):
        context = contexts[chance.integers(len(contexts))]
        key = draw(alphabets[chance.integers(4)], chance.integers(20, 45))
        letters = draw(ascii_uppercase + ascii_lowercase, chance.integers(20, 45))
        plain = [draw("0123456789", chance.integers(16, 20)), "-".join(draw("0123456789", 4) for _ in range(4)),
                 draw("etaoinshrdlu", chance.integers(14, 30)) + draw("0123456789", 2), draw("etaoinshrdlu", chance.integers(16, 30)),
                 "_".join(draw("etaoinshrdlu", 6) for _ in range(3)) + "_1"][chance.integers(5)]
        for value, y in ((key, 1), (letters, 1), (plain, 0), (plain, 0)):
            texts.append(window(context + value, len(context), len(context) + len(value)))
            out.append(y)
        # The same kinds of short values are credentials after one name and harmless after another.
        word = draw("etaoinshrdlu", chance.integers(4, 9))
        short = [word, word.title() + draw("0123456789", chance.integers(1, 5)) + draw("!?#$%@", 1), word + draw("0123456789", 3),
                 draw(ascii_lowercase + ascii_uppercase + "0123456789!@#$%^&*", chance.integers(6, 16))][chance.integers(4)]
        secret = chance.choice(["password", "passwd", "pwd", "pass", "db_password", "PASSWORD", "Password", "secret", "token", "api_key"])
        other = chance.choice(["name", "title", "colour", "note", "city", "user", "host", "file", "version", "class", "said", word])
        sign = chance.choice(["=", " = ", ": ", ":", '="', " = '", '": "'])
        for before, value, y in ((secret + sign, short, 1), (f"://{word}:", short, 1), (other + sign, short, 0), (other + sign, word, 0),
                                 *[(secret + sign, draw(ascii_lowercase, n), 0) for n in (1, 2, 3, 3)], (f' {word} "', word, 0)):
            before = context[len(before):] + before
            texts.append(window(before + value, len(before), len(before) + len(value)))
            out.append(y)
    return texts, np.array(out)


def train(windows: list[str], labels: list[int], filters: int = 24, steps: int = 500, recall: float = 0.98,
          seed: int = 5) -> CharNetwork:
    """Fit on labelled windows; the threshold is the highest that keeps ``recall`` on a held-out quarter, and 0.5 at least."""
    texts, label = vary(windows, labels, seed)
    codes = codes_of(texts)
    chance = np.random.default_rng(seed)
    held = chance.random(len(codes)) < 0.25
    net = CharNetwork(chance.normal(0, 0.2, (REACH, 128, filters)), np.zeros(filters),
                      chance.normal(0, 0.2, 2 * filters + 1), np.array([1.0, 0.0]))
    weights = [net.filters, net.offset, net.out]
    mean, spread = ([np.zeros_like(w) for w in weights] for _ in range(2))
    pools = [np.flatnonzero(~held & (label == y)) for y in (0, 1)]
    for step in range(1, steps + 1):
        some = np.concatenate([chance.choice(p, 192) for p in pools])
        pooled, places = net.respond(codes[some])
        wrong = (_logistic(pooled @ net.out[:-1] + net.out[-1]) - label[some]) / len(some)
        back = wrong[:, None] * net.out[:-1] * (pooled > 0)
        grads = [np.zeros_like(w) for w in weights]
        filter_no = np.tile(np.arange(filters), 2)
        for j in range(REACH):
            np.add.at(grads[0][j], (codes[some][np.arange(len(some))[:, None], places + j], filter_no), back)
        grads[1] += back.reshape(len(some), 2, filters).sum(axis=(0, 1))
        grads[2] += np.append(pooled.T @ wrong, wrong.sum())
        for w, g, m, s in zip(weights, grads, mean, spread, strict=True):  # Adam
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= 0.01 * m / (1 - 0.9 ** step) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    x = np.c_[net.raw(codes[held]), np.ones(held.sum())]
    for _ in range(20):
        p = _logistic(x @ net.scale)
        net.scale = net.scale + np.linalg.solve((x * (p * (1 - p) + 0.01)[:, None]).T @ x + np.eye(2),
                                                x.T @ (label[held] - p) - (net.scale - [1.0, 0.0]))
    net.threshold = max(0.5, float(np.quantile(net.probability(codes[held][label[held] == 1]), 1 - recall)))
    return net


def _windows(texts: pa.Array) -> list:
    """Windows over the rules' findings (label 1) and over plain values (label 0); other values have no sure label."""
    out = []
    for text in texts.to_pylist():
        text = text or ""
        found = rule_findings(text)
        spans = [(a + m.start(), a + m.end(), 1) for _, a, b in found if (m := CANDIDATE.search(text[a:b]))]
        spans += [(a, b, 0) for a, b in candidates(text, found)[0]
                  if is_plain(text[a:b]) and not NAMED.search(text[max(0, a - BEFORE):a])]
        out.append([{"window": window(text, a, b), "label": y} for a, b, y in spans])
    return [pa.array(out, pa.list_(pa.struct([("window", pa.string()), ("label", pa.int32())])))]


def train_on(docs: DataFrame, rows: int = 6000) -> CharNetwork:
    """Fit the network on the labelled windows of at most ``rows`` documents."""
    sample = sample_by_key(docs.select("doc_id", "text"), rows)
    found = (annotate(sample, lambda: _windows, "found array<struct<window:string,label:int>>", keep=["doc_id"])
             .select(F.explode("found").alias("f")).select("f.*").distinct().orderBy("window", "label").toPandas())
    return train(found.window.tolist(), found.label.tolist())


def findings(texts: list[str | None], net: CharNetwork) -> list[list[tuple[str, int, int]]]:
    """All findings of each text by start, then kind."""
    out, spans, windows = [], [], []
    for i, text in enumerate(texts):
        out.append(rule_findings(text or ""))
        apart, partly = candidates(text or "", out[-1])
        out[-1] += [("value", a, b) for a, b in partly]
        for a, b in apart:
            spans.append((i, a, b))
            windows.append(window(text, a, b))
    if windows:
        for (i, a, b), p in zip(spans, net.probability(codes_of(windows)), strict=True):
            if p >= net.threshold:
                out[i].append(("network", a, b))
    return [sorted(f, key=lambda x: (x[1], KINDS.index(x[0]))) for f in out]


def _scanner(net: CharNetwork):
    return lambda texts: [pa.array([[dict(zip(("kind", "start", "end"), f, strict=True)) for f in row]
                                    for row in findings(texts.to_pylist(), net)], FINDING_TYPE)]


def find_secrets(docs: DataFrame, net: CharNetwork, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``findings``: kind, start and end of every credential, in code points, end exclusive.

    A null or empty text has none."""
    return annotate(docs, partial(_scanner, net), f"findings {FINDING}", keep)


def redact(text: str | None, found: list[tuple[str, int, int]], mark: str = "[REDACTED]") -> str | None:
    """The text with every stretch covered by findings replaced by ``mark``."""
    if not found:
        return text
    out, done = [], 0
    for _, a, b in found:
        if a >= done:
            out += [text[done:a], mark]
        done = max(done, b)
    return "".join([*out, text[done:]])


def _redactor(net: CharNetwork):
    def run(texts: pa.Array) -> list:
        rows = texts.to_pylist()
        return [pa.array([redact(t, f) for t, f in zip(rows, findings(rows, net), strict=True)], pa.string())]

    return run


def redact_secrets(docs: DataFrame, net: CharNetwork) -> DataFrame:
    """``docs`` with the credentials in ``text`` replaced by a mark; other columns stay."""
    return annotate(docs, partial(_redactor, net), "text string")


def secret_spans(docs: DataFrame) -> DataFrame:
    """Per document the number of findings by rule, a digest of them and all spans as text."""
    found = find_secrets(docs, train_on(docs), keep=["doc_id"])
    number = lambda kind: F.size(F.filter("findings", lambda f: f.kind == kind)).cast("bigint").alias("n_" + kind)
    spans = lambda f: F.array_join(F.transform(f, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select("doc_id", *map(number, KINDS[:3]),
                        F.sha2(spans(F.filter("findings", lambda f: f.kind.isin(*KINDS[:3]))), 256).alias("base_sha256"),
                        spans(F.col("findings")).alias("spans"))
