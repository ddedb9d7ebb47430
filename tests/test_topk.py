"""The blocked top-k operator against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from reelcraft.operators.ann import approx_top_k_by_dot


def _brute(q, it, k, exclude_self=False, normalize=False, exclude=None):
    out = {}
    for qid, qv in q:
        qv = np.asarray(qv, float)
        if normalize:
            if np.linalg.norm(qv) == 0:
                continue
            qv = qv / np.linalg.norm(qv)
        cands = []
        for iid, iv in it:
            iv = np.asarray(iv, float)
            if normalize:
                if np.linalg.norm(iv) == 0:
                    continue
                iv = iv / np.linalg.norm(iv)
            if exclude_self and iid == qid:
                continue
            if exclude and iid in exclude.get(qid, ()):
                continue
            cands.append((-float(qv @ iv), iid))
        out[qid] = [(iid, -s) for s, iid in sorted(cands)[:k]]
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "id long, features array<float>")


def _rows(rng, n, dim, ids=None, ties=False):
    ids = ids if ids is not None else list(range(1, n + 1))
    vals = rng.integers(0, 3, size=(n, dim)) if ties else rng.random((n, dim))
    return [(int(i), [float(x) for x in v]) for i, v in zip(ids, vals)]


def _as_dict(df):
    if "items" in df.columns:
        return {r.qid: list(zip(r["items"], r["scores"])) for r in df.collect()}
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.qid, r.rank)):
        out.setdefault(r.qid, []).append((r.item, r.score))
    return out


def _same(got, want):
    assert set(got) == set(want)
    for key in want:
        assert [i for i, _ in got[key]] == [i for i, _ in want[key]], key
        assert np.allclose([s for _, s in got[key]], [s for _, s in want[key]], rtol=1e-6)


def test_pruned_search_is_exact_when_all_clusters_may_be_visited(spark):
    rng = np.random.default_rng(11)
    q = _rows(rng, 60, 5)
    it = _rows(rng, 200, 5, ids=list(range(1000, 1200)))
    got = _as_dict(approx_top_k_by_dot(_frame(spark, q), _frame(spark, it), 10, probe_share=1.0))
    _same(got, _brute(q, it, 10))
