"""Alerts for bursts: many users rating one movie in quick succession.

The stream keeps the runs of each movie in its state: first and last time, whether an alert
was raised, and only as many users as an alert needs.  A late rating can lengthen a run or
join two, so runs are kept for good; a movie has one run an hour at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelcraft.functions.time import is_epoch_seconds
from reelcraft.operators.timeline import BURST_GAP, BURST_USERS

ALERT = "movieId long, started_at long, ended_at long"
RUNS = "starts array<long>, ends array<long>, raised array<boolean>, users array<array<long>>"


class Run(NamedTuple):
    start: int
    end: int
    raised: bool
    users: list[int]


def runs_of(times: np.ndarray, users: np.ndarray, gap: int = BURST_GAP, enough: int = BURST_USERS) -> list[Run]:
    """The runs of one movie's ratings, with at most ``enough`` of each run's users."""
    order = np.argsort(times, kind="stable")
    times, users = times[order], users[order]
    edges = [0, *(np.flatnonzero(np.diff(times) > gap) + 1).tolist(), len(times)]
    return [Run(int(times[a]), int(times[b - 1]), False, np.unique(users[a:b])[:enough].tolist())
            for a, b in zip(edges, edges[1:], strict=False) if b > a]


def join_runs(runs: Iterable[Run], gap: int = BURST_GAP, enough: int = BURST_USERS) -> tuple[list[Run], list[Run]]:
    """The runs with those joined that are at most ``gap`` seconds apart, and those among them to raise an alert for."""
    joined: list[Run] = []
    for run in sorted(runs, key=lambda r: r.start):
        if joined and run.start - joined[-1].end <= gap:
            last = joined.pop()
            run = Run(last.start, max(last.end, run.end), last.raised or run.raised, sorted({*last.users, *run.users})[:enough])
        joined.append(run)
    due = [r for r in joined if len(r.users) >= enough and not r.raised]
    return [r._replace(raised=r.raised or len(r.users) >= enough) for r in joined], due


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    runs = [Run(*r) for r in zip(*state.get, strict=True)] if state.exists else []
    for batch in batches:
        runs += runs_of(batch["timestamp"].to_numpy(), batch["userId"].to_numpy())
    runs, due = join_runs(runs)
    state.update(tuple(list(column) for column in zip(*runs, strict=True)))
    yield pd.DataFrame({"movieId": [key[0]] * len(due), "started_at": [r.start for r in due], "ended_at": [r.end for r in due]}, dtype="int64")


def burst_alerts(ratings: DataFrame) -> DataFrame:
    """One row for each burst of a stream of ratings, when it first has enough users."""
    valid = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull() & is_epoch_seconds("timestamp"))
    return valid.select("movieId", "userId", "timestamp").groupBy("movieId").applyInPandasWithState(
        _update, ALERT, RUNS, "append", GroupStateTimeout.NoTimeout)
