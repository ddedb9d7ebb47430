"""Loading several files: independent outcomes, replacement and resumption,
on small CSV files written by the test."""

from __future__ import annotations

import os
import tempfile
import uuid

from reelcraft.sources import dataset

# Made-up rows in the dataset's CSV dialect.
FILES = {
    "movies": 'movieId,title,genres\n1,"Toy, The (1995)",Comedy\n2,"Say ""hi"" (2001)",""\n',
    "links": "movieId,imdbId,tmdbId\n1,0114709,862\n2,113497,\n",
    "genome_tags": "tagId,tag\n1,atmospheric\n2,dark\n",
}
BAD_LINKS = "movieId,imdbId,tmdbId\n1,tt0114709,862\n"


def _write(folder: str, files: dict[str, str]) -> dict[str, str]:
    os.makedirs(folder, exist_ok=True)
    manifest = {}
    for table, text in files.items():
        path = os.path.join(folder, f"{table}.csv")
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)
        manifest[table] = path
    return manifest


def _report(df):
    return {r["table"]: (r["status"], r["rows_added"]) for r in df.collect()}


def test_the_reason_of_a_failure_is_logged(spark, caplog):
    base = tempfile.mkdtemp(prefix="ds-")
    manifest = _write(f"{base}/csv", {"genome_tags": "tagId,tag\n1,dark\n\n"})
    assert _report(dataset.load_dataset(spark, manifest, f"{base}/tables", f"t{uuid.uuid4().hex[:6]}_")) == {"genome_tags": ("failed", 0)}
    assert "genome_tags" in caplog.text and "blank line" in caplog.text


def test_one_failure_does_not_stop_the_others(spark):
    base = tempfile.mkdtemp(prefix="ds-")
    manifest = _write(f"{base}/csv", {**FILES, "links": BAD_LINKS})
    prefix = f"t{uuid.uuid4().hex[:6]}_"
    report = _report(dataset.load_dataset(spark, manifest, f"{base}/tables", prefix))
    assert report == {"movies": ("loaded", 2), "links": ("failed", 0), "genome_tags": ("loaded", 2)}
    assert spark.table(prefix + "links").count() == 0


def test_reload_keeps_counts_and_old_rows_on_failure(spark):
    base = tempfile.mkdtemp(prefix="ds-")
    manifest = _write(f"{base}/csv", FILES)
    prefix = f"t{uuid.uuid4().hex[:6]}_"
    for _ in range(2):
        dataset.reload_dataset(spark, manifest, f"{base}/tables", prefix)
    counts = {r["table"]: r["row_count"] for r in dataset.table_row_counts(spark, list(FILES), prefix).collect()}
    assert counts == {"movies": 2, "links": 2, "genome_tags": 2}
    bad = _write(f"{base}/bad", {"links": BAD_LINKS})
    report = _report(dataset.reload_dataset(spark, bad, f"{base}/tables", prefix))
    assert report == {"links": ("failed", 0)}
    assert spark.table(prefix + "links").count() == 2


def test_resume_skips_finished_tables(spark):
    base = tempfile.mkdtemp(prefix="ds-")
    manifest = _write(f"{base}/csv", FILES)
    prefix = f"t{uuid.uuid4().hex[:6]}_"
    ledger = f"{base}/ledger"
    first = _report(dataset.resume_dataset_load(spark, {"movies": manifest["movies"]}, f"{base}/tables",
                                                ledger, prefix))
    assert first == {"movies": ("loaded", 2)}
    second = _report(dataset.resume_dataset_load(spark, manifest, f"{base}/tables", ledger, prefix))
    assert second == {"movies": ("skipped", 0), "links": ("loaded", 2), "genome_tags": ("loaded", 2)}
    counts = {r["table"]: r["row_count"] for r in dataset.table_row_counts(spark, list(FILES), prefix).collect()}
    assert counts == {"movies": 2, "links": 2, "genome_tags": 2}
