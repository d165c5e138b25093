"""Published versions: what later applications and interrupted publications see."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest

from tests.conftest import data_root
from tillscope.plans import notices, sales
from tillscope.sources import versions

SECOND_APPLICATION = """
import sys
from tillscope.plans import sales
from tillscope.session import build_session

spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.tillscope.tables.dir": sys.argv[1], "spark.checkpoint.dir": sys.argv[1] + "/scratch"})
sales.ingest = None  # an ingest would fail
print("found", *sales.store_month_revenue(spark, sys.argv[2]).first())
spark.stop()
"""


def test_a_later_application_reads_what_was_published(spark, tmp_path):
    small, root = os.path.join(data_root(), "sf0.001"), f"file:{tmp_path}/tables"
    spark.conf.set(versions.TABLES_DIR, root)
    try:
        want = sales.store_month_revenue(spark, small).first()
        repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        run = subprocess.run([sys.executable, "-c", SECOND_APPLICATION, root, small], capture_output=True, text=True, cwd=repo, timeout=300)
    finally:
        spark.conf.unset(versions.TABLES_DIR)
    assert f"found {' '.join(map(str, want))}" in run.stdout, run.stderr[-2000:]


def test_a_stopped_publication_leaves_the_earlier_version_current(spark, tmp_path):
    root = f"file:{tmp_path}/published"
    versions.publish_tables(spark, root, {"a": spark.range(3), "b": spark.range(4)}, "first")

    def stops(folder: str) -> None:
        spark.range(9).write.parquet(f"{folder}/a")
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        versions.publish(spark, root, stops)
    os.makedirs(tmp_path / "published" / "versions", exist_ok=True)
    (tmp_path / "published" / "versions" / "00000002").write_text("abc")  # one that is still being written
    assert [v.source for v in versions.versions(spark, root)] == ["first"] and versions.read_published(spark, root, "a").count() == 3
    third = versions.publish_tables(spark, root, {"a": spark.range(5)}, "second")
    assert third.number == 3 and versions.read_published(spark, root, "a").count() == 5 and versions.read_published(spark, root, "b", 1).count() == 4
    assert versions.latest(spark, root, "first").number == 1 and versions.latest(spark, root, "none") is None
    with pytest.raises(ValueError):
        versions.read_published(spark, root, "a", 2)


def test_versions_of_the_star_schema(spark):
    small = os.path.join(data_root(), "sf0.001")
    rows = sales.star_schema_history(spark, small).collect()
    totals = sales.build_fact_sales(spark, small).groupBy("store_id").count()
    assert {r.store_id: r.fact_rows for r in rows if r.version == 2} == {r.store_id: r["count"] for r in totals.collect()}
    assert {r.version for r in rows} == {1, 2} and sum(r.fact_rows for r in rows if r.version == 1) < sum(r.fact_rows for r in rows if r.version == 2)
    assert all(r.store_name for r in rows)


def test_reruns_of_the_ingest_agree(spark, monkeypatch):
    small = os.path.join(data_root(), "sf0.001")
    assert sales.dataset_checksum(spark, small).first().row_count == sales.curated_lines(spark, small).count()
    runs, ingest = [], sales.ingest
    monkeypatch.setattr(sales, "ingest", lambda raw, path, reports: ingest(raw.where(f"line_number < {90 - len(runs)}"), path, reports) or runs.append(path))
    with pytest.raises(RuntimeError, match="differ"):
        sales.dataset_checksum(spark, small)
    monkeypatch.undo()
    sales.publish_curated(spark, small)


def test_masks_are_applied_one_after_another():
    from tillscope.functions.text import normalize

    assert normalize("ref-12 12 2024", None) == "12 2024" and normalize("REF/TN-1 works", None) == "ref works"
    assert normalize("Due 3 March 2025 or MAY 4, 2025", "Rs. 5,000/- REF-9/a") == "due or"


def test_the_classifier_beats_any_fixed_threshold(spark):
    """With hundreds of labelled pairs, most wrong calls left are wrong labels."""
    path = os.path.join(data_root(), "sf0.1")
    rows = notices.learned_pair_classifier(spark, path).collect()
    best = max(r.accuracy for r in notices.threshold_sweep(spark, path).collect())
    assert sum(r.label == r.predicted for r in rows) / len(rows) > best
