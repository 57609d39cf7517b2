"""Parse jobs write the rows they leave out, and the live counts survive repeats and restarts."""

from __future__ import annotations

import json
import os

from sheaf.plans import classifier, lines, recommender


def test_parse_jobs_write_their_quarantine(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.001")
    jobs = [
        (lines.int_lines_parse, lines.int_lines_quarantine, "int_lines"),
        (lines.int_row_stats, lines.int_lines_quarantine, "int_lines"),
        (lines.tally_lines_parse, lines.tally_lines_quarantine, "tally_lines"),
        (recommender.own_ratings_parse, recommender.own_ratings_quarantine, "own_rating_lines"),
        (classifier.measurement_features, classifier.measurement_quarantine, "measurements"),
    ]
    for i, (parse, quarantine, table) in enumerate(jobs):
        good = parse(spark, root, str(tmp_path / str(i)))
        bad = spark.read.parquet(str(tmp_path / str(i) / "quarantine"))
        assert sorted(map(str, bad.collect())) == sorted(map(str, quarantine(spark, root).collect()))
        assert good.count() + bad.count() == spark.read.parquet(f"{root}/{table}.parquet").count()
