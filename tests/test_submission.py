"""Submission layout: template order, template columns, zeros for missing cells."""

from __future__ import annotations

from assayframe.operators.prepare import attach_labels
from assayframe.sources.submission import wide_predictions, write_predictions


def test_wide_predictions_follow_the_template(spark, tmp_path):
    template = spark.createDataFrame([("t3", 0.5, 0.5), ("t1", 0.5, 0.5), ("t2", 0.5, 0.5)],
                                     "sig_id string, b_label double, a_label double").coalesce(1)
    preds = spark.createDataFrame(
        [("t1", "a_label", 0.1), ("t1", "b_label", 0.2), ("t3", "a_label", 0.3),
         ("t9", "a_label", 0.9), ("t2", "other", 0.7)], "sig_id string, label string, p double")
    out = wide_predictions(preds, template)
    assert out.columns == ["sig_id", "b_label", "a_label"]
    assert [tuple(r) for r in out.collect()] == [("t3", 0.0, 0.3), ("t1", 0.2, 0.1), ("t2", 0.0, 0.0)]
    path = str(tmp_path / "submission")
    write_predictions(preds, template, path)
    back = spark.read.option("header", True).option("inferSchema", True).csv(path)
    assert back.count() == 3 and back.columns == ["sig_id", "b_label", "a_label"]


def test_attach_labels_is_an_inner_join(spark):
    feats = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 2.0)], "sig_id string, g_0 double")
    labels = spark.createDataFrame([("b", 1), ("c", 0)], "sig_id string, moa int")
    assert sorted(tuple(r) for r in attach_labels(feats, labels).collect()) == [("b", 2.0, 1), ("b", 2.0, 1)]
