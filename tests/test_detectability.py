"""Properties of detectability scoring and refinement on the donor-filled generation series."""

import numpy as np
from pyspark.sql import functions as F

from gridlens.operators.detectability import DetectOptions, refine_segment, score_segment
from gridlens.plans import jobs


def test_scores_are_bounded_and_segments_cover_filled_points(spark, small_root):
    det = jobs.fill_detectability(spark, small_root)
    bad = det.where((F.col("score") < 0) | (F.col("score") > 1) | (F.col("edge") < 0) | (F.col("edge") > 1) | (F.col("ks") < 0) | (F.col("ks") > 1))
    assert bad.count() == 0
    filled = jobs._donor_filled(spark, small_root).where("filled").count()
    assert det.agg(F.sum("points")).first()[0] == filled


def test_refinement_keeps_observed_values(spark, small_root):
    base = jobs._donor_filled(spark, small_root).select("map_code", "production_type", "ts", F.col("generation_mw").alias("before"), "filled")
    refined = jobs.refine_fills(spark, small_root).select("map_code", "production_type", "ts", F.col("generation_mw").alias("after"), "refined")
    j = base.join(refined, ["map_code", "production_type", "ts"])
    assert j.where(~F.col("filled") & ~F.col("after").eqNullSafe(F.col("before"))).count() == 0
    assert j.where(F.col("refined") & ~F.col("filled")).count() == 0


def test_a_smooth_continuation_scores_lower_than_a_jump():
    t = np.arange(200, dtype=float)
    series = 100 + 10 * np.sin(2 * np.pi * t / 24)
    left, right = series[52:100], series[106:154]
    smooth = series[100:106]
    jump = smooth + 500
    opts = DetectOptions()
    assert score_segment(smooth, left, right, opts)[0] < score_segment(jump, left, right, opts)[0]


def test_refinement_never_makes_a_segment_more_visible():
    chance = np.random.default_rng(3)
    opts = DetectOptions()
    reached = worse_before = 0
    for length in (1, 2, 3, 6, 12, 24) * 5:
        series = 1000 + 50 * np.sin(np.arange(96 + length) / 4) + chance.normal(0, 5, 96 + length)
        left, right = series[:48], series[48 + length :]
        segment = series[48 : 48 + length] * 0.2 + chance.normal(0, 60, length)
        before = score_segment(segment, left, right, opts)[0]
        values, score, _ = refine_segment(segment, left, right, opts)
        assert score == score_segment(values, left, right, opts)[0] <= before
        assert score <= opts.target or score < before
        worse_before += before > opts.target
        reached += before > opts.target >= score
    assert reached >= 0.9 * worse_before > 0


def test_a_segment_without_surroundings_stays():
    values, _, rounds = refine_segment(np.array([1.0, 5.0]), np.zeros(0), np.zeros(0), DetectOptions())
    assert values.tolist() == [1.0, 5.0] and rounds == 0
