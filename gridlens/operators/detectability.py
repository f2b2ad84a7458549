"""How visible are filled segments, and iterative refinement until they blend in.

A filled segment is a maximal run of filled points.  Its detectability is
``0.35 * edge + 0.25 * variance + 0.20 * autocorr + 0.20 * ks`` against the
``side`` (48) observed points on each side:

* edge: mean over both sides of ``clip((jump - mean|d|) / (3 * std|d|), 0, 1)``,
  where ``jump`` is the step into/out of the segment and ``d`` are the
  differences of the ``edge_points`` (24) neighbouring points;
* variance: ``clip(|ln(var(segment) / var(context))| / 2, 0, 1)`` (3+ points each);
* autocorr: absolute difference of lag-1 autocorrelations (10+ points each);
* ks: ``1 - p`` of the two-sample Kolmogorov-Smirnov test (5+ points each).

Refinement searches for a version of the segment with a lower score, until
that reaches the target or no step lowers it any more.

Distribution: rows are copied into fixed blocks of a series with a halo of
``side + max_gap`` points; each segment is handled in the block holding its
start, one ``applyInPandas`` group per (series, block).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType, TimestampType


@dataclass(frozen=True)
class DetectOptions:
    side: int = 48
    edge_points: int = 24
    max_gap: int = 24
    block: int = 2048
    target: float = 0.3
    max_iter: int = 50


def _clip01(x: float) -> float:
    return float(min(max(x, 0.0), 1.0))


def _lag1(x: np.ndarray) -> float:
    if len(x) < 3 or np.std(x[:-1]) <= 1e-12 or np.std(x[1:]) <= 1e-12:
        return 0.0
    return float(np.corrcoef(x[:-1], x[1:])[0, 1])


def _ks_pvalue(a: np.ndarray, b: np.ndarray) -> float:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value."""
    a, b = np.sort(a), np.sort(b)
    allv = np.concatenate([a, b])
    cdf_a = np.searchsorted(a, allv, side="right") / len(a)
    cdf_b = np.searchsorted(b, allv, side="right") / len(b)
    d = float(np.max(np.abs(cdf_a - cdf_b)))
    en = np.sqrt(len(a) * len(b) / (len(a) + len(b)))
    lam = (en + 0.12 + 0.11 / en) * d
    if lam < 1e-3:
        return 1.0
    j = np.arange(1, 101)
    p = 2.0 * np.sum((-1.0) ** (j - 1) * np.exp(-2.0 * (j ** 2) * lam ** 2))
    return float(min(max(p, 0.0), 1.0))


def score_segment(seg: np.ndarray, left: np.ndarray, right: np.ndarray, opts: DetectOptions) -> tuple[float, float, float, float, float]:
    """(score, edge, variance, autocorr, ks) of one segment given observed neighbours (NaN-free arrays)."""
    edges = []
    for nb, jump in ((left[-opts.edge_points:], (seg[0] - left[-1]) if len(left) else None), (right[: opts.edge_points], (right[0] - seg[-1]) if len(right) else None)):
        if jump is None or len(nb) < 2:
            continue
        d = np.abs(np.diff(nb))
        m, s = d.mean(), d.std()
        j = abs(jump)
        edges.append(_clip01((j - m) / (3 * s)) if s > 1e-12 else (1.0 if j > m + 1e-12 else 0.0))
    edge = float(np.mean(edges)) if edges else 0.0
    ctx = np.concatenate([left, right])
    variance = autocorr = ks = 0.0
    if len(seg) >= 3 and len(ctx) >= 3:
        vs, vc = np.var(seg), np.var(ctx)
        if vs > 1e-12 and vc > 1e-12:
            variance = _clip01(abs(np.log(vs / vc)) / 2)
        elif abs(vs - vc) > 1e-12:
            variance = 1.0
    if len(seg) >= 10 and len(ctx) >= 10:
        autocorr = _clip01(abs(_lag1(seg) - _lag1(ctx)))
    if len(seg) >= 5 and len(ctx) >= 5:
        ks = 1.0 - _ks_pvalue(seg, ctx)
    score = 0.35 * edge + 0.25 * variance + 0.20 * autocorr + 0.20 * ks
    return score, edge, variance, autocorr, ks


def _directions(seg: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ways to change a segment, one per row: toward the line between its neighbours, toward a mirror image of both sides, up, tilted and stretched."""
    near = np.concatenate([left, right])
    spread = near.std()
    place = np.linspace(-1.0, 1.0, len(seg)) if len(seg) > 1 else np.zeros(1)
    ends = (left[-1] if len(left) else right[0]), (right[0] if len(right) else left[-1])
    line = np.interp(np.arange(1, len(seg) + 1), [0, len(seg) + 1], ends)
    sides = [side for side in (left[::-1], right[::-1]) if len(side)]
    # The mirror image starts as the left side ends and ends as the right side starts.
    images = [np.resize(sides[0], len(seg)), np.resize(sides[-1][::-1], len(seg))[::-1]]
    mirrored = images[0] + (images[1] - images[0]) * (place + 1) / 2
    return np.vstack([line - seg, mirrored - seg, np.full(len(seg), spread), spread * place, seg - seg.mean()])


def refine_segment(seg: np.ndarray, left: np.ndarray, right: np.ndarray, opts: DetectOptions) -> tuple[np.ndarray, float, int]:
    """Search for a version of a segment that blends in better; returns (values, score, rounds).

    Each round tries a step forth and back along every direction and keeps the
    best one if it lowers the score; else steps are halved.  So the score
    never rises.  A segment without observed surroundings stays as it is.
    """
    best, score, step, rounds = seg, score_segment(seg, left, right, opts)[0], 1.0, 0
    if not len(left) and not len(right):
        return best, score, rounds
    while score > opts.target and rounds < opts.max_iter and step > 0.01:
        rounds += 1
        moves = step * _directions(best, left, right)
        tried = [(score_segment(x, left, right, opts)[0], i) for i, x in enumerate(best + np.vstack([moves, -moves]))]
        lowest, chosen = min(tried)
        if lowest < score - 1e-9:
            best, score = best + np.vstack([moves, -moves])[chosen], lowest
        else:
            step /= 2
    return best, score, rounds


SEGMENT_SCHEMA = StructType(
    [
        StructField("segment_start", TimestampType()),
        StructField("segment_end", TimestampType()),
        StructField("points", LongType()),
        StructField("score", DoubleType()),
        StructField("edge", DoubleType()),
        StructField("variance", DoubleType()),
        StructField("autocorr", DoubleType()),
        StructField("ks", DoubleType()),
    ]
)


def _segments(pdf: pd.DataFrame, opts: DetectOptions):
    """Yield (start index, end index, values, observed, positions) per filled segment starting in the group's own block."""
    pdf = pdf.sort_values("_pos").drop_duplicates("_pos")
    pos = pdf["_pos"].to_numpy(dtype=np.int64)
    vals = pdf["_v"].to_numpy(dtype="float64")
    filled = pdf["_filled"].to_numpy(dtype=bool)
    block = int(pdf["_block"].iloc[0])
    lo, hi = block * opts.block, (block + 1) * opts.block
    i = 0
    while i < len(pos):
        if not filled[i]:
            i += 1
            continue
        j = i
        while j + 1 < len(pos) and filled[j + 1] and pos[j + 1] == pos[j] + 1:
            j += 1
        if lo <= pos[i] < hi and (i > 0 or pos[i] == 0):
            before = vals[max(0, i - opts.side): i]
            after = vals[j + 1: j + 1 + opts.side]
            before = before[~np.isnan(before) & ~filled[max(0, i - opts.side): i]]
            after = after[~np.isnan(after) & ~filled[j + 1: j + 1 + opts.side]]
            yield i, j, vals, before, after, pdf
        i = j + 1


def _detect_fn(keys: Sequence[str], time: str, opts: DetectOptions, schema: StructType):
    def detect(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for i, j, vals, before, after, sorted_pdf in _segments(pdf, opts):
            seg = vals[i: j + 1]
            if np.isnan(seg).any():
                continue
            score, edge, variance, autocorr, ks = score_segment(seg, before, after, opts)
            ts = sorted_pdf[time].to_numpy()
            row = {k: sorted_pdf[k].iloc[0] for k in keys}
            row.update(segment_start=ts[i], segment_end=ts[j], points=j - i + 1, score=score, edge=edge, variance=variance, autocorr=autocorr, ks=ks)
            out.append(row)
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return detect


def _refine_fn(keys: Sequence[str], time: str, opts: DetectOptions, schema: StructType):
    def refine(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for i, j, vals, before, after, sorted_pdf in _segments(pdf, opts):
            seg = vals[i: j + 1]
            if np.isnan(seg).any():
                continue
            ts = sorted_pdf[time].to_numpy()
            key_vals = [sorted_pdf[k].iloc[0] for k in keys]
            x, score, rounds = refine_segment(seg, before, after, opts)
            for k in range(len(x)):
                out.append({**dict(zip(keys, key_vals)), time: ts[i + k], "_refined": float(x[k]), "_score": score, "_rounds": rounds})
        return pd.DataFrame(out, columns=[f.name for f in schema.fields])

    return refine


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _blocked(filled: DataFrame, keys: Sequence[str], time: str, value: str, opts: DetectOptions) -> DataFrame:
    """Rows of series that have filled points, copied into the blocks whose halo covers them."""
    halo = opts.side + opts.max_gap + 1
    w_pos = F.col("_pos")
    d = filled.select(*keys, time, F.col(value).alias("_v"), F.col("filled").alias("_filled"), "_pos")
    lo = F.floor((w_pos - halo) / opts.block)
    hi = F.floor((w_pos + halo) / opts.block)
    copies = d.select("*", F.explode(F.sequence(F.greatest(lo, F.lit(0)).cast("long"), hi.cast("long"))).alias("_block"))
    work_blocks = d.where("_filled").select(*keys, (w_pos / opts.block).cast("long").alias("_block")).distinct()
    return copies.join(work_blocks, [*keys, "_block"], "left_semi")


def with_positions(filled: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Grid position of every row of a filled regular series (rows are consecutive grid points)."""
    return filled.withColumn("_pos", F.row_number().over(Window.partitionBy(*keys).orderBy(time)) - 1)


def detectability(filled: DataFrame, keys: Sequence[str], time: str, value: str, opts: DetectOptions = DetectOptions()) -> DataFrame:
    """Detectability terms and score per filled segment of a filled grid (columns ``value`` and ``filled``)."""
    schema = StructType([*[filled.schema[k] for k in keys], *SEGMENT_SCHEMA.fields])
    work = _blocked(with_positions(filled, keys, time), keys, time, value, opts)
    return work.groupBy(*keys, "_block").applyInPandas(_detect_fn(keys, time, opts, schema), schema)


def refine_fills(filled: DataFrame, keys: Sequence[str], time: str, value: str, opts: DetectOptions = DetectOptions()) -> DataFrame:
    """The filled grid with each filled segment refined toward the detectability target; adds ``score`` and ``rounds``."""
    schema = StructType(
        [
            *[filled.schema[k] for k in keys],
            StructField(time, TimestampType()),
            StructField("_refined", DoubleType()),
            StructField("_score", DoubleType()),
            StructField("_rounds", LongType()),
        ]
    )
    work = _blocked(with_positions(filled, keys, time), keys, time, value, opts)
    refined = work.groupBy(*keys, "_block").applyInPandas(_refine_fn(keys, time, opts, schema), schema)
    out = filled.join(refined, [*keys, time], "left")
    return out.select(
        *keys, time,
        F.coalesce(F.col("_refined"), F.col(value)).alias(value),
        "created_row", "filled",
        F.col("_refined").isNotNull().alias("refined"),
        F.col("_score").alias("score"),
        F.col("_rounds").alias("rounds"),
    )
