"""Toxic passages and a toxicity score of documents.

Every token has log-odds of toxic against other text.  Passages are the
segments of a document whose log-odds add up highest; how surprising such a
sum is in clean text follows an extreme-value distribution.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import ALPHANUMERIC, hash_words, slices, text_bytes, word_spans
from gridlens.llm.tables import sample, saved

#: Tokens are told apart by hash; this many log-odds are kept.
BUCKETS = 1 << 18


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    return (hash_words(data, starts, ends) >> np.uint64(46)).astype(np.int64), first, starts - np.repeat(offsets[:-1], np.diff(first)), ends - np.repeat(offsets[:-1], np.diff(first))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches):
        tokens, first, *_ = _tokens(batch["text"])
        toxic = np.repeat(batch["toxic"].to_numpy(), np.diff(first))
        for label in (0, 1):
            counts[label] += np.bincount(tokens[toxic == label], minlength=BUCKETS)
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.record_batch({"token": pa.array(seen.astype(np.int32)), "clean": pa.array(counts[0, seen]), "toxic": pa.array(counts[1, seen])})


def log_odds(clean: np.ndarray, toxic: np.ndarray, prior: float = 0.05) -> np.ndarray:
    """Log-odds of each token, drawn toward 0 by a Dirichlet prior and by two standard errors.

    The prior has the mix of tokens of both classes and ``prior`` times their number.
    """
    alpha = prior * (clean + toxic + 0.01)
    clean, toxic = clean + alpha, toxic + alpha
    odds = np.log(toxic / (toxic.sum() - toxic)) - np.log(clean / (clean.sum() - clean))
    return np.sign(odds) * np.maximum(np.abs(odds) - 2 * np.sqrt(1 / toxic + 1 / clean), 0)


def best_segments(scores: np.ndarray) -> list[tuple[float, int, int]]:
    """All maximal scoring segments as (sum, start, end), in time that grows in line with the scores.

    A segment keeps the place of the last one before it that begins at a lower
    sum.  Searches go from place to place, so those in between are passed by
    once and never looked at again.
    """
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[float, float, int, int, int]] = []  # sum before, sum after, start, end, place of the last lower one
    for at in np.flatnonzero(scores > 0).tolist():
        left, right, start, end = float(sums[at]), float(sums[at + 1]), at, at + 1
        place = len(found) - 1
        while place >= 0 and found[place][0] >= left:
            place = found[place][4]
        while place >= 0 and found[place][1] < right:
            left, _, start, _, lower = found[place]
            del found[place:]
            place = lower
        found.append((left, right, start, end, place))
    return [(right - left, start, end) for left, right, start, end, _ in found]


def _decay(scores: np.ndarray, shares: np.ndarray) -> float:
    """The positive root of sum(share * exp(root * score)) = 1: how fast high sums get rare in clean text."""
    low, high = 0.0, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if np.sum(shares * np.exp(np.minimum(middle * scores, 600))) < 1 else (low, middle)
    return max(low, 1e-6)


def _surprise(texts: pa.Array, model: dict) -> tuple[np.ndarray, list[list[tuple[float, int, int]]]]:
    """Per text the summed surprise of its significant segments, and these with their surprise and byte range."""
    tokens, first, starts, ends = _tokens(texts)
    scores = model["scores"][tokens]
    positive = np.concatenate([[0], np.cumsum(scores > 0)])[first]
    totals, passages = np.zeros(len(texts)), [[] for _ in range(len(texts))]
    for row in np.flatnonzero(np.diff(positive)).tolist():
        begin, end = int(first[row]), int(first[row + 1])
        for total, a, b in best_segments(scores[begin:end]):
            # Natural log of one over the expected number of such segments in a clean text of this length.
            surprise = model["decay"] * total - np.log(model["rate"] * (end - begin))
            if surprise > 0:
                totals[row] += surprise
                passages[row].append((float(surprise), int(starts[begin + a]), int(ends[begin + b - 1])))
    return totals, passages


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, sample_per_label: int = 6000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> dict:
    """Token scores and calibration, fitted on at most ``sample_per_label`` documents with label 1 and as many with label 0, chosen by a hash of the id."""
    marked = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("toxic in (0, 1) and id is not null")
    chosen = sample(marked, "toxic", sample_per_label)
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    learned = saved(texts.join(F.broadcast(chosen), "id"))
    counts = np.zeros((2, BUCKETS))
    for row in learned.mapInArrow(_class_counts, "token int, clean long, toxic long").groupBy("token").agg(F.sum("clean"), F.sum("toxic")).toLocalIterator():
        counts[:, row[0]] = row[1:]
    odds = log_odds(*counts)
    shares = counts[0] / max(counts[0].sum(), 1)
    # Sums must fall on average in clean text, else any long text would be one segment.
    scores = odds - max(0.2, float(np.sum(odds * shares)) + 0.2)
    model = {"scores": scores, "decay": _decay(scores, shares), "rate": max(float(shares[scores > 0].sum()), 1e-6), "slope": 1.0, "middle": 1.0}
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def surprises(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield pa.record_batch({"toxic": batch["toxic"], "surprise": pa.array(_surprise(batch["text"], shared.value)[0])})

    fitted = np.array([tuple(row) for row in learned.mapInArrow(surprises, "toxic int, surprise double").collect()]).reshape(-1, 2)
    model["slope"], model["middle"] = _logistic(np.log1p(fitted[:, 1]), fitted[:, 0])
    return model


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope (above 0) and middle of a logistic curve through the labels, by Newton steps with a slight penalty."""
    weights = np.zeros(2)
    inputs = np.column_stack([np.ones(len(values)), values])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 0.01 * np.eye(2)
        weights += np.linalg.solve(curve, inputs.T @ (labels - chance) - 0.01 * weights)
    slope = max(float(weights[1]), 1e-3)
    return slope, float(-weights[0] / slope)


def score_toxicity(documents: DataFrame, model: dict, text_column: str = "text") -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``passages``.

    Passages are the significant segments with their ``surprise``, ``start``
    and ``end`` in UTF-8 bytes.  Null and empty texts score like text without
    any passage.  Columns of these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        totals, passages = [np.zeros(0)], []
        for batch in slices(iter([pa.record_batch({"text": texts})])):
            total, found = _surprise(batch["text"], shared.value)
            totals.append(total)
            passages += [[dict(zip(("surprise", "start", "end"), p)) for p in row] for row in found]
        chance = 1 / (1 + np.exp(-np.clip(shared.value["slope"] * (np.log1p(np.concatenate(totals)) - shared.value["middle"]), -30, 30)))
        kind = pa.list_(pa.struct([("surprise", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.StructArray.from_arrays([pa.array(chance), pa.array(passages, kind)], ["score", "passages"])

    found = F.arrow_udf(score, "score double, passages array<struct<surprise:double,start:long,end:long>>")(F.col(text_column).cast("string"))
    columns = documents.drop("score", "passages")
    return columns.select("*", found.alias("_found")).select(*columns.columns, F.col("_found.score").alias("score"), F.col("_found.passages").alias("passages"))
