"""Language of documents by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import PAD, slices, text_bytes
from gridlens.llm.tables import sample, saved

#: Dimensions of the hashed vectors of three-byte grams.
DIMENSIONS = 4096
UNKNOWN = "und"

#: Texts whose vectors are made at once: each takes DIMENSIONS numbers, however short it is.
ROWS = 256

#: Texts are compared with labelled ones of their length, in powers of two; fewer than so many are joined by those of the nearest lengths.
LENGTHS, ENOUGH = 32, 100

#: ASCII signs and digits count as blanks, so markup and numbers say nothing about the language.
_BLANKED = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each gram, and whether it has a letter."""
    data, offsets = text_bytes(texts, lower=True)
    blanked = np.frombuffer(data.tobytes().translate(_BLANKED), np.uint8)
    letters = np.concatenate([[0], np.cumsum(blanked[: len(data) - PAD] < 0x80, dtype=np.int64)])
    spaces = np.concatenate([[0], np.cumsum(blanked[: len(data) - PAD] == 0x20, dtype=np.int64)])
    lettered = np.diff((letters - spaces)[offsets]) > 0
    for row in np.flatnonzero(~lettered & (np.diff(spaces[offsets]) < np.diff(offsets))).tolist():
        lettered[row] = any(c.isalpha() for c in texts[row].as_py())
    codes = blanked.astype(np.uint32)
    codes = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    rows = np.repeat(np.arange(len(texts)), np.maximum(np.diff(offsets) - 2, 0))
    size = np.maximum(np.diff(offsets) - 2, 0)
    places = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(size)[:-1]]), size) + np.arange(len(rows))
    codes = codes[places]
    buckets = (codes * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)
    worded = codes != 0x202020
    counts = np.bincount(rows[worded] * DIMENSIONS + buckets[worded], minlength=len(texts) * DIMENSIONS)
    return counts.astype(np.float32).reshape(len(texts), DIMENSIONS), lettered


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of dampened counts times the weight of each gram."""
    vectors = np.log1p(counts) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _lengths(counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(counts.sum(axis=1), 1)).astype(np.int32)


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, documents = np.zeros(DIMENSIONS, np.int64), 0
    for batch in slices(batches, rows=ROWS):
        counts, _ = _grams(batch["text"])
        total += np.count_nonzero(counts, axis=0)
        documents += batch.num_rows
    yield pa.record_batch({"gram": pa.array(range(-1, DIMENSIONS), pa.int32()), "documents": pa.array([documents, *total.tolist()], pa.int64())})


def _cluster(weights: np.ndarray, clusters: int):
    """Spherical k-means over one language's sample."""

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("text")
        vectors = _vectors(np.concatenate([_grams(b["text"])[0] for b in slices(iter(table.to_batches()), rows=ROWS)]), weights)
        centroids = vectors[[0]]
        while len(centroids) < min(clusters, len(vectors)):  # start from texts far from those chosen
            centroids = np.vstack([centroids, vectors[np.argmin((vectors @ centroids.T).max(axis=1))]])
        for _ in range(12):
            nearest = np.argmax(vectors @ centroids.T, axis=1)
            sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
            centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
        pull = np.linalg.norm(sums, axis=1).astype(float)
        return pa.table({"lang": pa.array([table["lang"][0].as_py()] * len(centroids)), "centroid": pa.array([c.astype("<f4").tobytes() for c in centroids], pa.binary()), "pull": pa.array(pull)})

    return fit


def _own_closeness(shared):
    """Length of each labelled text and its cosine to the nearest centroid of its language, as if the text had no part in that centroid."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, rows=ROWS):
            counts, lettered = _grams(batch["text"])
            own = np.array(batch["lang"].to_pylist(), object)[:, None] == np.array(model["langs"], object)
            closeness = np.where(own, _vectors(counts, model["weights"]) @ model["centroids"].T, 0)
            rows, best = np.arange(len(counts)), np.argmax(closeness, axis=1)
            pull, score = model["pull"][best], closeness[rows, best]
            closeness[rows, best] = (score * pull - 1) / np.sqrt(np.maximum(pull * pull - 2 * score * pull + 1, 1e-6))
            found = pa.record_batch({"lang": batch["lang"], "length": pa.array(_lengths(counts)), "score": pa.array(np.maximum(closeness.max(axis=1), 0).astype(float))})
            yield found.filter(pa.array(lettered))

    return measure


def _least_closeness(labelled: DataFrame, model: dict, quantile: float) -> np.ndarray:
    """For each centroid and length, the closeness that all but a share of ``quantile`` of its language's labelled texts reach."""
    shared = labelled.sparkSession.sparkContext.broadcast(model)
    measured = labelled.select("text", "lang").mapInArrow(_own_closeness(shared), "lang string, length int, score double")
    texts, least = np.zeros((len(model["langs"]), LENGTHS), np.int64), np.full((len(model["langs"]), LENGTHS), np.inf)
    for row in measured.groupBy("lang", "length").agg(F.count("*").alias("texts"), F.percentile_approx("score", quantile, 10000).alias("least")).collect():
        own = np.array([lang == row.lang for lang in model["langs"]])
        texts[own, row.length], least[own, row.length] = row.texts, row.least
    joined = np.zeros(least.shape, np.float32)
    for place in np.ndindex(least.shape):
        centroid, length = place
        for reach in range(LENGTHS):
            near = slice(max(length - reach, 0), length + reach + 1)
            if texts[centroid, near].sum() >= ENOUGH:
                break
        joined[place] = least[centroid, near].min() if texts[centroid, near].any() else 0
    return joined


def fit_languages(labelled: DataFrame, clusters: int = 4, sample_per_language: int = 400, most_languages: int = 400, quantile: float | None = 0.001, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> dict:
    """Centroids of each language, the weight of each gram and how close a language's texts are at least.

    Weights come from all rows with a language and a text.  Centroids are
    fitted on at most ``sample_per_language`` of them for each language,
    chosen by a hash of the id; more than ``most_languages`` are an error.
    All labelled texts are then measured: all but a share of ``quantile`` of a
    language's texts of like length are as close as the model's ``least``.
    None spares that pass, for a model that rejects nothing.
    """
    rows = labelled.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"), F.col(lang_column).cast("string").alias("lang")).where("lang is not null and text is not null")
    grams = {row.gram: row.documents for row in rows.select("text").mapInArrow(_document_counts, "gram int, documents long").groupBy("gram").agg(F.sum("documents").alias("documents")).collect()}
    seen = np.array([grams.get(g, 0) for g in range(DIMENSIONS)])
    weights = np.log((1 + grams.get(-1, 0)) / (1 + seen)).astype(np.float32) + 1
    chosen = sample(saved(rows.select("id", "lang")), "lang", sample_per_language).select("id").limit(sample_per_language * most_languages)
    fitted = rows.join(F.broadcast(chosen.distinct()), "id", "left_semi").groupBy("lang").applyInArrow(_cluster(weights, clusters), "lang string, centroid binary, pull double").orderBy("lang", "centroid").limit(clusters * most_languages + 1).collect()
    if len({row.lang for row in fitted}) > most_languages:
        raise ValueError(f"more than {most_languages} languages")
    centroids = np.array([np.frombuffer(row.centroid, "<f4") for row in fitted], np.float32).reshape(-1, DIMENSIONS)
    model = {"weights": weights, "langs": [row.lang for row in fitted], "centroids": centroids, "pull": np.array([row.pull for row in fitted])}
    return model | {"least": np.zeros((len(fitted), LENGTHS), np.float32) if quantile is None or not fitted else _least_closeness(rows, model, quantile)}


def identify(documents: DataFrame, model: dict, reject_below: float = 0.9, text_column: str = "text") -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the cosine to the nearest centroid.

    ``lang_pred`` is ``und`` for a text that is null or has no letter, and for
    one whose score is less than ``reject_below`` times the least that labelled
    texts of its length reach in the nearest language.  Equal scores go to the first language by name.  Columns of
    these names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        fitted = shared.value
        names = np.array([*fitted["langs"], UNKNOWN], object)
        langs, scores = [], []
        for batch in slices(iter([pa.record_batch({"text": texts})]), rows=ROWS):
            counts, lettered = _grams(batch["text"])
            known, best, score = lettered & bool(fitted["langs"]), np.zeros(len(counts), np.int64), np.zeros(len(counts))
            if fitted["langs"]:
                closeness = _vectors(counts, fitted["weights"]) @ fitted["centroids"].T
                best = np.argmax(closeness, axis=1)
                score = np.where(lettered, np.clip(closeness[np.arange(len(best)), best], 0, 1), 0).astype(float)
                known &= score >= reject_below * fitted["least"][best, _lengths(counts)]
            langs += names[np.where(known, best, len(names) - 1)].tolist()
            scores += score.tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(predict, "lang string, score double")(F.col(text_column).cast("string"))
    columns = documents.drop("lang_pred", "score")
    return columns.select("*", found.alias("_found")).select(*columns.columns, F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"))
