"""Passages that occur more than once anywhere in a corpus, and documents without them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import BETWEEN_SPACES, hash_windows, hash_words, slices, text_bytes, within_rows, word_spans

PLACES = "key long, hash long, at int"


def _hashed(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    data, offsets = text_bytes(batch["text"])
    starts, ends, first = word_spans(data, offsets, BETWEEN_SPACES)
    return data, starts, ends, first, hash_words(data, starts, ends)


def _anchors(hashes: np.ndarray, first: np.ndarray, width: int, half: int) -> tuple[np.ndarray, np.ndarray]:
    """Every full window, and in it the half window with the smallest hash (the first such)."""
    windows = within_rows(first, width)
    if not len(windows):
        return windows, windows
    least = hash_windows(hashes, half)
    best, size = np.arange(len(least)), 1
    while size < width - half + 1:
        step = min(size, width - half + 1 - size)
        best = np.where(least[step:] < least[:-step], best[step:], best[:-step])
        least = np.minimum(least[:-step], least[step:])
        size += step
    return windows, best[windows]


def _place_rows(keys: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"key": pa.array(keys, pa.int64()), "hash": pa.array(hashes.view(np.int64)), "at": pa.array(at.astype(np.int32))})


def _half_windows(width: int, half: int):
    """One half window for each run of full windows that would choose the same."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *_, first, hashes = _hashed(batch)
            chosen = np.unique(_anchors(hashes, first, width, half)[1])
            if len(chosen):
                rows = np.searchsorted(first, chosen, "right") - 1
                yield _place_rows(batch["key"].to_numpy()[rows], hash_windows(hashes, half)[chosen], chosen - first[rows])

    return places


def _full_windows(width: int, half: int):
    """The full windows whose half window is repeated."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            *_, first, hashes = _hashed(batch)
            windows, chosen = _anchors(hashes, first, width, half)
            open_ = _marks(batch["places"], first)
            windows = windows[open_[chosen]]
            if len(windows):
                rows = np.searchsorted(first, windows, "right") - 1
                yield _place_rows(batch["key"].to_numpy()[rows], hash_windows(hashes, width)[windows], windows - first[rows])

    return places


def _marks(places: pa.ListArray, first: np.ndarray) -> np.ndarray:
    """Whether each word is among the places listed for its row; places past the row's end, of another row with its id, don't count."""
    marks = np.zeros(first[-1] + 1, bool)
    counts = places.value_lengths().fill_null(0).to_numpy()
    at = places.flatten().to_numpy() + np.repeat(first[:-1], counts)
    marks[at[at < np.repeat(first[1:], counts)]] = True
    return marks


def _kept_words(width: int):
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, starts, ends, first, _ = _hashed(batch)
            windows = within_rows(first, width)
            begins = windows[_marks(batch["places"], first)[windows]]
            change = np.zeros(first[-1] + 1, np.int64)
            change[begins] += 1
            change[begins + width] -= 1
            stays = np.cumsum(change[:-1]) == 0
            # Each kept word with one blank behind it, cut from one buffer of such words.
            size = (ends - starts + 1)[stays]
            bounds = np.concatenate([[0], np.cumsum(size)])
            take = np.repeat(starts[stays] - bounds[:-1], size) + np.arange(bounds[-1])
            text = data[take]
            text[bounds[1:] - 1] = 0x20
            cuts = bounds[np.concatenate([[0], np.cumsum(stays)])[first]]
            texts = [text[a : max(a, b - 1)].tobytes() for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            words = np.diff(first)
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_words": pa.array(words),
                    "n_removed": pa.array(words - np.diff(np.concatenate([[0], np.cumsum(stays)])[first])),
                    "kept_text": pa.array([t.decode() for t in texts], pa.string()),
                    "kept_sha256": pa.array([hashlib.sha256(t).hexdigest() for t in texts]),
                }
            )

    return kept


def _repeated(places: DataFrame) -> DataFrame:
    """Per document the places of those windows that occur more than once in the corpus."""
    often = places.groupBy("hash").agg(F.count("*").alias("times")).where("times > 1").select("hash")
    return places.join(often, "hash").groupBy("key").agg(F.collect_list("at").alias("places"))


def remove_repeats(documents: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The words of each document that lie in no repeated passage.

    Words are what white space separates.  A word goes if it lies in a run of
    ``width`` words (2 at least) that also starts anywhere else, in this
    document or another.  All runs are judged on the given texts.

    Lengths double: first runs of half the width are counted, of which each
    full run stands for one, chosen by its content, so that equal runs choose
    alike.  Only full runs whose half is repeated are counted in turn.

    Returns per row ``n_words``, ``n_removed``, ``kept_text`` and
    ``kept_sha256`` (of the kept words joined by one space).  A null text has
    no words.  Ids are whole numbers.  Rows with a null id are left as they
    are; rows that share an id lose the runs found in any of them.
    """
    half = (width + 1) // 2
    rows = documents.select(F.col(id_column).cast("long").alias("key"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    texts = rows.where("key is not null").repartition("key")  # dealt once, read by all three steps
    halves = _repeated(texts.mapInArrow(_half_windows(width, half), PLACES))
    full = _repeated(texts.join(halves.hint("shuffle_hash"), "key").mapInArrow(_full_windows(width, half), PLACES))
    marked = texts.join(full.hint("shuffle_hash"), "key", "left")
    without_id = rows.where("key is null").withColumn("places", F.lit(None).cast("array<int>"))
    schema = "key long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return marked.unionByName(without_id).mapInArrow(_kept_words(width), schema).withColumnRenamed("key", id_column)
