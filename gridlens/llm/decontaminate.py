"""Benchmark passages in training documents: finding them and cutting them out."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.llm.arrays import ALPHANUMERIC, PAD, hash_windows, hash_words, rows_of, slices, text_bytes, within_rows, word_spans
from gridlens.llm.tables import saved


@dataclass
class Windows:
    """The windows of some benchmark items: by length, the sorted hashes; by hash, each window's words and its items."""

    hashes: dict[int, np.ndarray]
    items: dict[tuple[int, int], dict[bytes, set[str]]]


def _windows(items: list[tuple[str, str]], width: int) -> Windows:
    """All windows of ``width`` words; an item of fewer words, but not none, is one window."""
    data, offsets = text_bytes(pa.array([text for _, text in items], pa.string()), lower=True)
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    hashes, raw = hash_words(data, starts, ends), data.tobytes()
    words = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
    by_length: dict[int, set[int]] = defaultdict(set)
    found: dict[tuple[int, int], dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
    for (key, _), begin, end in zip(items, first[:-1].tolist(), first[1:].tolist()):
        size = min(width, end - begin)
        if size:
            for at, value in enumerate(hash_windows(hashes[begin:end], size).tolist(), begin):
                by_length[size].add(value)
                found[size, value][b" ".join(words[at : at + size])].add(key)
    return Windows({n: np.array(sorted(values), np.uint64) for n, values in by_length.items()}, {k: dict(v) for k, v in found.items()})


def _scan(windows, names: list[str]):
    """Adds what one block of windows hits to the hit words (a byte each) and the items of every row."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Windows = windows.value
        for batch in slices(batches, "_text"):
            data, offsets = text_bytes(batch["_text"], lower=True)
            starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
            hashes, rows = hash_words(data, starts, ends), rows_of(first)
            change = np.zeros(len(hashes) + 1, np.int64)
            items = [set(x or ()) for x in batch["_items"].to_pylist()]
            for size, wanted in known.hashes.items():
                at = within_rows(first, size)
                values = hash_windows(hashes, size)[at]
                place = np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)
                for start, value in zip(at[wanted[place] == values].tolist(), values[wanted[place] == values].tolist()):
                    text = b" ".join(data[a:b].tobytes() for a, b in zip(starts[start : start + size], ends[start : start + size]))
                    owners = known.items[size, value].get(text)  # the words themselves decide
                    if owners:
                        change[start] += 1
                        change[start + size] -= 1
                        items[rows[start]] |= owners
            hit = (np.cumsum(change[:-1]) > 0).astype(np.uint8)
            before = [x or b"" for x in batch["_hits"].to_pylist()]
            hits = []
            for old, begin, end in zip(before, first[:-1].tolist(), first[1:].tolist()):
                new = hit[begin:end]
                hits.append((new | np.frombuffer(old, np.uint8) if old else new).tobytes())
            touched = [1 in h for h in hits]
            left = _cut(batch["_text"], hits, touched)
            columns = {name: batch[name] for name in names} | {"_left": left, "_hits": pa.array(hits, pa.binary()), "_items": pa.array([sorted(x) for x in items], pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def find_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    block_characters: int = 50_000_000,
) -> DataFrame:
    """The documents with what they share with benchmark items.

    Texts are compared as lower-case words of letters and digits.  A word is
    hit if it lies in a run of ``width`` words that a benchmark item has too;
    an item with fewer words counts as one run.  A null text has no words.

    The benchmark's runs go to every task as a hash set.  A benchmark of more
    than ``block_characters`` is taken in blocks of that size, one after the
    other, so what is sent stays bounded.

    Adds ``_left`` (the text without the hit words, null if none is hit),
    ``_hits`` (one byte per word, 1 if hit) and ``_items`` (ids of the
    items found, as text, sorted; a null id is the text ``null``).
    """
    spark = documents.sparkSession
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("null")).alias("key"), F.col(item_text).cast("string").alias("text")).where("text is not null")
    total = items.agg(F.coalesce(F.sum(F.char_length("text") + 50), F.lit(0))).first()[0]
    blocks = max(1, ceil(total / block_characters))
    marked = documents.withColumns({"_text": F.col(text_column).cast("string"), "_left": F.lit(None).cast("string"), "_hits": F.lit(None).cast("binary"), "_items": F.lit(None).cast("array<string>")})
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in marked.schema])
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("key", "text"), F.lit(blocks)) == block) if blocks > 1 else items
        windows = spark.sparkContext.broadcast(_windows([tuple(row) for row in part.collect()], width))
        marked = marked.mapInArrow(_scan(windows, [f.name for f in schema if f.name not in ("_left", "_hits", "_items")]), schema)
        if blocks > 1:
            marked = saved(marked)
    return marked.drop("_text")


def _cut(texts: pa.Array, hits: list[bytes], touched: list[bool]) -> pa.Array:
    """The touched texts without their hit words and what lies between two of them; null for the others."""
    if not any(touched):
        return pa.nulls(len(touched), pa.string())
    texts = texts.filter(pa.array(touched))
    data, offsets = text_bytes(texts, lower=True)
    original, _ = text_bytes(texts)
    starts, ends, first = word_spans(data, offsets, ALPHANUMERIC)
    hit = np.frombuffer(b"".join(h for h, own in zip(hits, touched) if own), np.uint8).astype(bool)
    gaps = np.flatnonzero(hit[:-1] & hit[1:] & (np.diff(rows_of(first)) == 0))
    change = np.zeros(len(data) - PAD + 1, np.int8)
    for places, step in ((starts[hit], 1), (ends[hit], -1), (ends[gaps], 1), (starts[gaps + 1], -1)):
        np.add.at(change, places, step)
    stays = np.cumsum(change[:-1], dtype=np.int8) == 0
    raw = original[: len(stays)]
    left = iter([raw[a:b][stays[a:b]].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])])
    return pa.array([next(left) if own else None for own in touched], pa.string())


def remove_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10, drop_share: float = 0.5, text_column: str = "text", **options) -> DataFrame:
    """The documents without the words they share with the benchmark.

    A document goes altogether if more than ``drop_share`` of its words are
    hit.  Columns stay as they are; others see :func:`find_passages`.
    """
    found = find_passages(documents, benchmark, width, text_column, **options)
    words = F.octet_length("_hits")
    hit = F.octet_length(F.translate(F.hex("_hits"), "0", "")).cast("long")  # a hit word is 01, the others 00
    touched = found.where((hit <= words * drop_share) | (words == 0))
    return touched.withColumn(text_column, F.when(hit > 0, F.col("_left")).otherwise(F.col(text_column))).select(*documents.columns)
