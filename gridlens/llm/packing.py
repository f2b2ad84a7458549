"""Packing tokenized documents into training sequences of a fixed length.

Best-fit packing by hierarchy: every partition packs its own documents, keeps
the bins that are nearly full, and hands on the rest.  Those underfull bins
then count as items; they are dealt anew over fewer tasks and packed again,
until a round no longer saves anything.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import slices, text_bytes
from gridlens.llm.tables import saved
from gridlens.llm.tokens import piece_tokenizer

MEMBER = pa.struct([("id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
BINS = pa.schema([("used", pa.int64()), ("members", pa.list_(MEMBER))])
BINS_DDL = "used long, members array<struct<id:long,piece:int,start:long,length:long,ids_crc32:long>>"


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Items by bin: largest first, each into the fullest bin that still takes it."""
    bins: list[list[int]] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit n: some bin has n tokens of space
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        if space > size:
            with_space[space - size].append(chosen)
            spaces |= 1 << (space - size)
    return bins


def _packed(used: np.ndarray, begin: np.ndarray, members: pa.StructArray, capacity: int) -> Iterator[pa.RecordBatch]:
    """Bins made of items; item i has the members from begin[i] to begin[i + 1]."""
    bins = best_fit(used.tolist(), capacity)
    if not bins:
        return
    items = np.array([i for chosen in bins for i in chosen])
    ends = np.cumsum([len(chosen) for chosen in bins])
    counts = (begin[1:] - begin[:-1])[items]
    bounds = np.concatenate([[0], np.cumsum(counts)])
    take = np.repeat(begin[items] - bounds[:-1], counts) + np.arange(bounds[-1])
    totals = np.add.reduceat(used[items], np.concatenate([[0], ends[:-1]]))
    lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], bounds[ends]]).astype(np.int32)), members.take(pa.array(take)))
    yield from pa.Table.from_arrays([pa.array(totals), lists], schema=BINS).to_batches(max_chunksize=10_000)


def _pack_documents(tokenizer_path: str, capacity: int, end_id: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_tokenizer(tokenizer_path)
        columns: dict[str, list] = {name: [] for name in ("id", "piece", "start", "length", "ids_crc32")}
        for batch in slices(batches):
            data, offsets = text_bytes(batch["text"], lower=True)
            ids, bounds = tokenizer.encode(data, offsets)
            whole = np.full(len(ids) + batch.num_rows, end_id, "<u4")
            whole[np.arange(len(ids)) + np.repeat(np.arange(batch.num_rows), np.diff(bounds))] = ids
            bounds = bounds + np.arange(len(bounds))
            raw = memoryview(whole.tobytes())
            for row, (key, begin, end) in enumerate(zip(batch["id"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist())):
                for piece, at in enumerate(range(begin, end, capacity)):
                    length = min(capacity, end - at)
                    for name, value in zip(columns, (key, piece, at - begin, length, zlib.crc32(raw[4 * at : 4 * (at + length)]))):
                        columns[name].append(value)
        members = pa.StructArray.from_arrays([pa.array(columns[field.name], field.type) for field in MEMBER], fields=list(MEMBER))
        yield from _packed(np.array(columns["length"], np.int64), np.arange(len(members) + 1), members, capacity)

    return pack


def _pack_bins(capacity: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        lists = table["members"].chunk(0)
        first = lists.flatten().take(pa.array(np.asarray(lists.offsets)[:-1] - lists.offsets[0].as_py()))
        order = pa.table({"used": table["used"], "id": first.field("id"), "piece": first.field("piece")})
        table = table.take(pa.compute.sort_indices(order, [("used", "descending"), ("id", "ascending"), ("piece", "ascending")])).combine_chunks()
        lists = table["members"].chunk(0)
        begin = np.asarray(lists.offsets).astype(np.int64)
        members = pa.StructArray.from_arrays(lists.flatten().flatten(), fields=list(MEMBER))
        yield from _packed(table["used"].to_numpy(), begin - begin[0], members, capacity)

    return pack


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    nearly_full: float = 0.97,
    bins_per_task: int = 50_000,
) -> DataFrame:
    """Where each piece of each document lies in the training sequences.

    A document is its token ids and then ``end_id`` (a null or empty text:
    ``end_id`` alone).  Documents longer than ``capacity`` are cut into pieces
    of that length, the last may be shorter; no other document is cut.

    Returns one row per piece: the id, ``piece`` (from 0), ``start`` (ids of
    its document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` (its place there, without gaps).  Rows with null or repeated
    ids are packed as documents of their own.  Other columns are ignored, and
    no rows give no rows.
    """
    items = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    waiting = saved(items.mapInArrow(_pack_documents(tokenizer_path, capacity, end_id), BINS_DDL))
    full = F.col("used") >= int(capacity * nearly_full)
    done, waiting = [waiting.where(full)], waiting.where(~full)
    before, turn = waiting.count(), 0
    while before > 1:
        turn += 1
        tasks = ceil(before / bins_per_task)
        first = F.col("members")[0]
        dealt = waiting.repartition(tasks, F.xxhash64(first["id"], first["piece"], F.lit(turn))) if tasks > 1 else waiting.coalesce(1)
        packed = saved(dealt.mapInArrow(_pack_bins(capacity), BINS_DDL))
        done.append(packed.where(full))
        waiting = packed.where(~full)
        now = packed.count()
        if tasks == 1 or now > 0.998 * before:
            break
        before = waiting.count()
    bins = waiting
    for frame in done:
        bins = bins.unionByName(frame)
    return (
        bins.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
        .select(
            "sequence_id",
            F.inline(
                F.transform(
                    "members",
                    lambda m, i: F.struct(m.alias("m"), F.aggregate(F.slice("members", F.lit(1), i), F.lit(0).cast("long"), lambda total, x: total + x["length"]).alias("offset")),
                )
            ),
        )
        .select(F.col("m.id").alias(id_column), "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "offset")
    )
