"""Near copies: all documents whose word runs overlap by a given share.

A token-group matrix finds them.  Documents are sets of word runs (the
tokens).  Similar sets form small groups, and the matrix lists which tokens a
group has.  A document is compared with the members of a group only if it
could share enough with the group as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm.arrays import BETWEEN_SPACES, hash_windows, hash_words, slices, text_bytes, within_rows, word_spans
from gridlens.llm.graph import components
from gridlens.llm.tables import saved, written

#: Size of the table of token counts that orders tokens from rare to common.
COUNTERS = 1 << 20
_CHUNK = 1 << 16

#: Members of a group, on average, where many sets have the same key; and queries compared with a group at once.
GROUP_SIZE = 400
QUERIES_AT_ONCE = 1000

#: Linked sets share one of their rarest tokens, and one more for every so many tokens.
SIZE_PER_HIT = 50


def _tokens(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The hashes of each text's runs of ``width`` words; a shorter text is one run."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets, BETWEEN_SPACES)
    hashes = hash_words(data, starts, ends)
    windows = hash_windows(hashes, width)
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
        yield windows[begin : end - width + 1] if end - begin >= width else hash_windows(hashes[begin:end], end - begin) if end > begin else hashes[:0]


def _count_tokens(width: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in slices(batches):
            counts += np.bincount((np.concatenate(list(_tokens(batch["text"], width))) % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        counts = np.minimum(counts, np.iinfo(np.int32).max).astype("<i4")
        yield pa.record_batch({"chunk": pa.array(range(COUNTERS // _CHUNK), pa.int32()), "counts": pa.array([c.tobytes() for c in counts.reshape(-1, _CHUNK)], pa.binary())})

    return count


def _sum_counts(table: pa.Table) -> pa.Table:
    total = np.zeros(_CHUNK, np.int64)
    for counts in table["counts"]:
        total += np.frombuffer(counts.as_buffer(), "<i4")
    levels = np.minimum(np.log2(total + 1), 63).astype(np.uint8)
    return pa.table({"chunk": table["chunk"][:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def _ordered(tokens: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The distinct tokens, numbered so that rare ones come first."""
    common = levels[(tokens % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64)
    return np.unique((common << np.uint64(57)) | (tokens >> np.uint64(7)))


def _group_key(ordered: np.ndarray) -> int:
    """The token with the smallest hash of those at least as common as the middle one: what sets a near copy apart is rare, so copies mostly agree."""
    common = ordered >> np.uint64(57)
    return int((ordered[common >= common[len(common) // 2]] & np.uint64((1 << 57) - 1)).min()) if len(ordered) else 0


def _signatures(levels, width: int, percent: int):
    """Set size, digest and as many of its rarest tokens as a linked set can't all lack."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [_ordered(tokens, levels.value) for tokens in _tokens(batch["text"], width)]
            sizes = np.array([len(s) for s in sets])
            rare = [s[: len(s) - -(-percent * len(s) // 100) + 1 + len(s) // SIZE_PER_HIT] for s in sets]
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "size": pa.array(sizes.astype(np.int32)),
                    "similar": pa.array([_group_key(s) for s in sets], pa.int64()),
                    "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "tokens": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64))),
                }
            )

    return sign


def _compare(width: int, percent: int):
    """Links between the queries and the members of one group, as stars around the smallest id, with each row's number of links."""

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [np.unique(tokens) for tokens in _tokens(table["text"].combine_chunks(), width)]
        sizes = np.array([len(s) for s in sets])
        members, queries = np.flatnonzero(table["member"].to_numpy()), np.flatnonzero(table["query"].to_numpy())
        tokens = np.concatenate([sets[m] for m in members])
        order = np.argsort(tokens, kind="stable")
        tokens, owners = tokens[order], np.repeat(members, sizes[members])[order]
        union = np.unique(tokens)
        root = {}

        def top(node: int) -> int:
            while root.setdefault(node, node) != node:
                root[node] = root[root[node]]
                node = root[node]
            return node

        links = np.zeros(len(ids), np.int64)
        for query in queries.tolist():
            own = sets[query]
            smallest = max(int(sizes[members].min()), -(-percent * len(own) // 100))
            inside = union[np.minimum(np.searchsorted(union, own), len(union) - 1)] == own
            if (100 + percent) * np.count_nonzero(inside) < percent * (len(own) + smallest):
                continue  # the group as a whole shares too little
            own = own[inside]
            begin, end = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
            bounds = np.concatenate([[0], np.cumsum(end - begin)])
            shared = np.bincount(owners[np.repeat(begin - bounds[:-1], end - begin) + np.arange(bounds[-1])], minlength=len(ids))
            linked = (100 + percent) * shared >= percent * (sizes + sizes[query])
            linked &= (shared > 0) & ((sizes < sizes[query]) | ((sizes == sizes[query]) & (ids < ids[query])))
            links[query] += np.count_nonzero(linked)
            links[linked] += 1
            for other in np.flatnonzero(linked).tolist():
                a, b = top(int(ids[query])), top(int(ids[other]))
                root[max(a, b)] = min(a, b)
        found = np.flatnonzero(links)
        return pa.table({"a": pa.array(ids[found], pa.int64()), "b": pa.array([top(int(i)) for i in ids[found]], pa.int64()), "links": pa.array(links[found])})

    return compare


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of documents that are linked by near copies.

    Words are what white space separates, with A-Z in lower case.  A document's
    set holds its different runs of ``width`` words; one with fewer words has
    a single run, one without words none and no links.  Two documents are
    linked if they share at least ``percent`` % of the runs that either has.
    All links are found, whatever their number.

    Returns per row: the id, ``n_shingles`` (size of its set), ``n_links``
    (other sets linked with its own) and ``component_id``, the smallest id
    reachable by links.  Rows with a null id get nulls for the last; ids are
    whole numbers.

    Two sets can only be linked if some of the rarest tokens of each are among
    those of the other, so the matrix holds just those.  Equal sets count once.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    counted = texts.mapInArrow(_count_tokens(width), "chunk int, counts binary").groupBy("chunk").applyInArrow(_sum_counts, "chunk int, levels binary")
    chunks = {row.chunk: np.frombuffer(row.levels, np.uint8) for row in counted.collect()}  # fixed in size
    zeros = np.zeros(_CHUNK, np.uint8)
    levels = documents.sparkSession.sparkContext.broadcast(np.concatenate([chunks.get(i, zeros) for i in range(COUNTERS // _CHUNK)]))

    signed = saved(texts.mapInArrow(_signatures(levels, width, percent), "id long, size int, similar long, digest binary, tokens array<long>"))
    sets = signed.where("size > 0 and id is not null").groupBy("digest").agg(F.min("id").alias("id"), F.first("size").alias("size"), F.first("similar").alias("similar"), F.first("tokens").alias("tokens"))
    sets = saved(sets)

    crowded = sets.groupBy("similar").agg(F.count("*").alias("crowd")).where(F.col("crowd") > GROUP_SIZE)
    part = F.pmod(F.xxhash64("id"), F.ceil(F.coalesce("crowd", F.lit(1)) / GROUP_SIZE))
    grouped = sets.join(crowded, "similar", "left").select("id", "size", "tokens", F.struct("similar", part.alias("part")).alias("key"))
    # A set with a smaller or equal one needs fewer tokens to be found by it.
    found_by = F.col("size") - F.ceil(F.lit(2 * percent) * F.col("size") / (100 + percent)) + 1 + F.floor(F.col("size") / SIZE_PER_HIT)
    groups = saved(
        grouped.groupBy("key").agg(
            F.min("id").alias("group"), F.min("size").alias("least"), F.max("size").alias("most"),
            F.array_distinct(F.flatten(F.collect_list(F.slice("tokens", F.lit(1), found_by.cast("int"))))).alias("tokens"),
            F.collect_list("id").alias("members"),
        )
    )

    queries = sets.select("id", "size", F.explode("tokens").alias("token"))
    matrix = groups.select("group", "least", "most", (F.size("members") == 1).alias("single"), F.explode("tokens").alias("token"))
    fits = (F.col("least") <= F.col("size")) & (F.col("most") * 100 >= F.col("size") * percent) & ~(F.col("single") & (F.col("group") == F.col("id")))
    needed = F.floor(F.greatest(F.col("least"), F.ceil(F.col("size") * percent / 100)) / SIZE_PER_HIT) + 1
    hits = queries.join(matrix, (queries["token"] == matrix["token"]) & fits).groupBy("group", "id", needed.alias("needed")).count()
    pairs = saved(hits.where("count >= needed").select("group", "id"))

    asked = pairs.groupBy("group").agg(F.ceil(F.count("*") / QUERIES_AT_ONCE).cast("int").alias("turns"))
    turn = F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn")
    members = groups.join(asked, "group").select("group", "turns", F.explode("members").alias("id")).select("group", turn, "id", F.lit(True).alias("member"), F.lit(False).alias("query"))
    asking = pairs.join(asked, "group").select("group", F.pmod(F.xxhash64("id"), "turns").cast("int").alias("turn"), "id", F.lit(False).alias("member"), F.lit(True).alias("query"))
    opened = members.unionByName(asking).groupBy("group", "turn", "id").agg(F.max("member").alias("member"), F.max("query").alias("query"))
    stars = saved(texts.join(opened.hint("shuffle_hash"), "id").groupBy("group", "turn").applyInArrow(_compare(width, percent), "a long, b long, links long"))

    together = components(stars.select("a", "b"))
    links = stars.groupBy("a").agg(F.sum("links").alias("links"))
    by_set = (
        sets.select("digest", F.col("id").alias("node"))
        .join(together, "node", "left")
        .join(links.withColumnRenamed("a", "node"), "node", "left")
        .select("digest", F.coalesce("component", "node").alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    return (
        signed.select("id", "size", F.when(F.col("size") > 0, F.col("digest")).alias("digest"))
        .join(by_set, "digest", "left")
        .select(
            F.col("id").alias(id_column),
            F.col("size").cast("long").alias("n_shingles"),
            F.coalesce("links", F.lit(0)).alias("n_links"),
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
    )


def drop_near_copies(documents: DataFrame, width: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of near copies, that with the smallest id, and all others; rows without an id stay.

    The ids to drop are written first: Spark then knows their size, and moves the texts only if the ids are too many for every task.
    """
    found = near_copies(documents, width, percent, id_column, text_column)
    dropped = found.where(F.col("component_id") != F.col(id_column)).select(F.col(id_column).alias("_dropped"))
    return documents.join(written(dropped), F.col(id_column).cast("long") == F.col("_dropped"), "left_anti")
