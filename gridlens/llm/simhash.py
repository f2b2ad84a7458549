"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are cut into parts of bits that vary together.  By the
generalised pigeonhole principle two of them that differ in at most ``d`` bits
are close in at least one part, if the thresholds of the parts, plus one for
each part searched, sum to ``d + 1``.  Each fingerprint takes the thresholds
that promise the fewest candidates, so it avoids parts whose value is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from gridlens.llm.arrays import BETWEEN_SPACES, PAD, slices, text_bytes, word_spans
from gridlens.llm.graph import components
from gridlens.llm.tables import saved

BITS, PARTS = 64, 4
WIDTH = BITS // PARTS

#: Largest threshold of a part, and what looking up one value costs, in candidates compared.
MOST, LOOKUP = 2, 20

#: Shingles whose bits are counted at once, and links joined at once.
_CHUNK, _LINKS = 1 << 17, 1 << 20


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of each run of ``width`` words, joined by a space (a shorter text is one run), and its row."""
    data, offsets = text_bytes(texts, lower=True)
    starts, ends, first = word_spans(data, offsets, BETWEEN_SPACES)
    kept = BETWEEN_SPACES[data[: len(data) - PAD]]
    kept[ends[ends < len(kept)]] = True  # one blank after each word
    place = np.concatenate([[0], np.cumsum(kept)])
    plain = np.where(BETWEEN_SPACES[data[: len(data) - PAD]], data[: len(data) - PAD], 0x20)[kept].tobytes()
    size = np.diff(first)
    runs = np.where(size > 0, np.maximum(size - width + 1, 1), 0)
    rows = np.repeat(np.arange(len(size)), runs)
    begins = np.arange(len(rows)) - np.repeat(np.cumsum(runs) - runs - first[:-1], runs)
    last = np.minimum(begins + width, first[1:][rows]) - 1
    spans = zip(place[starts[begins]].tolist(), place[ends[last]].tolist())
    return np.fromiter((xxh64_intdigest(plain[a:b], 42) for a, b in spans), np.uint64, len(rows)), rows


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones for each value, highest bit first."""
    return np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)


def _fingerprints(width: int):
    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            hashes, rows = _shingle_hashes(batch["text"], width)
            ones = np.zeros((batch.num_rows, BITS), np.int64)
            for begin in range(0, len(rows), _CHUNK):
                own = rows[begin : begin + _CHUNK]
                first = np.flatnonzero(np.diff(own, prepend=-1))
                ones[own[first]] += np.add.reduceat(_bits(hashes[begin : begin + _CHUNK]), first, axis=0, dtype=np.int64)
            most = 2 * ones > np.bincount(rows, minlength=batch.num_rows)[:, None]
            yield pa.record_batch({"id": batch["id"], "fingerprint": pa.array(np.packbits(most, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64))})

    return fingerprints


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many fingerprints have both of two bits."""
    counts = np.zeros((BITS, BITS))
    for batch in batches:
        bits = _bits(batch["fingerprint"].to_numpy().view(np.uint64)).astype(np.float32)
        counts += bits.T @ bits
    yield pa.record_batch({"bit": pa.array(range(BITS), pa.int32()), "counts": pa.array(counts.astype(np.int64).tolist(), pa.list_(pa.int64()))})


def group_bits(together: np.ndarray, total: int) -> np.ndarray:
    """The bits of each part: starting from any bit left, those that vary most with the ones chosen."""
    share = np.diag(together) / max(total, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(together / max(total, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, parts = list(range(BITS)), []
    while left:
        part = [left.pop(0)]
        while len(part) < WIDTH:
            part.append(left.pop(int(np.argmax(related[np.ix_(part, left)].sum(axis=0)))))
        parts.append(part)
    return np.array(parts)


def part_values(fingerprints: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """The value of each part, one row for each fingerprint."""
    return _bits(fingerprints)[:, parts].astype(np.int64) @ (1 << np.arange(WIDTH))


def costs_of(counts: np.ndarray) -> np.ndarray:
    """For each part, units spent (threshold + 1) and value: the candidates within the threshold, and the lookups."""
    values = np.arange(1 << WIDTH)
    costs = np.zeros((PARTS, MOST + 2, 1 << WIDTH), np.float32)
    for threshold in range(MOST + 1):
        flips = [sum(1 << b for b in bits) for bits in combinations(range(WIDTH), threshold)]
        near = sum(counts[:, values ^ flip] for flip in flips)
        costs[:, threshold + 1] = costs[:, threshold] + near + LOOKUP * len(flips)
    return costs


def thresholds(values: np.ndarray, costs: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """The units for each part that cost least in all (none: the part is not searched), and that cost, by dynamic programming over the parts."""
    rows = np.arange(len(values))
    best = np.full((len(values), distance + 2), np.inf, np.float32)
    best[:, 0] = 0
    spent = []
    for part in range(PARTS):
        options = np.full((MOST + 2, *best.shape), np.inf, np.float32)
        for units in range(min(MOST + 1, distance + 1) + 1):
            options[units, :, units:] = best[:, : best.shape[1] - units] + costs[part, units, values[:, part]][:, None]
        spent.append(np.argmin(options, axis=0))
        best = options.min(axis=0)
    left, units = np.full(len(values), distance + 1), np.zeros((len(values), PARTS), np.int64)
    for part in reversed(range(PARTS)):
        units[:, part] = spent[part][rows, left]
        left -= units[:, part]
    return units, best[:, -1]


def _keys(parts: np.ndarray):
    """One row for each part of a fingerprint, with a number for the part and its value."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = part_values(batch["fingerprint"].to_numpy().view(np.uint64), parts)
            numbers = values + (np.arange(PARTS) << WIDTH)
            yield pa.record_batch({"key": pa.array(numbers.ravel().astype(np.int32)), "fingerprint": batch["fingerprint"].take(pa.array(np.repeat(np.arange(len(values)), PARTS)))})

    return keys


def _lookups(parts: np.ndarray, shared, distance: int, most_candidates: float):
    """The values that each fingerprint looks up; one with too many candidates looks up nothing and has the key -1."""
    flips = [np.array([sum(1 << b for b in bits) for t in range(units) for bits in combinations(range(WIDTH), t)], np.int64) for units in range(MOST + 2)]

    def lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = part_values(batch["fingerprint"].to_numpy().view(np.uint64), parts)
            units, cost = thresholds(values, shared.value, distance)
            crowded = cost > most_candidates
            rows, keys = [np.flatnonzero(crowded)], [np.full(np.count_nonzero(crowded), -1)]
            for part in range(PARTS):
                for spent in range(1, MOST + 2):
                    own = np.flatnonzero((units[:, part] == spent) & ~crowded)
                    rows.append(np.repeat(own, len(flips[spent])))
                    keys.append(((values[own, part][:, None] ^ flips[spent]) + (part << WIDTH)).ravel())
            yield pa.record_batch({"key": pa.array(np.concatenate(keys).astype(np.int32)), "fingerprint": batch["fingerprint"].take(pa.array(np.concatenate(rows)))})

    return lookups


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """As few links as keep the same fingerprints connected, over as many links as fit a fixed number."""
    held: list[pa.RecordBatch] = []

    def joined() -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        nodes, places = np.unique(np.concatenate([table["a"].to_numpy(), table["b"].to_numpy()]), return_inverse=True)
        a, b = places.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], least)
            np.minimum.at(root, root[b], least)
            while (root[root] != root).any():
                root = root[root]
        linked = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch({"a": pa.array(nodes[linked]), "b": pa.array(nodes[root[linked]])})

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > _LINKS:
            held = [joined()]
            if held[0].num_rows > _LINKS // 2:
                yield held.pop()
    if held:
        yield joined()


def link_fingerprints(codes: DataFrame, distance: int = 4, most_candidates: float = 20000) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints which differ in at most ``distance`` bits, directly or through others.

    ``codes`` has each ``fingerprint`` (long) once.  One that would meet more
    than ``most_candidates`` others whatever its thresholds lies in a crowd.
    Crowded ones find each other by meeting halfway: each lists what differs
    from it in up to half of ``distance`` bits.  So no fingerprint costs more
    than a fixed amount, however many alike there are, and no link is lost.
    """
    spark = codes.sparkSession
    rows = codes.mapInArrow(_together, "bit int, counts array<long>").groupBy("bit").agg(F.array(*(F.sum(F.col("counts")[i]) for i in range(BITS))).alias("counts")).collect()
    together = np.zeros((BITS, BITS))
    for row in rows:
        together[row.bit] = row.counts
    parts = group_bits(together, codes.count())
    index = codes.mapInArrow(_keys(parts), "key int, fingerprint long")
    counts = np.zeros(PARTS << WIDTH, np.float32)
    frequent = index.groupBy("key").count().toArrow()  # at most PARTS * 2 ** WIDTH rows
    counts[frequent["key"].to_numpy()] = frequent["count"].to_numpy()
    shared = spark.sparkContext.broadcast(costs_of(counts.reshape(PARTS, -1)))
    asked = codes.mapInArrow(_lookups(parts, shared, distance, most_candidates), "key int, fingerprint long")

    other = index.select("key", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    found = asked.where("key >= 0").withColumnRenamed("fingerprint", "a").join(other, "key").where((F.col("a") != F.col("b")) & near).select("a", "b")
    crowded = asked.where("key < 0").select("fingerprint")
    if not crowded.isEmpty():
        found = found.unionByName(_meet_halfway(crowded, distance))
    return found.mapInArrow(_stars, "a long, b long")


def _meet_halfway(crowded: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that share a place within half of ``distance`` bits; for an odd distance one end goes a bit further."""

    def places(bits: int) -> DataFrame:
        flips = np.array([sum(1 << b for b in chosen) for n in range(bits + 1) for chosen in combinations(range(BITS), n)], np.uint64)
        flip = F.explode(F.array(*map(F.lit, flips.view(np.int64).tolist())))
        return crowded.select("fingerprint", flip.alias("flip")).select(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("place"), "fingerprint")

    least = places(distance // 2).groupBy("place").agg(F.min("fingerprint").alias("b"))
    return places(distance - distance // 2).join(least, "place").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")


def near_copies(documents: DataFrame, width: int = 5, distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id reachable by near copies.

    Words are what white space separates, with A-Z in lower case.  A bit of
    the fingerprint is 1 if it is in more than half of the hashes of the
    text's runs of ``width`` words, repeats included; a shorter text is one
    run.  Texts without words have the fingerprint zero and are linked like
    any other.  Rows with a null id take part, and get the smallest id of
    those they are linked with, if any has one.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    hashed = saved(texts.mapInArrow(_fingerprints(width), f"id {kind}, fingerprint long"))
    codes = saved(hashed.groupBy("fingerprint").agg(F.min("id").alias("id")))
    together = components(link_fingerprints(codes.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    grouped = codes.join(together, "fingerprint", "left").select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component"))
    first = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    # Saved before the join, so that Spark may split a fingerprint that very many documents have.
    by_code = saved(grouped.join(first, "component").select("fingerprint", "component_id"))
    return hashed.join(by_code, "fingerprint").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
