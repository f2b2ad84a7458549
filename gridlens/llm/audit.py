"""What a chain of text filters removes, and how far its filters overlap, for every order of them.

The audit keeps posting lists: for each part of the corpus and each filter,
the sorted documents that fail it.  Merging lists tells what any set of
filters removes together, and from these sizes follows every order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gridlens.llm.tables import saved

#: White space between words.
BLANKS = r"[\x20\x09-\x0D]+"

#: Every so many ids are placed first; those between start from the place of the one before.
STRIDE = 64


def text_checks(text: Column) -> dict[str, Column]:
    """Failure conditions of whole texts (null: empty): A few words, B repeated words, C capitals, D signs of markup or code."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, BLANKS), "")
    capitals = F.octet_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals.cast("long") > 3 * F.char_length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def gallop(ids: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each of the ``wanted`` ids belongs in ``ids`` (both sorted): strides double until they pass it, then halve."""
    if len(wanted) > STRIDE:
        low = np.repeat(gallop(ids, wanted[::STRIDE]), STRIDE)[: len(wanted)]
    else:
        low = np.zeros(len(wanted), np.int64)

    def before(places: np.ndarray) -> np.ndarray:
        """Whether the id at each place exists and is smaller than the wanted one."""
        return (places < len(ids)) & (ids[np.minimum(places, len(ids) - 1)] < wanted) if len(ids) else np.zeros(len(wanted), bool)

    stride = 1
    while (ahead := before(low + stride - 1)).any():
        low = np.where(ahead, low + stride, low)
        stride *= 2
    while stride:
        low = np.where(before(low + stride - 1), low + stride, low)
        stride //= 2
    return low


def merge(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists: what the longer one lacks of the shorter one is put in its place."""
    longer, shorter = (one, other) if len(one) >= len(other) else (other, one)
    places = gallop(longer, shorter)
    new = places == len(longer)
    new[~new] = longer[places[~new]] != shorter[~new]
    return np.insert(longer, places[new], shorter[new])


def _left_over(filters: int, losses: int):
    """How many documents of each part, and how many of each kind of loss among them, pass every filter of a set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, left = None, np.zeros((1 << filters, 1 + losses), np.int64)

        def rows() -> pa.RecordBatch:
            return pa.record_batch({"part": pa.array([part] * len(left), pa.string()), "filters": pa.array(range(len(left)), pa.int32()), "left": pa.array(left.tolist(), pa.list_(pa.int64()))})

        for batch in batches:  # sorted by part and id
            if not batch.num_rows:
                continue
            names = batch["part"].dictionary_encode()
            fails, kinds = batch["fails"].to_numpy(), batch["kinds"].to_numpy()
            starts = np.flatnonzero(np.diff(names.indices.to_numpy(), prepend=-1))
            for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), batch.num_rows]):
                name = batch["part"][begin].as_py()
                if name != part:
                    if part is not None:
                        yield rows()
                    part, left = name, np.zeros_like(left)
                # Documents of the range are numbered in order of their ids, so repeated ids stay apart.
                lists = [np.flatnonzero(fails[begin:end] >> f & 1) for f in range(filters)]
                counted = np.stack([np.ones(end - begin, np.int64), *(kinds[begin:end] >> k & 1 for k in range(losses))], axis=1)
                failing, total = [np.zeros(0, np.int64)], counted.sum(axis=0)
                for chosen in range(1 << filters):
                    if chosen:
                        last = chosen.bit_length() - 1
                        failing.append(merge(failing[chosen ^ 1 << last], lists[last]))
                    left[chosen] += total - counted[failing[chosen]].sum(axis=0)
        if part is not None:
            yield rows()

    return count


def audit_filters(checked: DataFrame, filters: str, losses: tuple[str, ...] = (), id_column: str = "id", part_column: str = "part") -> DataFrame:
    """Every order of the filters, step by step, for each part.

    ``checked`` has a boolean column for each letter of ``filters``, true for
    documents that fail it, and one for each name in ``losses``, true for
    documents whose loss is counted; null is false.  A null part is an empty
    string.  Rows count one by one, whether or not they repeat an id.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and counts within
    the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (fail
    the step's filter but went earlier), ``unique_fails`` (fail no other
    filter), ``<loss>_lost`` and ``shapley`` (``removed`` of this filter,
    summed over all orders).  No rows give no rows.
    """

    def bits(names) -> Column:
        return sum((F.when(F.col(name), F.lit(1 << i)).otherwise(0) for i, name in enumerate(names)), F.lit(0)).cast("int")

    postings = saved(checked.select(F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"), F.col(id_column).alias("id"), bits(filters).alias("fails"), bits(losses).alias("kinds")))
    ranges = postings.repartitionByRange("part", "id").sortWithinPartitions("part", "id").select("part", "fails", "kinds")
    found = ranges.mapInArrow(_left_over(len(filters), len(losses)), "part string, filters int, left array<long>")
    sums = F.array(*(F.sum(F.col("left")[i]) for i in range(1 + len(losses))))
    by_part = found.groupBy("part", "filters").agg(sums.alias("left")).groupBy("part").agg(F.map_from_entries(F.collect_list(F.struct("filters", "left"))).alias("left"))

    def chosen(letters: Column) -> Column:
        return sum((F.when(letters.contains(letter), 1 << i).otherwise(0) for i, letter in enumerate(filters)), F.lit(0))

    def left(which: Column, kind: int = 0) -> Column:
        return F.col("left")[which][kind]

    everything = F.lit((1 << len(filters)) - 1)
    orders = F.explode(F.array(*(F.lit("".join(order)) for order in permutations(filters)))).alias("filter_order")
    steps = by_part.select("part", "left", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    own = F.col("filter_order").substr(F.col("step"), F.lit(1))
    named = steps.select("*", own.alias("own"), chosen(own).alias("this"), chosen(F.col("filter_order").substr(F.lit(1), F.col("step") - 1)).alias("before"))
    named = named.withColumn("after", F.col("before") + F.col("this"))
    removed = left(F.col("before")) - left(F.col("after"))
    lost = [(left(F.col("before"), i) - left(F.col("after"), i)).alias(f"{name}_lost") for i, name in enumerate(losses, 1)]
    return named.select(
        "part", "filter_order", "step",
        left(F.col("after")).alias("kept"),
        removed.alias("removed"),
        (left(F.lit(0)) - left(F.col("this")) - removed).alias("redundant"),
        (left(everything - F.col("this")) - left(everything)).alias("unique_fails"),
        *lost,
        F.sum(removed).over(Window.partitionBy("part", "own")).alias("shapley"),
    )


def check_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang") -> DataFrame:
    """Each document's ``id`` and ``part`` with a boolean for each failed check: A to D of ``text_checks``, and E, a smaller id has the same text.

    A null id is neither smaller nor larger than others.
    """
    text = F.col(text_column)
    digest = F.unhex(F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256))
    rows = saved(documents.select(F.col(id_column).alias("id"), F.col(part_column).alias("part"), *(fails.alias(name) for name, fails in text_checks(text).items()), digest.alias("digest")))
    # Only the first document of a text is looked up, by its id too, so that a frequent text fills no task.
    first = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    return rows.join(first, ["digest", "id"], "left").withColumn("E", F.col("id").isNotNull() & F.col("first").isNull()).drop("digest", "first")
