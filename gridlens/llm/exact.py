"""Exact de-duplication that stands up to very large groups of copies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Blanks that don't count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"


def mark_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 32) -> DataFrame:
    """The documents with their group of equal texts and whether they are the one to keep.

    Texts are equal when they are the same without spaces, tabs and line
    breaks; null counts as empty.  Of equal texts the row with the most
    characters stays, then the smallest id (a null id comes last).  Rows that
    repeat both text and id share one decision.

    Groups are combined in three steps, each comparing the whole content: by
    every task over its own rows, then by digest and salt, then over the
    salts.  So a text that fills a third of the table reaches the last step
    as ``salts`` rows.

    Adds ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256`` (of the text without blanks); columns of these names are
    replaced.  No rows give no rows.
    """
    documents = documents.drop("keep_id", "group_size", "kept", "text_sha256")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    key = F.col(id_column).cast("long")
    content = F.regexp_replace(text, BLANKS, "")
    shift, middle = F.lit(str(1 << 65)).cast("decimal(20,0)"), F.lit(str(1 << 63)).cast("decimal(19,0)")
    # One number orders the rows of a group: more characters first, then the smaller id.
    rank = F.char_length(text).cast("decimal(10,0)") * shift + F.coalesce(middle - key, F.lit(0))
    rows = documents.select(content.alias("content"), rank.alias("rank"), F.pmod(F.xxhash64(key), F.lit(salts)).alias("salt"))
    salted = rows.groupBy(F.sha2("content", 256).alias("text_sha256"), "content", "salt").agg(F.max("rank").alias("rank"), F.count("*").alias("size"))
    groups = salted.groupBy("text_sha256", "content").agg(F.max("rank").alias("rank"), F.sum("size").alias("size"))
    by_digest = groups.groupBy("text_sha256").agg(F.max("rank").alias("rank"), F.sum("size").alias("size"), F.count("*").alias("contents"))
    late = F.col("rank") % shift
    decided = by_digest.select(
        "text_sha256",
        F.when(late > 0, middle - late).cast("long").alias("keep_id"),
        F.when(F.col("contents") == 1, F.col("size")).otherwise(F.raise_error(F.lit("two different texts have the same SHA-256"))).alias("group_size"),
    )
    return documents.withColumn("text_sha256", F.sha2(content, 256)).join(decided, "text_sha256").withColumn("kept", key.eqNullSafe(F.col("keep_id")))


def drop_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of each group of equal texts, with its own columns; of rows that share the id to keep, a longest.

    Rows can only be left over where an id is repeated or null, so without
    such ids the last step, which moves whole texts once more, is spared.  It
    groups by the digest's bytes, not by the column joined on: so each task
    first drops its own repeats, and Spark may still split the join.
    """
    kept = mark_copies(documents, id_column, text_column).where("kept")
    if documents.groupBy(F.col(id_column).alias("id")).count().where("id is null or count > 1").isEmpty():
        return kept.select(*documents.columns)
    longest = F.max_by(F.struct(*documents.columns), F.coalesce(F.char_length(F.col(text_column).cast("string")), F.lit(0)))
    return kept.groupBy(F.unhex("text_sha256")).agg(longest.alias("document")).select("document.*")
