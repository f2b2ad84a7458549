"""Credentials in documents, told apart by who owns them.

Patterns find candidates.  A value that many owners have is an example copied
from a manual; one that a single owner has, in few places, looks live.  The
counts are made over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlens.llm.tables import saved

#: Kinds of candidates in the order in which spans at one place are listed, with pattern, the group that holds the value
#: and the least length of that value.
ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = [
    ("assign", ASSIGNED, 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
#: Further values count only with the corpus behind them: long words of mixed letters and digits.
BARE = ("bare", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)

FOUND = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _found(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches from left to right, with start and end in characters; those with a shorter value are dropped."""
    # Text between the matches and the matches themselves alternate, so their lengths add up to the places.
    pieces = F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    nothing = F.expr(f"cast(array() as {FOUND})")

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.char_length(piece["before"])
        end = begin + F.char_length(piece["match"])
        value = F.regexp_extract(piece["match"], pattern, group) if group else piece["match"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), value.alias("value"))
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(span)).alias("found"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("found")), step, lambda state: state["found"])
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: F.char_length(s["value"]) >= least)).otherwise(nothing)


def find_secrets(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    owner_column: str = "source",
    repository_column: str = "doc_id",
    example_owners: int = 3,
    example_repositories: int = 20,
) -> DataFrame:
    """Credentials of every document, with the corpus-wide ownership of their values.

    Each candidate value counts once per repository and owner.  With at least
    ``example_owners`` owners, or in at least ``example_repositories``
    repositories of fewer owners, it is an example, else it looks live.  Pattern
    matches are always returned; a bare word of mixed letters and digits only
    if it looks live and lies in no other match.  A null owner or repository is one of its own, a null
    text is empty, and rows that share an id count as one document.

    Returns per id: ``base`` and ``spans`` (arrays of start, rank, kind, end,
    value and, for ``spans``, ``owners``, ``repositories`` and ``live``), in
    order of start and kind.  Ends are exclusive, places count characters.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    kinds = [*PATTERNS, BARE]
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(owner_column).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_column).cast("string"), F.lit("")).alias("repository"),
        F.explode(F.flatten(F.array(*(_found(text, rank, *kind) for rank, kind in enumerate(kinds))))).alias("span"),
    ).withColumn("digest", F.xxhash64("span.value"))
    candidates = saved(rows)
    ownership = (
        candidates.groupBy("digest", "owner", "repository").agg(F.count("*").alias("places"))
        .groupBy("digest", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("digest").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    judged = candidates.join(ownership, "digest").withColumn("live", (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories))
    span = F.struct("span.start", "span.rank", "span.kind", "span.end", "span.value", "owners", "repositories", "live")
    mixed = F.col("span.value").rlike("[0-9]") & F.col("span.value").rlike("[a-z]") & F.col("span.value").rlike("[A-Z]")
    kept = judged.where((F.col("live") & mixed) | (F.col("span.rank") < len(PATTERNS))).groupBy("id").agg(F.array_sort(F.collect_set(span)).alias("spans"))
    found = documents.select(F.col(id_column).alias("id")).distinct().join(kept.withColumnRenamed("id", "found_id"), F.col("id").eqNullSafe(F.col("found_id")), "left")
    base = F.filter("spans", lambda s: s["rank"] < len(PATTERNS))
    apart = F.filter("spans", lambda s: (s["rank"] < len(PATTERNS)) | ~F.exists("base", lambda b: (b["start"] <= s["start"]) & (s["end"] <= b["end"])))
    return found.withColumn("base", base).select(F.col("id").alias(id_column), *(F.coalesce(c, F.filter("spans", lambda s: F.lit(False)), F.expr("array()")).alias(n) for c, n in ((F.col("base"), "base"), (apart, "spans"))))
