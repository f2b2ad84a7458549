"""Ready-made jobs over the tables ``documents``, ``labels`` and ``benchmark`` of a folder; each returns a digest of its operator's result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm import audit, centroids, decontaminate, exact, jaccard, language, lm, packing, pii, repeats, secrets, simhash, toxicity
from gridlens.llm.tables import listed, read, share


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one in four is held out from learning."""
    documents = read(spark, root, "documents", "doc_id", "text", "lang")
    held_out = share("doc_id", 4) == 2
    model = language.fit_languages(documents.where(~held_out), quantile=None)
    return language.identify(documents, model, reject_below=0).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; one in five is held out from learning."""
    documents = read(spark, root, "documents", "doc_id", "text")
    held_out = share("doc_id", 5) == 0
    model = toxicity.fit_toxicity(documents, read(spark, root, "labels", "doc_id", "toxic").where(~held_out))
    found = toxicity.score_toxicity(documents, model)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), F.size("passages").alias("n_passages"))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    found = exact.mark_copies(read(spark, root, "documents", "doc_id", "text"))
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is in the benchmark, and in which items."""
    found = decontaminate.find_passages(read(spark, root, "documents", "doc_id", "text"), read(spark, root, "benchmark"))
    hit = F.octet_length(F.translate(F.hex("_hits"), "0", "")).cast("long")
    return found.select(
        "doc_id",
        F.octet_length("_hits").cast("long").alias("n_words"),
        hit.alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "_items"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return jaccard.near_copies(read(spark, root, "documents", "doc_id", "text"), width=4, percent=85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in training sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, root, "documents", "doc_id", "text"), tokenizer_file())


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document, those of one owner told from copied examples."""
    found = secrets.find_secrets(read(spark, root, "documents", "doc_id", "text", "source"))
    counts = [_count("base", kind) for kind in ("assign", "access", "hex")]
    live = F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live")
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), live)


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words that recur."""
    return repeats.remove_repeats(read(spark, root, "documents", "doc_id", "text")).drop("kept_text")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    documents = read(spark, root, "documents", "doc_id", "text")
    found = pii.find_personal_data(documents, pii.fit_labelers(documents))
    counts = [_count("found", kind) for kind in pii.KINDS]
    base = F.filter("found", lambda s: s["kind"] != "number")
    return found.select("doc_id", *counts[:4], F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"), counts[4])


def likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log10 likelihood of every document; one in ten is held out from learning."""
    documents = read(spark, root, "documents", "doc_id", "text")
    held_out = share("doc_id", 10) == 0
    found = lm.score_documents(documents, documents.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings in 40 clusters, with exact whole-number distances."""
    return centroids.cluster_vectors(read(spark, root, "embeddings", "vec_id", "embedding"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose fingerprints of runs of four words differ in at most four bits."""
    return simhash.near_copies(read(spark, root, "documents", "doc_id", "text"), width=4)


def filter_orders(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove in each of their 120 orders, per language, with the good and toxic documents lost."""
    checked = audit.check_documents(read(spark, root, "documents", "doc_id", "text", "lang"))
    labels = read(spark, root, "labels", "doc_id", "quality", "toxic").groupBy(F.col("doc_id").alias("id"))
    kinds = labels.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return audit.audit_filters(checked.join(kinds, "id", "left"), "ABCDE", ("good", "toxic"))
