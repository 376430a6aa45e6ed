"""Corpus queries ``(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blendrec.llm import byte_dedup, decontamination, license_scan, near_duplicates, packing, passage_dedup, personal_data, quality_model, quality_rules, secret_scan, token_files, tokens
from blendrec.tables import read_table


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and of which items?"""
    found = decontamination.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where does each piece of each document lie in the training sequences?"""
    return packing.pack(read_table(spark, data_dir, "documents"), tokens.vocabulary_path())


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, read them back and sum up each document."""
    folder = token_files.output_folder(spark)
    return token_files.document_digests(token_files.write_tokens(read_table(spark, data_dir, "documents"), folder, tokens.vocabulary_path()))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which credentials does each document hold, and where?"""
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [p.kind for p in secret_scan.PATTERNS]

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in kinds),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good is each document's text, judged by a model of the labelled ones?"""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality_model.fit(docs, labels.where(~quality_model.held_out(F.col("doc_id"))))
    scored = quality_model.score(docs, model, keep=["doc_id"])
    return scored.select("doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules? Texts labelled good are the trusted corpus."""
    trusted = read_table(spark, data_dir, "labels").where("quality = 1")
    return quality_rules.apply_rules(read_table(spark, data_dir, "documents"), trusted, keep=["doc_id"])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which license notices does each document carry?"""
    found = license_scan.find_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), F.array_sort(F.array_distinct("licenses.license")).alias("license_ids"), "licenses")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without byte strings that occur earlier in the corpus?"""
    cleaned = byte_dedup.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier document has?"""
    cleaned = passage_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return near_duplicates.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which personal data does each document hold, and where?"""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"), keep=["doc_id"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter("personal_data", lambda s: s["kind"].isin(*personal_data.KINDS))
    return found.select(
        "doc_id",
        *(count(k).alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"),
    )
