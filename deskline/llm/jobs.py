"""Jobs over the document, page and vector tables: ``f(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm import (
    decontaminate,
    divergence,
    fill_in_middle,
    language_id,
    license_scan,
    minhash,
    packing,
    passages,
    sharding,
    simhash,
    token_counts,
    topk,
    url_filter,
)


PAGE_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words found in every document, and whether they make it contaminated."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 tokens: which piece of which document lies where."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"),
                                  tokenizer_file("word_bpe_49k.json"), with_ids=False)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4,096."""
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one of 256 training shards that each document goes to, with its bytes to compare their sizes."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"))
    return sharding.with_shard(docs, "doc_id", [f"shard-{n:03d}" for n in range(256)])


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return topk.top_k(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by address rules and the links between hosts."""
    return url_filter.judge_pages(_table(spark, tables_dir, "pages"), PAGE_RULES)


def held_out() -> Column:
    """Whether a document is kept from training, to measure predictions on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fixed quarter of them never serves for training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return (language_id.identify_languages(docs, ~held_out())
            .select("doc_id", held_out().alias("held_out"), "lang_pred", "score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences stated in every document."""
    return license_scan.find_licenses(_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes or more that occur elsewhere."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return passages.remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return minhash.near_duplicate_sets(_table(spark, tables_dir, "documents"), shingle_words=2)


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the word use of each source departs from the others in its language, and by which terms."""
    return divergence.audit_divergence(_table(spark, tables_dir, "documents"))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training: cuts, and digests of the output and its way back."""
    made = fill_in_middle.fill_in_middle(_table(spark, tables_dir, "documents"))
    back = fill_in_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(back, 256).alias("restored_sha256"))
