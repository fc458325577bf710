"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes what its predecessor kept, reread from Parquet:

1. drop documents without a recognisable language;
2. keep one document of each group of near copies;
3. cut passages that documents still share;
4. drop documents that quote the benchmark;
5. pack the rest into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm import decontaminate, language_id, packing, passages, simhash
from deskline.llm.jobs import tokenizer_file
from deskline.llm.tables import stored

#: A text is dropped if its words belong to some language, each to its own, less surely than this.
MIN_CERTAINTY = 0.35
#: Shared passages of so many bytes are cut; fifty words take about 300, and rarely less than this.
PASSAGE_BYTES = 250
#: Row keys that may be broadcast; a longer list is joined by shuffle.
BROADCAST_KEYS = 5_000_000
#: Rows handed to Python at a time; these are whole texts, some of them long.
TEXTS_PER_BATCH = "500"


def _small_batches(spark: SparkSession) -> None:
    """Bound the memory of the Python workers, which is a multiple of a batch of texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def keyed(docs: DataFrame) -> DataFrame:
    """Add ``row_key``, never null, which only rows with the same id and text share."""
    return docs.withColumn("row_key", F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text"))


def _limited(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is not in ``dropped``."""
    return docs.join(_limited(stored(dropped.select("row_key").distinct(), "dropped-keys")), "row_key", "left_anti")


def recognised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose words are recognised, in however many languages.

    Without any labelled document to learn from, all texts with letters stay.
    """
    _small_batches(spark)
    labelled = language_id.identify_languages(docs, F.lit(True))
    return (labelled.where(F.coalesce(F.col("certainty") >= MIN_CERTAINTY, F.col("text").rlike(r"\p{L}")))
            .select(docs.columns))


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of every group of near copies: that with the smallest id, null ids last."""
    _small_batches(spark)
    rows = keyed(docs)
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    groups = simhash.near_duplicate_groups(rows.select(place.alias("place"), "text"), "place")
    # A row that occurs several times has one key, so its copies are no smaller than the first.
    several = stored(groups.groupBy("place.row_key").agg(F.max(F.col("place") != F.col("component_id")).alias("is_copy"),
                                                         F.count("*").alias("n")).where("is_copy or n > 1"), "copies")
    repeated = _limited(several.where("not is_copy").select("row_key"))
    once = rows.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"])
    return without(rows, several).unionByName(once).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share; those of which nothing is left go."""
    _small_batches(spark)
    cut = passages.remove_repeats(docs, length=PASSAGE_BYTES).where(F.octet_length("kept") > 0)
    # A cut may split a character; what is left of it is no text.
    text = F.when(F.col("n_removed") > 0, F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit("")))
    return (cut.withColumn("text", F.coalesce(text, "text")).withColumn("n_chars", F.length("text").cast("long"))
            .select(docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not quote the benchmark."""
    rows = keyed(docs)
    found = decontaminate.contamination(rows, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), "row_key")
    return without(rows, found.where("contaminated")).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training sequences: token ids of every piece of a document, and where it lies."""
    _small_batches(spark)
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json")).drop("ids_crc32")


STAGES = [
    ("language_id", recognised),
    ("near_duplicates", without_near_copies),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
