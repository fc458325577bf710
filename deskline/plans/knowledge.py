"""Jobs over the knowledge base: documents, chunks, vectors, index upkeep and search."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline import storage
from deskline.operators.approx_knn import approx_knn_join
from deskline.operators.chunking import chunk_documents
from deskline.operators.embedding import Encoder, HashedTokenEncoder, default_encoder, embed
from deskline.operators.knn import SearchIndex, build_index, knn_join
from deskline.operators.spread import spread
from deskline.plans.training import clean_ticket_rows
from deskline.schema import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    K_NEIGHBORS,
    STORED_DIM,
    STORED_ENCODER,
)
from deskline.sources import tables
from deskline.sources.documents import documents_from_folder, documents_from_listing
from deskline.sources.vectors import (
    VECTOR_COLUMNS,
    read_vector_table,
    rejection_reason,
    split_by_encoder,
    write_vector_table,
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markdown documents of the knowledge-base listing, line ends normalized."""
    return documents_from_listing(tables.kb_files(spark, tables_dir))


def chunk_rows(spark: SparkSession, tables_dir: str, size: int = CHUNK_SIZE,
               overlap: int = CHUNK_OVERLAP) -> DataFrame:
    """Chunks of every document: file_id, path, chunk_no, chunk_text."""
    docs = spread(read_documents(spark, tables_dir), "file_id")
    return chunk_documents(docs, size, overlap, keep=("path",))


def chunk_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chunk_rows(spark, tables_dir).select("file_id", "chunk_no", "chunk_text")


def embed_texts_job(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Vectors for distinct chunk texts (kind 'document') and distinct ticket descriptions (kind 'query')."""
    enc = encoder or default_encoder()
    docs = spread(chunk_rows(spark, tables_dir).select(F.col("chunk_text").alias("text")).distinct())
    queries = spread(clean_ticket_rows(spark, tables_dir).select(F.col("short_description").alias("text")).distinct())
    return (embed(docs, "text", enc, "document").select(F.lit("document").alias("kind"), "text", "embedding")
            .unionByName(embed(queries, "text", enc, "query")
                         .select(F.lit("query").alias("kind"), "text", "embedding")))


def with_vectors(chunks: DataFrame, encoder: Encoder) -> DataFrame:
    """Chunk rows with vectors, encoder name and width."""
    return (embed(chunks, "chunk_text", encoder, "document")
            .withColumn("encoder", F.lit(encoder.name))
            .withColumn("dim", F.lit(encoder.dim).cast("int"))
            .select(*VECTOR_COLUMNS))


def embedded_chunks(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """The chunks of the knowledge base with their vectors."""
    return with_vectors(chunk_rows(spark, tables_dir), encoder or default_encoder())


# Bumped whenever chunking or the stored vector layout changes.
INDEX_FORMAT = 1


def vector_table_path(spark: SparkSession, tables_dir: str, encoder: Encoder) -> str:
    """The one place of the vector table for this knowledge base and encoder."""
    key = storage.fingerprint(encoder.name, encoder.dim, CHUNK_SIZE, CHUNK_OVERLAP, INDEX_FORMAT)
    return storage.output_path(spark, f"knowledge-index-{key}", tables_dir)


def build_knowledge_index(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Read, chunk, embed and write the vector table (replacing the previous build)."""
    enc = encoder or default_encoder()
    path = vector_table_path(spark, tables_dir, enc)
    state = storage.input_state(tables.kb_files(spark, tables_dir))
    storage.mark_made_from(spark, path, "")
    written = write_vector_table(embedded_chunks(spark, tables_dir, enc), path)
    storage.mark_made_from(spark, path, state)
    return written


def index_markdown_folder(spark: SparkSession, folder: str, encoder: Encoder | None = None) -> DataFrame:
    """Build the vector table of a folder tree of Markdown files, replacing the folder's previous build.

    One row per chunk: ``path`` relative to the folder, chunk_no, chunk_text, encoder, dim, embedding.
    """
    enc = encoder or default_encoder()
    chunks = chunk_documents(documents_from_folder(spark, folder), keep=("path",))
    written = write_vector_table(with_vectors(chunks, enc), vector_table_path(spark, folder, enc))
    return written.drop("file_id")


def knowledge_index(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """The stored vector table, built anew first if the files have changed since or there is none.

    Rows written by another encoder or width are rejected on read.
    """
    enc = encoder or default_encoder()
    path = vector_table_path(spark, tables_dir, enc)
    if storage.is_current(spark, path, storage.input_state(tables.kb_files(spark, tables_dir))):
        stored = spark.read.parquet(path)
    else:
        stored = build_knowledge_index(spark, tables_dir, enc)
    # One pass counts all rows and usable rows; an empty index is valid, a mismatched one is not.
    counts = stored.agg(F.count("*").alias("n"),
                        F.count(F.when(rejection_reason(enc.name, enc.dim).isNull(), 1)).alias("ok")).first()
    if counts["n"] == 0:
        return stored
    if counts["ok"] == 0:
        return read_vector_table(spark, stored, enc.name, enc.dim)
    return split_by_encoder(stored, enc.name, enc.dim)[0]


def read_vector_table_job(spark: SparkSession, tables_dir: str, encoder: str = STORED_ENCODER,
                          dim: int = STORED_DIM) -> DataFrame:
    """Stored chunk vectors usable with the query encoder; others go to a rejects table."""
    ok = read_vector_table(spark, tables.kb_vectors(spark, tables_dir), encoder, dim,
                           rejects_path=storage.output_path(spark, "vector_rejects", tables_dir))
    return ok.select("chunk_id", "file_id", "path", "chunk_no", "chunk_text", "embedding")


def duplicate_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose non-empty text equals another document's, with group size and keeper.

    Group statistics come from an aggregate (partial counts before the
    shuffle, so a text copied many times does not land on one task); only
    texts seen more than once are joined back, keyed by a 256-bit digest plus
    the text itself so equality stays exact.
    """
    docs = (read_documents(spark, tables_dir).filter(F.col("text") != "")
            .withColumn("digest", F.sha2(F.col("text"), 256)))
    groups = (docs.groupBy("digest", "text")
              .agg(F.count("*").alias("group_size"), F.min("file_id").alias("keeper"))
              .filter(F.col("group_size") > 1))
    return (docs.join(groups, ["digest", "text"], "inner")
            .select("file_id", "path", "group_size", "keeper"))


def current_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current documents with their last change time: file_id, path, text, modified_at."""
    return documents_from_listing(tables.kb_files(spark, tables_dir), keep=("modified_at",))


def index_status(spark: SparkSession, tables_dir: str, encoder: str = STORED_ENCODER,
                 dim: int = STORED_DIM, vectors: DataFrame | None = None) -> DataFrame:
    """Per file id of the knowledge base or the stored vectors: status, path, n_chunks.

    ``vectors`` is the stored vector table to judge (the landed one by default).
    """
    docs = (current_documents(spark, tables_dir)
            .select("file_id", F.col("path").alias("doc_path"), "modified_at")
            .withColumn("is_doc", F.lit(True)))
    stored = vectors if vectors is not None else tables.kb_vectors(spark, tables_dir)
    # The vector check is reduced to a flag before the join, so vectors never cross the shuffle.
    unusable = (F.col("encoder") != F.lit(encoder)) | (F.col("dim") != F.lit(dim)) | \
        F.col("embedding").isNull() | (F.size("embedding") != F.lit(dim))
    vec = stored.select("file_id", F.col("path").alias("vec_path"), unusable.alias("unusable"), "indexed_at")
    joined = vec.join(docs, "file_id", "full")
    bad_vector = F.col("unusable")
    agg = joined.groupBy("file_id").agg(
        F.max(F.coalesce("is_doc", F.lit(False))).alias("is_doc"),
        F.first("doc_path", ignorenulls=True).alias("doc_path"),
        F.first("modified_at", ignorenulls=True).alias("modified_at"),
        F.count("vec_path").alias("n_chunks"),
        F.max(F.col("vec_path").isNotNull() & F.col("doc_path").isNotNull()
              & (F.col("vec_path") != F.col("doc_path"))).alias("moved"),
        F.max(F.col("vec_path").isNotNull() & bad_vector).alias("bad_vector"),
        F.min("indexed_at").alias("first_indexed"),
        F.min("vec_path").alias("min_vec_path"),
    )
    status = (F.when(~F.col("is_doc"), F.lit("orphaned"))
              .when(F.col("n_chunks") == 0, F.lit("missing"))
              .when(F.coalesce("moved", F.lit(False)), F.lit("moved"))
              .when(F.coalesce("bad_vector", F.lit(False)), F.lit("encoder"))
              .when(F.col("modified_at") > F.col("first_indexed"), F.lit("stale"))
              .otherwise(F.lit("current")))
    return agg.select(
        "file_id",
        F.when(F.col("is_doc"), F.col("doc_path")).otherwise(F.col("min_vec_path")).alias("path"),
        status.alias("status"),
        F.col("n_chunks").cast("bigint").alias("n_chunks"),
    )


def index_staleness_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return index_status(spark, tables_dir)


def refresh_knowledge_index(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None,
                            target: str | None = None) -> DataFrame:
    """Bring the stored vectors up to date, re-embedding only files that changed.

    The state judged is the table at ``target`` once it exists, else the landed vector
    table.  Documents whose status is not 'current' are chunked and embedded again with
    ``encoder``, stamped with the time of this run; rows of files no longer in the
    knowledge base vanish.  The table has a partition for each file, and only those of
    changed files are overwritten, so an interrupted run leaves all others whole.
    """
    enc = encoder or HashedTokenEncoder(dim=STORED_DIM, name=STORED_ENCODER)
    target = target or storage.output_path(spark, "vectors-by-file", tables_dir)
    columns = [*VECTOR_COLUMNS, "indexed_at"]
    # A file without chunks is one row without text: overwriting cannot leave a partition empty.
    has_text = F.col("chunk_text").isNotNull()
    existing = storage.try_read_parquet(spark, target)
    state = tables.kb_vectors(spark, tables_dir) if existing is None else existing.where(has_text)
    documents = read_documents(spark, tables_dir)
    empty = documents.where(F.col("text") == "").select("file_id", F.lit(True).alias("is_empty"))
    # An empty document has no chunks; 'missing' is its settled state, not work to do.
    status = storage.cut_lineage(index_status(spark, tables_dir, enc.name, enc.dim, vectors=state)
                                 .join(empty, "file_id", "left")
                                 .where("status <> 'missing' or is_empty is null"))
    changed = status.where("status <> 'current'").select("file_id")
    chunks = chunk_documents(spread(documents.join(changed, "file_id", "left_semi"), "file_id"), keep=("path",))
    fresh = storage.cut_lineage(with_vectors(chunks, enc).withColumn("indexed_at", F.current_timestamp()).select(columns))
    if existing is None:
        rows = state.join(status.where("status = 'current'"), "file_id", "left_semi").select(columns).unionByName(fresh)
    else:
        rows = fresh.unionByName(changed.join(fresh, "file_id", "left_anti"), allowMissingColumns=True)
    if existing is None or not changed.isEmpty():
        (rows.withColumn("file", F.col("file_id")).repartition("file")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file").parquet(target))
    return spark.read.parquet(target).where(has_text).select(*VECTOR_COLUMNS)


def refresh_knowledge_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_knowledge_index(spark, tables_dir)


# --- search ---------------------------------------------------------------


def knn_join_job(spark: SparkSession, tables_dir: str, k: int = 2, query_below: int = 20) -> DataFrame:
    """Exact k nearest corpus vectors of each query vector in the embeddings table."""
    emb = tables.embeddings(spark, tables_dir)
    queries = emb.filter(F.col("vec_id") < query_below).select(F.col("vec_id").alias("query_id"), "embedding")
    corpus = emb.filter(F.col("vec_id") >= query_below).select(F.col("vec_id").alias("corpus_id"), "embedding")
    return knn_join(queries, corpus, k, query_id="query_id", query_vec="embedding",
                    corpus_keys=["corpus_id"], corpus_vec="embedding")


def ticket_queries(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Distinct clean ticket descriptions with their query vectors."""
    texts = clean_ticket_rows(spark, tables_dir).select("short_description").distinct()
    return embed(spread(texts), "short_description", encoder or default_encoder(), "query")


def query_vectors(spark: SparkSession, tables_dir: str, encoder: Encoder | None = None) -> DataFrame:
    """Distinct clean ticket descriptions with their query vectors, materialized once."""
    return storage.cut_lineage(ticket_queries(spark, tables_dir, encoder))


def search_index(chunks: DataFrame) -> SearchIndex | None:
    """The chunk vectors, held by all executors, for searches that come in many batches."""
    return build_index(chunks, ["file_id", "chunk_no"], "embedding")


def retrieve_hits(queries: DataFrame, chunks: DataFrame, k: int = K_NEIGHBORS, search: Callable = knn_join,
                  **knn_options) -> DataFrame:
    """k nearest chunks per query text: short_description, rank, file_id, chunk_no, chunk_text, distance."""
    hits = search(queries, chunks, k, query_id="short_description", query_vec="embedding",
                  corpus_keys=["file_id", "chunk_no"], corpus_vec="embedding", **knn_options)
    texts = chunks.select("file_id", "chunk_no", "chunk_text")
    return hits.join(texts, ["file_id", "chunk_no"], "left").select(
        "short_description", "rank", "file_id", "chunk_no", "chunk_text", "distance")


def retrieve_ticket_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = default_encoder()
    return retrieve_hits(query_vectors(spark, tables_dir, enc), knowledge_index(spark, tables_dir, enc))


def retrieval_agreement_with_stored_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per encoder of the stored index, how often its top hits include the rebuilt index's top document.

    Both are asked for the ticket descriptions that the encoder has embedded; the latest
    usable vector of each counts.
    """
    usable = F.col("embedding").isNotNull() & (F.size("embedding") == F.col("dim"))
    asked = tables.query_vectors(spark, tables_dir).where(usable)
    latest = F.max(F.struct("embedded_at", "query_id", "embedding")).alias("latest")
    asked = storage.cut_lineage(asked.groupBy("encoder", "short_description").agg(latest)
                                .select("encoder", "short_description", "latest.embedding"))
    rebuilt = retrieve_hits(embed(spread(asked.select("short_description").distinct()), "short_description", None, "query"),
                            knowledge_index(spark, tables_dir), 1)
    return hit_agreement(asked, tables.kb_vectors(spark, tables_dir).where(usable), rebuilt)


def hit_agreement(asked: DataFrame, stored: DataFrame, top_hits: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """encoder, n_texts, n_agree, share: texts whose ``top_hits`` document is among their k nearest stored ones.

    ``asked`` has one vector per encoder and text.  Vectors of different encoders cannot be
    compared, so each encoder's are searched on their own.
    """
    keys = ["file_id", "chunk_no"]
    hits = asked.sparkSession.createDataFrame([], "encoder string, short_description string, file_id bigint")
    for (encoder,) in asked.select("encoder").distinct().collect():  # a few names
        nearest = knn_join(asked.where(F.col("encoder") == encoder), stored.where(F.col("encoder") == encoder), k,
                           query_id="short_description", query_vec="embedding", corpus_keys=keys, corpus_vec="embedding")
        hits = hits.unionByName(nearest.select(F.lit(encoder).alias("encoder"), "short_description", "file_id"))
    agreed = (hits.join(top_hits.select("short_description", "file_id"), ["short_description", "file_id"], "left_semi")
              .select("encoder", "short_description").distinct().withColumn("agrees", F.lit(1)))
    return (asked.select("encoder", "short_description").join(agreed, ["encoder", "short_description"], "left")
            .groupBy("encoder").agg(F.count("*").alias("n_texts"), F.count("agrees").alias("n_agree"))
            .withColumn("share", F.col("n_agree") / F.col("n_texts")))


def approx_knn_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-nearest chunks of every distinct ticket description: at least nine in ten of the exact hits."""
    enc = default_encoder()
    return retrieve_hits(ticket_queries(spark, tables_dir, enc), knowledge_index(spark, tables_dir, enc),
                         search=approx_knn_join)
