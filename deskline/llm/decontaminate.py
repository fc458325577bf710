"""Find benchmark text inside training documents by shared word windows.

Built-in expressions only.  The windows of the benchmark are a small hash table
sent to every task; each document is scanned once against it and only the
hits of documents are shuffled.  Of a larger benchmark only the hashes of its
windows are sent, and what they let through is compared word by word after a shuffle.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.llm.tables import stored

#: Everything ASCII that is neither a digit nor a lower-case letter separates words.
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark windows that may be broadcast with their words, about 500 bytes each.
BROADCAST_WINDOWS = 200_000
#: Window hashes that may be broadcast, about 60 bytes each; a larger benchmark is joined by shuffle alone.
BROADCAST_HASHES = 4_000_000


def words_of(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(lowered, _BREAKS), ""), F.array().cast("array<string>"))


def _windows(words: Column, length: int) -> Column:
    """Start, length and hash of every run of ``length`` consecutive words."""
    last = F.size(words) - length + 1
    return F.when(last > 0, F.transform(F.sequence(F.lit(1), last), lambda at: F.struct(
        at.alias("start"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, at, length)).alias("hash"))))


def benchmark_windows(items: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """Distinct windows of a benchmark: ``hash, phrase, items``; a shorter item is one window."""
    words = items.select(F.col(id_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    return (words.where(F.size("words") > 0)
            .select("item", "words", length.alias("length"),
                    F.explode(F.sequence(F.lit(1), F.size("words") - length + 1)).alias("start"))
            .select("item", F.slice("words", F.col("start"), F.col("length")).alias("phrase"))
            .groupBy("phrase").agg(F.array_sort(F.collect_set("item")).alias("items"))
            .select(F.xxhash64("phrase").alias("hash"), "phrase", "items"))


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the sorted ``(start, length)`` spans."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def extend(seen: Column, span: Column) -> Column:
        end = F.greatest(seen["end"], span["start"] + span["length"])
        return F.struct(end.alias("end"), (seen["n"] + end - F.greatest(seen["end"], span["start"])).alias("n"))

    return F.aggregate(spans, start, extend, lambda seen: seen["n"])


def _windows_of(words: Column, lengths: list[int]) -> Column:
    """The windows of all ``lengths``, none for a text that is shorter."""
    none = F.array().cast("array<struct<start:int,length:int,hash:bigint>>")
    return F.concat(none, *[F.coalesce(_windows(words, n), none) for n in lengths])


def _hits_in_place(texts: DataFrame, known: DataFrame, lengths: list[int]) -> DataFrame:
    """Hits per text with ``known`` sent to every task: only documents' hits are shuffled."""
    row_itself = F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("length"),
                                  F.lit(None).cast("long").alias("hash")))

    def scan(words: Column) -> Column:
        return F.struct(words.alias("words"), F.concat(row_itself, _windows_of(words, lengths)).alias("windows"))

    # The words are bound as a lambda's argument so that they are split once a text, not once a window.
    scanned = texts.select("id", F.xxhash64("text").alias("text_hash"),
                           F.transform(F.array(words_of(F.col("text"))), scan)[0].alias("scan"))
    hits = (scanned.select("id", "text_hash", "scan.words", F.inline("scan.windows"))
            .join(F.broadcast(known), "hash", "left")
            .withColumn("hit", F.col("phrase") == F.slice("words", F.greatest("start", F.lit(1)), F.col("length")))
            .where("start = 0 or hit"))
    return hits.groupBy("id", "text_hash").agg(
        F.max(F.size("words")).cast("long").alias("n_words"),
        F.count_if(F.col("start") == 0).cast("int").alias("copies"),
        F.array_sort(F.collect_set(F.when(F.col("hit"), F.struct("start", "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def _hits_by_hash(texts: DataFrame, known: DataFrame, lengths: list[int], send_hashes: bool) -> DataFrame:
    """Hits per text with two shuffles: window hashes find candidates, then each text checks its own.

    Windows carry no words, so the shuffle stays a small multiple of the text; with
    ``send_hashes`` only those whose hash is known are shuffled.
    """
    keyed = texts.withColumn("key", F.xxhash64(F.col("id").isNull(), "id", "text"))
    windows = F.transform(F.array(words_of(F.col("text"))), lambda words: F.transform(
        _windows_of(words, lengths), lambda w: F.struct(w["start"].alias("start"), w["hash"].alias("hash"))))[0]
    scanned = keyed.select("key", F.inline(windows))
    if send_hashes:
        scanned = scanned.join(F.broadcast(known.select("hash").distinct()), "hash", "left_semi")
    found = (scanned.join(known, "hash")
             .groupBy("key").agg(F.collect_set(F.struct("start", "phrase", "items")).alias("found")))
    words = F.col("words")
    hits = F.filter("found", lambda f: f["phrase"] == F.slice(words, f["start"], F.size(f["phrase"])))
    spans = F.transform("hits", lambda f: F.struct(f["start"].alias("start"), F.size(f["phrase"]).alias("length")))
    none = F.array()
    return (keyed.select("id", "key", words_of(F.col("text")).alias("words")).join(found, "key", "left")
            .select("id", F.size("words").cast("long").alias("n_words"), F.lit(1).alias("copies"), hits.alias("hits"))
            .select("id", "n_words", "copies",
                    F.coalesce(F.array_sort(F.array_distinct(spans)), none.cast("array<struct<start:int,length:int>>")).alias("spans"),
                    F.coalesce(F.array_sort(F.array_distinct(F.flatten(F.transform("hits", lambda f: f["items"])))),
                               none.cast("array<string>")).alias("items")))


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text", window: int = 13,
                  words_per_hit: int = 20) -> DataFrame:
    """Judge every document by the share of its words that lie in benchmark windows.

    Returns ``id_col, n_words, n_hit, n_items, items`` (sorted ids, as strings),
    ``spans`` (start word from 1 and length of each occurring window) and
    ``contaminated``: at least one word is hit, and there is a hit for every
    ``words_per_hit`` words.  Null or wordless texts and an empty benchmark give zero hits;
    null items are ignored.  Repeated rows are returned as often as they occur.
    """
    known = stored(benchmark_windows(items, item_id_col, item_text_col, window), "benchmark-windows")
    lengths = sorted(r[0] for r in known.select(F.size("phrase")).distinct().collect())  # at most ``window`` values
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    n_known = known.count()
    if n_known <= BROADCAST_WINDOWS:
        by_doc = _hits_in_place(texts, known, lengths)
    else:
        by_doc = _hits_by_hash(texts, known, lengths, n_known <= BROADCAST_HASHES)
    n_hit = _covered(F.col("spans"))
    return (by_doc.withColumn("n_hit", n_hit)
            .select(F.col("id").alias(id_col), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    "items", "spans",
                    ((F.col("n_hit") > 0) & (F.col("n_hit") * words_per_hit >= F.col("n_words"))).alias("contaminated"),
                    F.explode(F.array_repeat(F.lit(1), F.col("copies"))).alias("_copy"))
            .drop("_copy"))
