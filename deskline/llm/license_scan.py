"""Find licence statements in documents by their likeness to known licence texts.

Built-in expressions only.  A licence may be the document, some paragraphs of it or one
sentence, so every run of neighbouring sentences and lines is compared.  Likeness is the
Dice coefficient of the sets of word pairs.  It bounds how much of a template a text must
hold, which rules out most texts before any run is looked at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskline.llm.license_templates import TEMPLATES
from deskline.llm.tables import stored

_NO_WORD = r"[^\p{L}\p{N}]+"
#: Ends of sentences and lines, and brackets.
_BREAKS = r"[.!?:;][^\p{L}\p{N}\s]*\s+|[。！？()\[\]\r\n]"
#: Texts with a licence that may be broadcast; a longer list is joined by shuffle.
BROADCAST_TEXTS = 1_000_000


def _pairs(text: Column) -> Column:
    """Hashes of the distinct pairs of neighbouring words, without case and punctuation."""
    words = F.filter(F.split(F.lower(text), _NO_WORD), lambda w: w != "")
    pairs = F.transform(F.array(words), lambda w: F.when(F.size(w) > 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.xxhash64(F.slice(w, i, 2))))))
    return F.coalesce(pairs[0], F.array().cast("array<bigint>"))


def _positions(texts: DataFrame) -> DataFrame:
    """Every pair of neighbouring words: ``text_hash, at, pair, opens, closes, seen``.

    ``opens`` and ``closes`` tell whether a sentence or line starts or ends with the pair;
    ``seen`` is where the text had the same pair before.
    """
    parts = F.transform(F.split(F.lower("text"), _BREAKS), lambda part: F.transform(
        F.filter(F.split(part, _NO_WORD), lambda w: w != ""), lambda w, i: F.struct(w.alias("word"), (i == 0).alias("first"))))
    # Read back, so that the words are split once a text and not once a pair.
    words = stored(texts.select("text_hash", F.flatten(parts).alias("tokens"))
                   .select("text_hash", "tokens.word", "tokens.first").where(F.size("word") > 1), "licence-words")
    pairs = F.transform(F.sequence(F.lit(1), F.size("word") - 1), lambda i: F.struct(
        i.alias("at"), F.xxhash64(F.slice("word", i, 2)).alias("pair"), F.get("first", i - 1).alias("opens"),
        F.coalesce(F.get("first", i + 1), F.lit(True)).alias("closes")))
    same = Window.partitionBy("text_hash", "pair").orderBy("at")
    return words.select("text_hash", F.inline(pairs)).withColumn("seen", F.lag("at").over(same))


def _alike(positions: DataFrame, possible: DataFrame, known: DataFrame, min_dice: float) -> DataFrame:
    """The best run of sentences from every start: ``text_hash, license, start, end, dice``."""
    spread = (2 - min_dice) / min_dice
    key = ["text_hash", "template"]
    order = Window.partitionBy(*key).orderBy("at")
    backward = Window.partitionBy(*key).orderBy(F.desc("at"))
    marked = stored(
        positions.join(possible, "text_hash").join(F.broadcast(known.select("template", "pair", F.lit(1).alias("hit"))),
                                                   ["template", "pair"], "left")
        .withColumn("hit", F.coalesce("hit", F.lit(0)))
        .withColumns({"hits": F.sum("hit").over(order), "part_end": F.min(F.when(F.col("closes"), F.col("at"))).over(backward),
                      "text_end": F.max("at").over(Window.partitionBy(*key))}), "licence-pairs")
    # The text as a whole and single sentences may repeat themselves; other runs are about as long as the template.
    end = F.when(F.col("at") == 1, F.col("text_end")).otherwise(F.least("text_end", F.greatest(
        "part_end", F.col("at") + F.floor(F.col("template_pairs") * spread).cast("int"))))
    starts = (marked.where("opens").select(*key, F.col("at").alias("start"), end.alias("limit"),
                                           (F.col("hits") - F.col("hit")).alias("hits_before"))
              .join(marked.select(*key, F.col("at").alias("limit"), F.col("hits").alias("hits_there"), "template_size"),
                    [*key, "limit"])
              .where(F.col("hits_there") - F.col("hits_before") >= F.col("template_size") / spread)
              .select(*key, "start", "limit"))
    grown = Window.partitionBy(*key, "start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    is_new = F.coalesce(F.col("seen") < F.col("start"), F.lit(True)).cast("int")
    runs = (marked.join(starts, key).where(F.col("at").between(F.col("start"), F.col("limit")))
            .withColumns({"size": F.sum(is_new).over(grown), "shared": F.sum(is_new * F.col("hit")).over(grown)})
            .withColumn("dice", 2 * F.col("shared") / (F.col("size") + F.col("template_size")))
            .where(F.col("closes") & (F.col("dice") >= min_dice)))
    return (runs.groupBy("text_hash", "license", "start").agg(F.max(F.struct("dice", (-F.col("at")).alias("back"))).alias("best"))
            .select("text_hash", "license", "start", (-F.col("best.back")).alias("end"), "best.dice"))


def _best_apart(runs: Column) -> Column:
    """Of ``runs``, best first, those that do not overlap a better one of another licence."""
    def take(kept: Column, run: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["license"] != run["license"]) & (k["start"] <= run["end"]) & (run["start"] <= k["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(run)))

    return F.aggregate(runs, F.slice(runs, 1, 0), take)


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id",
                  text_col: str = "text", min_dice: float = 0.8) -> DataFrame:
    """The licences that each document states.

    Returns ``id_col, licenses`` (sorted names of all templates that some run of
    sentences or lines resembles by at least ``min_dice``, taking the best where runs
    overlap), ``best_license`` and its ``dice``; no licence gives an empty list and nulls.
    Null, empty and one-word texts have none.  Repeated rows are returned as often as they
    occur; an empty table gives an empty result.  ``templates`` holds ``(name, text)``.
    """
    spark = docs.sparkSession
    known = stored(spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)],
                                         "template int, license string, text string")
                   .select("template", "license", _pairs(F.col("text")).alias("pairs"),
                           (F.size(F.filter(F.split(F.lower("text"), _NO_WORD), lambda w: w != "")) - 1).alias("template_pairs"))
                   .select("template", "license", "template_pairs", F.size("pairs").alias("template_size"),
                           F.explode("pairs").alias("pair")), "licence-templates")
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    # A run can only be that much like a template if the text has this part of the template's pairs.
    # Repeated texts count more than once here, which lets through too many, never too few.
    about = ["template", "license", "template_pairs", "template_size"]
    possible = stored(texts.select("text_hash", F.explode(_pairs(F.col("text"))).alias("pair"))
                      .join(F.broadcast(known), "pair").groupBy("text_hash", *about).count()
                      .where(F.col("count") >= F.col("template_size") * min_dice / (2 - min_dice)).drop("count"), "possible-licences")
    stating = texts.join(possible.select("text_hash").distinct(), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    runs = _alike(_positions(stating), possible, known, min_dice)
    best_first = F.reverse(F.array_sort(F.collect_list(F.struct("dice", "license", "start", "end"))))
    found = stored(runs.groupBy("text_hash").agg(best_first.alias("runs")).select("text_hash", _best_apart(F.col("runs")).alias("runs"))
                   .select("text_hash", F.array_sort(F.array_distinct("runs.license")).alias("licenses"),
                           F.col("runs")[0]["license"].alias("best_license"), F.col("runs")[0]["dice"].alias("dice")), "licences")
    found = F.broadcast(found) if found.count() <= BROADCAST_TEXTS else found
    return (texts.select("id", "text_hash").join(found, "text_hash", "left")
            .select(F.col("id").alias(id_col), F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    "best_license", "dice"))
