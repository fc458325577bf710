"""Retrieval, prompting, generation and scoring for every ticket.

Work that depends only on the description (embedding, search, context,
prompt, generation) is done once per distinct description and joined back to
ticket rows with a salted join, so a description shared by a large share of
tickets neither repeats the work nor overloads one task.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from deskline import storage
from deskline.functions.numbers import is_blank
from deskline.functions.text import grounding_score, overlap_score
from deskline.operators.cleaning import UNKNOWN
from deskline.operators.embedding import Encoder, HashedTokenEncoder, default_encoder, embed
from deskline.operators.generation import ContextExcerptGenerator, Generator, generate_responses
from deskline.operators.intake import CHECKED_FIELDS, complete_to_ticket, dedupe_submissions, validate
from deskline.operators.joins import default_hot_rows, salted_lookup_join
from deskline.operators.knn import SearchIndex, knn_join
from deskline.operators.masking import mask_identifiers, unmasked
from deskline.operators.model import PriorityModel
from deskline.operators.prompts import DEFAULT_TEMPLATE, build_context, render_prompt, render_prompts
from deskline.operators.spread import spread
from deskline.plans.cleaning import current_tickets
from deskline.plans.knowledge import knowledge_index, query_vectors, retrieve_hits
from deskline.plans.training import clean_ticket_rows, priority_model
from deskline.schema import K_NEIGHBORS
from deskline.sources import tables


def default_generator() -> Generator:
    return ContextExcerptGenerator()


def answers_per_text(texts: DataFrame, chunks: DataFrame, generator: Generator, encoder: Encoder | None = None,
                     k: int = K_NEIGHBORS, template: str = DEFAULT_TEMPLATE,
                     queries: DataFrame | None = None, index: SearchIndex | None = None) -> DataFrame:
    """Per distinct description: context, prompt, response, error."""
    enc = encoder or default_encoder()
    # A fresh alias keeps this branch's columns distinct from the ticket rows it is joined back to.
    distinct = texts.select(F.col("short_description").alias("short_description")).distinct()
    if queries is None:
        queries = storage.cut_lineage(embed(spread(distinct), "short_description", enc, "query"))
    hits = retrieve_hits(queries, chunks, k, index=index)
    ctx = build_context(distinct, hits)
    prompts = storage.cut_lineage(
        ctx.withColumn("prompt", render_prompt(F.col("context"), F.col("short_description"), template)))
    gen = generate_responses(prompts.select("prompt"), generator)
    return prompts.join(gen, "prompt", "left").select("short_description", "context", "prompt", "response", "error")


def triage(tickets: DataFrame, model: PriorityModel, chunks: DataFrame, generator: Generator,
           encoder: Encoder | None = None, index: SearchIndex | None = None) -> DataFrame:
    """Clean ticket rows with predicted_priority, context, prompt, response, error and faithfulness."""
    predicted = model.transform(tickets).drop("prediction")
    per_text = answers_per_text(tickets, chunks, generator, encoder, index=index)
    hot_rows = default_hot_rows(tickets.select("short_description"))
    joined = salted_lookup_join(predicted, per_text, ["short_description"], hot_rows=hot_rows)
    return joined.withColumn("faithfulness", overlap_score(F.col("short_description"), F.col("response")))


# --- jobs over ticket tables ------------------------------------------------


def _ticket_answers(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    enc = default_encoder()
    clean = clean_ticket_rows(spark, tables_dir)
    per_text = answers_per_text(clean, knowledge_index(spark, tables_dir, enc), generator or default_generator(),
                                enc, queries=query_vectors(spark, tables_dir, enc))
    return clean, per_text


def build_context_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    enc = default_encoder()
    queries = query_vectors(spark, tables_dir, enc)
    hits = retrieve_hits(queries, knowledge_index(spark, tables_dir, enc))
    return build_context(queries.select("short_description"), hits)


def render_prompts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return render_prompts(build_context_job(spark, tables_dir))


def generate_responses_job(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    return generate_responses(render_prompts_job(spark, tables_dir), generator or default_generator())


def answer_tickets(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """Every clean ticket row with its context, prompt and generated answer."""
    clean, per_text = _ticket_answers(spark, tables_dir, generator)
    return salted_lookup_join(clean.select("number", "short_description"), per_text, ["short_description"]) \
        .select("number", "short_description", "context", "prompt", "response", "error")


def answer_tickets_masked(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """One answer per distinct description, from a generator that never sees customer or account numbers.

    Search, prompt and stored reply hold placeholders; only the result has the identifiers back.
    """
    texts = clean_ticket_rows(spark, tables_dir).select("short_description").distinct()
    texts = storage.cut_lineage(mask_identifiers(texts, "short_description", "masked_description"))
    answers = answers_per_text(texts.select(F.col("masked_description").alias("short_description")),
                               knowledge_index(spark, tables_dir), generator or default_generator())
    answers = answers.select(F.col("short_description").alias("masked_description"), "response", "error")
    return salted_lookup_join(texts, answers, ["masked_description"]).select(
        "short_description", "masked_description",
        unmasked(F.col("response"), F.col("identifiers"), F.col("placeholders")).alias("response"), "error")


def triage_tickets(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """Predicted priority, generated answer and overlap score for every clean ticket row."""
    enc = default_encoder()
    model = priority_model(spark, tables_dir)
    chunks = knowledge_index(spark, tables_dir, enc)
    # Read three times (scoring, distinct texts, hot-key count): kept for the job, spilled to disk if needed.
    clean = clean_ticket_rows(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    out = triage(clean, model, chunks, generator or default_generator(), enc).select(
        "number", "contact_type", "category", "short_description", "regulatory_risk",
        "predicted_priority", "response", "faithfulness")
    path = storage.output_path(spark, "triage_results", tables_dir)
    out.write.mode("overwrite").parquet(path)
    clean.unpersist()
    return spark.read.parquet(path)


#: Hours within which tickets of each priority are to be resolved.
SLA_HOURS = {"Critical": 2.0, "High": 8.0, "Medium": 24.0, "Low": 48.0}


def triage_by_priority_sla(spark: SparkSession, tables_dir: str, sla_hours: dict[str, float] = SLA_HOURS) -> DataFrame:
    """Current tickets per predicted priority, and how many took longer to resolve than they should."""
    scored = priority_model(spark, tables_dir).transform(current_tickets(spark, tables_dir))
    sla = spark.createDataFrame(list(sla_hours.items()), "predicted_priority string, sla_hours double")
    hours = F.col("resolution_time_hours")
    # Counted per hours value first: a priority may hold most tickets.
    none = sla.select("predicted_priority", F.lit(None).cast("double").alias("resolution_time_hours"),
                      F.lit(0).cast("bigint").alias("count"))
    counts = scored.groupBy("predicted_priority", hours).count().unionByName(none)
    over = F.when(F.first("sla_hours").isNotNull(), F.coalesce(
        F.sum(F.when((hours > 0) & (hours > F.col("sla_hours")), F.col("count"))), F.lit(0)))
    return (counts.join(F.broadcast(sla), "predicted_priority", "left")
            .groupBy("predicted_priority").agg(
                F.first("sla_hours").alias("sla_hours"), F.sum("count").alias("n_tickets"),
                F.coalesce(F.sum(F.when(hours > 0, F.col("count"))), F.lit(0)).alias("n_timed"), over.alias("n_over")))


CLOSED_FOR_TRIAGE = ["resolved", "closed", "canceled"]
SIMULATED_REPLY = "[Simulated Response]"


def triage_unanswered_tickets(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """Triage the open tickets for which no usable answer is logged yet.

    The generator is called once per distinct prompt of these tickets, and never for a
    prompt whose answer an earlier run has stored.
    """
    usable = (F.col("error").isNull() & F.col("response").rlike(r"\S")
              & ~F.col("response").contains(SIMULATED_REPLY))
    answered = tables.agent_replies(spark, tables_dir).filter(usable).select("number").distinct()
    is_open = ~F.lower(F.trim("state")).isin(CLOSED_FOR_TRIAGE)
    waiting = storage.cut_lineage(current_tickets(spark, tables_dir).filter(is_open).join(answered, "number", "left_anti"))
    out = triage(waiting, priority_model(spark, tables_dir), knowledge_index(spark, tables_dir),
                 generator or default_generator())
    return out.select("number", "short_description", "predicted_priority", "response", "error", "faithfulness")


def knowledge_gaps_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of what current tickets say the knowledge retrieved for them says too, per category."""
    # Tickets are counted per text first: one text may stand behind a large share of them.
    counts = storage.cut_lineage(current_tickets(spark, tables_dir, ["category", "short_description"])
                                 .groupBy("category", "short_description").agg(F.count("*").alias("n")))
    texts = counts.select("short_description").distinct()
    queries = storage.cut_lineage(embed(spread(texts), "short_description", default_encoder(), "query"))
    contexts = build_context(queries, retrieve_hits(queries, knowledge_index(spark, tables_dir)))
    covered = contexts.select("short_description",
                              grounding_score(F.col("context"), F.col("short_description")).alias("coverage"))
    has_words = F.when(F.col("coverage").isNotNull(), F.col("n"))
    return counts.join(covered, "short_description", "left").groupBy("category").agg(
        F.sum("n").alias("n_tickets"),
        F.coalesce(F.sum(F.when(F.col("coverage") == 0, F.col("n"))), F.lit(0)).alias("n_uncovered"),
        (F.sum(F.col("coverage") * F.col("n")) / F.sum(has_words)).alias("mean_coverage"))


SOLVED_STATES = ["resolved", "closed"]


def suggest_past_resolutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the solved tickets most like each open one were resolved."""
    return past_resolutions(current_tickets(spark, tables_dir, ["state", "short_description", "close_notes"]))


def past_resolutions(tickets: DataFrame, k: int = K_NEIGHBORS) -> DataFrame:
    """The ``k`` solved tickets nearest to every distinct open description, the later loaded first among equals.

    Tickets without a description take no part, nor do solved ones without closing notes.
    """
    def given(field: str) -> Column:
        return ~is_blank(F.col(field)) & (F.col(field) != UNKNOWN)

    state = F.lower(F.btrim("state", F.lit(" \t\r\n")))
    tickets = storage.cut_lineage(tickets.where(given("short_description")).withColumn("state", state))
    # Of tickets with the same description only the first k can be hits.
    latest = Window.partitionBy("short_description").orderBy(F.desc("loaded_at"), "number")
    solved = (tickets.where(F.col("state").isin(SOLVED_STATES) & given("close_notes"))
              .withColumn("place", F.row_number().over(latest)).where(F.col("place") <= k)
              .select("number", "short_description", "close_notes", (-F.unix_micros("loaded_at")).alias("age")))
    asked = tickets.where(~F.col("state").isin([*SOLVED_STATES, "canceled"])).select("short_description").distinct()
    # Single precision would tell apart distances that are equal.
    encoder = HashedTokenEncoder(dtype=np.float64)
    solved, asked = (storage.cut_lineage(embed(spread(side), "short_description", encoder, kind))
                     for side, kind in ((solved, "document"), (asked, "query")))
    hits = knn_join(asked, solved, k, query_id="short_description", query_vec="embedding",
                    corpus_keys=["age", "number"], corpus_vec="embedding")
    return hits.join(solved.select("number", "close_notes"), "number").select(
        "short_description", "rank", F.col("number").alias("solved_number"), "close_notes", "distance")


# --- logged replies ----------------------------------------------------------


def score_replies(replies: DataFrame, current: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Overlap score of each reply against its ticket's current description (plus ``carry`` fields)."""
    desc = current.select("number", "short_description", *carry)
    return (replies.select("reply_id", "number", "model", "response")
            .join(desc, "number", "left")
            .withColumn("faithfulness", overlap_score(F.col("short_description"), F.col("response"))))


def score_faithfulness(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = current_tickets(spark, tables_dir, ["short_description"])
    scored = score_replies(tables.agent_replies(spark, tables_dir), current)
    return scored.select("reply_id", "number", "faithfulness")


def score_reply_grounding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each logged reply rests on the knowledge retrieved for its ticket.

    ``grounding`` is null for replies without words and for those whose ticket is unknown.
    """
    replies = tables.agent_replies(spark, tables_dir).select("reply_id", "number", "response")
    asked = storage.cut_lineage(current_tickets(spark, tables_dir, ["short_description"])
                                .join(replies.select("number").distinct(), "number", "left_semi")
                                .select("number", "short_description"))
    texts = asked.select("short_description").distinct()
    queries = storage.cut_lineage(embed(spread(texts), "short_description", default_encoder(), "query"))
    contexts = build_context(queries, retrieve_hits(queries, knowledge_index(spark, tables_dir)))
    known = salted_lookup_join(asked, contexts, ["short_description"]).select("number", "context")
    return (replies.join(known, "number", "left")
            .select("reply_id", "number", F.when(F.col("context").isNotNull(),
                                                 grounding_score(F.col("context"), F.col("response"))).alias("grounding")))


def faithfulness_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean overlap score per (ticket category, generator model)."""
    current = current_tickets(spark, tables_dir, ["short_description", "category"])
    scored = score_replies(tables.agent_replies(spark, tables_dir), current, carry=("category",))
    return (scored.withColumn("category", F.coalesce("category", F.lit("Unknown")))
            .filter(F.col("faithfulness").isNotNull())
            .groupBy("category", "model")
            .agg(F.count("*").alias("n_scored"), F.avg("faithfulness").alias("mean_faithfulness")))


def reply_outcomes_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: calls, errors, empty and abstaining answers, distinct prompts, error rate, latency."""
    r = tables.agent_replies(spark, tables_dir)
    return r.groupBy("model").agg(
        F.count("*").alias("n_calls"),
        F.count("error").alias("n_errors"),
        F.sum(F.when(F.col("response") == "", 1).otherwise(0)).cast("bigint").alias("n_empty"),
        F.sum(F.when(F.lower("response").contains("i do not know"), 1).otherwise(0)).cast("bigint")
        .alias("n_abstain"),
        F.countDistinct("prompt_hash").alias("n_prompts"),
        (F.count("error") / F.count("*")).alias("error_rate"),
        F.avg("latency_ms").alias("mean_latency_ms"),
    )


def earliest_successes(replies: DataFrame) -> DataFrame:
    """Per prompt_hash, its earliest successful reply (ties to the smaller reply_id)."""
    ok = replies.filter(F.col("error").isNull() & F.col("response").isNotNull())
    best = F.min(F.struct("generated_at", "reply_id", "model", "response")).alias("b")
    return ok.groupBy("prompt_hash").agg(best).select(
        "prompt_hash", F.col("b.reply_id").alias("reply_id"), F.col("b.model").alias("model"),
        F.col("b.response").alias("response"), F.col("b.generated_at").alias("generated_at"))


def cache_responses(spark: SparkSession, tables_dir: str, cache: str | None = None) -> DataFrame:
    """Insert first successes of new prompts into the write-once response cache."""
    replies = tables.agent_replies(spark, tables_dir)
    cache = cache or storage.output_path(spark, "response_cache", tables_dir)
    fresh = earliest_successes(replies)
    stored = storage.try_read_parquet(spark, cache)
    if stored is not None:
        fresh = fresh.join(stored.select("prompt_hash"), "prompt_hash", "left_anti")
    fresh = storage.cut_lineage(fresh)
    if stored is None or not fresh.isEmpty():
        fresh.write.mode("append").parquet(cache)
    return spark.read.parquet(cache)


# --- intake -----------------------------------------------------------------


def dedupe_intake_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_submissions(tables.intake_events(spark, tables_dir))


def validate_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate(dedupe_intake_submissions(spark, tables_dir)).select("submission_id", "valid", "violations")


def complete_intake(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_to_ticket(dedupe_intake_submissions(spark, tables_dir))


def intake_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions failing each check (and any check), out of all distinct submissions."""
    v = validate(dedupe_intake_submissions(spark, tables_dir))
    aggs = [F.count("*").alias("n_submissions"),
            F.sum(F.when(~F.col("valid"), 1).otherwise(0)).alias("any")]
    aggs += [F.sum(F.when(F.array_contains("violations", f), 1).otherwise(0)).alias(f) for f in CHECKED_FIELDS]
    wide = v.agg(*aggs)
    names = [*CHECKED_FIELDS, "any"]
    rows = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("n_failed")) for n in names])
    return wide.select("n_submissions", F.explode(rows).alias("r")).select(
        F.col("r.field").alias("field"),
        F.coalesce(F.col("r.n_failed"), F.lit(0)).cast("bigint").alias("n_failed"),
        F.col("n_submissions").cast("bigint").alias("n_submissions"))


def intake_arrival_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours that form submissions take to arrive, per UTC day of submission.

    The percentiles are lags that occur: the smallest that this share of the day's
    lags does not exceed.
    """
    lag = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    lags = storage.cut_lineage(dedupe_intake_submissions(spark, tables_dir)
                               .select(F.to_date("submitted_at").alias("day"), lag.alias("lag"))
                               .groupBy("day", "lag").agg(F.count("*").alias("n"))
                               .withColumn("minute", F.floor(F.col("lag") / 60_000_000)))
    # Whole minutes are ranked over a day; single lags only within the minutes that hold a percentile.
    day = Window.partitionBy("day")
    places = F.array(*[F.struct(F.lit(p).alias("percent"), F.ceil(F.col("total") * p / 100).alias("place")) for p in (50, 95, 99)])
    holding = (lags.groupBy("day", "minute").agg(F.sum("n").alias("n"))
               .withColumns({"upto": F.sum("n").over(day.orderBy("minute")), "total": F.sum("n").over(day)})
               .select("day", "minute", (F.col("upto") - F.col("n")).alias("before"), "upto", F.inline(places))
               .where("before < place and place <= upto").drop("upto"))
    rank = F.col("before") + F.sum("n").over(Window.partitionBy("day", "minute", "percent").orderBy("lag"))
    found = lags.join(holding, ["day", "minute"]).withColumn("rank", rank).where("rank >= place")

    def hours(micros: Column) -> Column:
        return micros / F.lit(3_600_000_000)

    percentiles = found.groupBy("day").agg(
        *[hours(F.min(F.when(F.col("percent") == p, F.col("lag")))).alias(f"p{p}_hours") for p in (50, 95, 99)])
    days = lags.groupBy("day").agg(F.sum("n").alias("n_submissions"), hours(F.max("lag")).alias("max_hours"))
    return days.join(percentiles, "day").select("day", "n_submissions", "p50_hours", "p95_hours", "p99_hours", "max_hours")


def triage_submissions(submissions: DataFrame, model: PriorityModel, chunks: DataFrame, generator: Generator,
                       quarantine_path: str | None = None, index: SearchIndex | None = None) -> DataFrame:
    """Validate deduplicated submissions, quarantine invalid ones, triage the valid ones."""
    checked = validate(submissions)
    if quarantine_path:
        (checked.filter(~F.col("valid")).select("submission_id", "number", "violations")
         .write.mode("overwrite").parquet(quarantine_path))
    tickets = complete_to_ticket(checked.filter(F.col("valid")))
    out = triage(tickets, model, chunks, generator, index=index)
    return out.select("submission_id", "number", "predicted_priority", "response", "faithfulness")


def triage_intake_batch(spark: SparkSession, tables_dir: str, generator: Generator | None = None) -> DataFrame:
    """One triaged row per valid distinct submission; invalid ones go to the quarantine."""
    model = priority_model(spark, tables_dir)
    chunks = knowledge_index(spark, tables_dir)
    subs = dedupe_intake_submissions(spark, tables_dir)
    return triage_submissions(subs, model, chunks, generator or default_generator(),
                              quarantine_path=storage.output_path(spark, "intake_quarantine", tables_dir))
