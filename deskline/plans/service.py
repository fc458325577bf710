"""The priority model in service: which one it is, and when a newly trained one takes over."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from deskline import storage
from deskline.operators import metrics
from deskline.operators.cleaning import clean_tickets
from deskline.operators.model import LABEL_COL, ForestSettings, PriorityModel, fit_priority_model, load_model, save_model
from deskline.operators.split import split_train_test
from deskline.plans.runs import append_run_rows, new_run_id, promotion_rows
from deskline.plans.training import DEFAULT_SETTINGS, MODEL_FORMAT
from deskline.sources import tables

CUTOFF = datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)


def promote_priority_model(spark: SparkSession, tables_dir: str, cutoff: datetime.datetime = CUTOFF,
                           settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Train on all tickets landed so far; the new model enters service only if it beats the old one.

    The old model knows the training tickets loaded before ``cutoff``.  Both score the same held-out
    tickets, and the candidate needs the greater weighted F1.  One row per model; without tickets
    before the cutoff there is only the candidate, and without any training ticket no row.
    """
    used = ["number", LABEL_COL, settings.text, *settings.categorical, *settings.numeric, "loaded_at"]
    tickets = storage.cut_lineage(clean_tickets(tables.tickets(spark, tables_dir), keep=["loaded_at"]).select(*used))
    train, test = split_train_test(tickets)
    parts = {"saved": train.where(F.col("loaded_at") < F.lit(cutoff)), "candidate": train}
    sizes = {name: rows.count() for name, rows in parts.items()}
    models = {name: fit_priority_model(rows, settings) for name, rows in parts.items() if sizes[name]}
    results = spark.createDataFrame([], "model string, n_train bigint, n_test bigint, accuracy double, "
                                        "weighted_f1 double, in_service boolean")
    if not models:
        return results
    test = test.where(F.col(LABEL_COL).isin(models["candidate"].labels))
    measures = {name: held_out_measures(model, test) for name, model in models.items()}
    winner = "candidate" if candidate_wins(measures.get("saved"), measures["candidate"]) else "saved"
    made_from = storage.fingerprint(winner, cutoff, storage.input_state(tables.read_table(spark, tables_dir, "tickets")))
    put_in_service(spark, models[winner], service_home(spark, tables_dir, settings), made_from)
    results = spark.createDataFrame([(name, sizes[name], m.n_scored, m.accuracy, m.weighted_f1, name == winner)
                                     for name, m in measures.items()], results.schema)
    append_run_rows(spark, promotion_rows(new_run_id(), results))
    return results


def held_out_measures(model: PriorityModel, test: DataFrame) -> Row:
    """n_scored, accuracy and weighted_f1; a priority that the model never saw counts as wrong."""
    return metrics.summary(metrics.confusion(model.scorer.transform(test), LABEL_COL, "predicted_priority")).first()


def candidate_wins(saved: Row | None, candidate: Row) -> bool:
    """Whether the candidate takes over: there is no other model, or its weighted F1 is greater."""
    return saved is None or (candidate.n_scored > 0 and candidate.weighted_f1 > saved.weighted_f1)


def service_home(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> str:
    return storage.output_path(spark, f"priority-service-{storage.fingerprint(settings, MODEL_FORMAT)}", tables_dir)


def _latest(spark: SparkSession, home: str) -> Row | None:
    register = storage.try_read_parquet(spark, f"{home}/register")
    return register.orderBy(F.desc("version")).first() if register is not None else None


def put_in_service(spark: SparkSession, model: PriorityModel, home: str, made_from: str) -> None:
    """Save a model in a folder of its own, then enter it in the register.

    Until the entry is written the earlier model stays in service, and its files are never touched.
    """
    latest = _latest(spark, home)
    if latest is not None and latest.made_from == made_from:
        return
    path = storage.new_run_path(spark, "priority-model")
    save_model(model, path)
    entry = [(latest.version + 1 if latest else 1, path, made_from)]
    (spark.createDataFrame(entry, "version bigint, path string, made_from string").coalesce(1)
     .write.mode("append").parquet(f"{home}/register"))


def model_in_service(spark: SparkSession, home: str, settings: ForestSettings = DEFAULT_SETTINGS) -> PriorityModel | None:
    """The model entered last, or None before the first."""
    latest = _latest(spark, home)
    return load_model(latest.path, settings) if latest is not None else None
