"""Jobs that review the priority model: over time, field by field and against new input."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline import storage
from deskline.functions.hashing import split_bucket
from deskline.operators import metrics
from deskline.operators.cleaning import UNKNOWN
from deskline.operators.intake import validate
from deskline.operators.model import LABEL_COL, ForestSettings, PriorityModel, fit_priority_model
from deskline.plans.cleaning import current_tickets
from deskline.plans.training import DEFAULT_SETTINGS, priority_model, score_test, train_test
from deskline.plans.triage import dedupe_intake_submissions
from deskline.schema import CATEGORICAL_FEATURES, SPLIT_SEED


def quarter_start(time: Column) -> Column:
    """First day of the UTC calendar quarter, whatever time zone the session has."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))
    return F.trunc(day, "quarter")


def backtest_priority_model(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """How well models trained on past tickets predicted each quarter.

    For every quarter with tickets, but the first, a model is fitted on all tickets created
    before it and scores those of the quarter, as it would have in service.  ``n_test``
    counts tickets whose priority occurs among the training rows; ``baseline_accuracy`` is
    what always naming the most frequent training priority would have reached.
    """
    used = ["sys_created_on", LABEL_COL, settings.text, *settings.categorical, *settings.numeric]
    tickets = (current_tickets(spark, tables_dir, used).where("sys_created_on is not null")
               .withColumn("quarter", quarter_start(F.col("sys_created_on"))))
    tickets = storage.cut_lineage(tickets)
    results = spark.createDataFrame([], "quarter_start date, n_train bigint, n_test bigint, accuracy double, "
                                        "weighted_f1 double, baseline_accuracy double")
    # One row for each quarter of history.
    sizes = tickets.groupBy("quarter").count().orderBy("quarter").collect()
    n_train = 0
    for quarter, n in sizes:
        if n_train:
            model = fit_priority_model(tickets.where(F.col("quarter") < F.lit(quarter)), settings)
            results = results.unionByName(storage.cut_lineage(
                _quarter_result(model, tickets.where(F.col("quarter") == F.lit(quarter)))
                .select(F.lit(quarter).alias("quarter_start"), F.lit(n_train).cast("bigint").alias("n_train"), "*")))
        n_train += n
    return results


def _quarter_result(model: PriorityModel, tickets: DataFrame) -> DataFrame:
    """n_test, accuracy, weighted_f1 and baseline_accuracy on the tickets of one quarter."""
    pairs = storage.cut_lineage(metrics.confusion(score_test(model, tickets), "label", "prediction"))
    # Labels are in order of frequency among the training rows.
    baseline = pairs.agg(F.sum(F.when(F.col("t") == 0, F.col("n")).otherwise(0)) / F.sum("n")).first()[0]
    return (metrics.summary(pairs).withColumnRenamed("n_scored", "n_test")
            .withColumn("baseline_accuracy", F.lit(baseline).cast("double")))


def field_influence_on_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much held-out accuracy the saved model loses when it does not know a field."""
    _, test = train_test(spark, tables_dir)
    return field_influence(priority_model(spark, tables_dir), test)


def field_influence(model: PriorityModel, test: DataFrame) -> DataFrame:
    """Accuracy of ``model`` on clean tickets as they are, and with each input field blanked.

    One row per field: ``n_scored`` rows with a priority the model knows, ``n_changed`` of
    them whose value was not blank already, ``accuracy`` and ``accuracy_without``.  Every row
    is scored once as it is and once for each field that it has, all in one pass.
    """
    s = model.settings
    blank = {s.text: F.lit(UNKNOWN)} | {f: F.lit(UNKNOWN) for f in s.categorical} | {f: F.lit(0) for f in s.numeric}
    has = {f: ~F.col(f).eqNullSafe(value) for f, value in blank.items()}
    variants = F.array_compact(F.array(F.lit(""), *[F.when(changed, F.lit(f)) for f, changed in has.items()]))
    rows = test.select(LABEL_COL, *blank, F.array_remove(variants, "").alias("known"), F.explode(variants).alias("blanked"))
    rows = rows.withColumns({f: F.when(F.col("blanked") == f, value.cast(rows.schema[f].dataType)).otherwise(F.col(f))
                             for f, value in blank.items()})
    scored = score_test(model, rows).select("known", "blanked", (F.col("label") == F.col("prediction")).cast("long").alias("hit"))

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0))

    as_is = F.col("blanked") == ""
    one, hit = F.lit(1), F.col("hit")
    # Rows without a value for the field keep the prediction they had.
    fields = [F.struct(F.lit(f).alias("field"), total(one, F.col("blanked") == f).alias("n_changed"),
                       (total(hit, F.col("blanked") == f) + total(hit, as_is & ~F.array_contains("known", f))).alias("hits"))
              for f in blank]
    sums = scored.agg(total(one, as_is).alias("n_scored"), total(hit, as_is).alias("hits_as_is"), F.array(*fields).alias("fields"))

    def share(hits: str) -> Column:
        return F.when(F.col("n_scored") > 0, F.col(hits) / F.col("n_scored"))

    return (sums.select("n_scored", "hits_as_is", F.inline("fields"))
            .select("field", "n_scored", "n_changed", share("hits_as_is").alias("accuracy"),
                    share("hits").alias("accuracy_without")))


AUDIT_FOLDS = 5


def audit_ticket_priorities(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Current tickets whose recorded priority a model doubts that has never seen them.

    Tickets are dealt to five folds by number, and each fold is scored by a model fitted on the
    others.  ``p_recorded`` is the probability of the recorded priority, 0 if the model does not
    know it; ``suspect`` says that another priority was predicted.  Without any ticket in the
    other folds there is no verdict.  The result is written as a table.
    """
    used = [LABEL_COL, settings.text, *settings.categorical, *settings.numeric]
    fold = F.pmod(split_bucket(F.col("number"), SPLIT_SEED), F.lit(AUDIT_FOLDS)).cast("int")
    tickets = storage.cut_lineage(current_tickets(spark, tables_dir, used).withColumn("fold", fold))
    path = storage.output_path(spark, "priority-audit", tables_dir)
    audited = spark.createDataFrame([], "number string, fold int, priority string, predicted_priority string, "
                                        "p_recorded double, suspect boolean")
    for n in range(AUDIT_FOLDS):
        rows, others = tickets.where(F.col("fold") == n), tickets.where(F.col("fold") != n)
        if not others.isEmpty():
            rows = storage.cut_lineage(second_opinion(fit_priority_model(others, settings), rows))
        audited = audited.unionByName(rows.select([c for c in audited.columns if c in rows.columns]), allowMissingColumns=True)
    audited.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def second_opinion(model: PriorityModel, tickets: DataFrame) -> DataFrame:
    """Add predicted_priority, p_recorded and suspect."""
    place = F.array_position(F.array(*[F.lit(name) for name in model.labels]), F.col(LABEL_COL)).cast("int")
    known = F.get(vector_to_array("probability"), place - 1)
    return (model.scorer.transform(tickets)
            .withColumn("p_recorded", F.coalesce(known, F.lit(0.0)))
            .withColumn("suspect", ~F.col("predicted_priority").eqNullSafe(F.col(LABEL_COL)))
            .select(*tickets.columns, "predicted_priority", "p_recorded", "suspect"))


def intake_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field values of the tickets the model was trained on beside those of valid form submissions."""
    train, _ = train_test(spark, tables_dir)
    return value_shares(train, validate(dedupe_intake_submissions(spark, tables_dir)).where("valid"))


def value_shares(train: DataFrame, intake: DataFrame, fields: list[str] = CATEGORICAL_FEATURES) -> DataFrame:
    """Rows and share of every value of ``fields`` on either side; a side without rows has null shares."""
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields]))
    sides = (train.select(values.alias("v"), F.lit(1).alias("train"), F.lit(0).alias("intake"))
             .unionByName(intake.select(values.alias("v"), F.lit(0).alias("train"), F.lit(1).alias("intake"))))
    counts = sides.groupBy("v.field", "v.value").agg(F.sum("train").alias("n_train"), F.sum("intake").alias("n_intake"))
    totals = counts.groupBy("field").agg(F.sum("n_train").alias("all_train"), F.sum("n_intake").alias("all_intake"))
    shares = {f"{side}_share": F.when(F.col(f"all_{side}") > 0, F.col(f"n_{side}") / F.col(f"all_{side}"))
              for side in ("train", "intake")}
    return (counts.join(F.broadcast(totals), "field").withColumns(shares)
            .select("field", "value", "n_train", "n_intake", *shares))
