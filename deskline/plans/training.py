"""Jobs around the priority model: fit, evaluate, score and report.

Each public function takes a session and the folder that holds the landed
tables and returns a DataFrame.  Fitted models are written under the shared
work folder, one for each tables folder and forest settings, so
scoring jobs load the model the last training job saved as long as the tickets
stay the same.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from deskline import storage
from deskline.operators import metrics
from deskline.operators.cleaning import clean_tickets
from deskline.operators.model import (
    LABEL_COL,
    ForestSettings,
    PriorityModel,
    describe_frame,
    feature_model,
    fit_indexers,
    fit_priority_model,
    load_model,
    save_model,
)
from deskline.operators.split import split_train_test, with_split
from deskline.schema import SPLIT_SEED
from deskline.sources import tables

DEFAULT_SETTINGS = ForestSettings()
# Bumped whenever the stored model layout changes, so older models are not reused.
MODEL_FORMAT = 2


def clean_ticket_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean tickets computed from the landed ticket table (no write)."""
    return clean_tickets(tables.tickets(spark, tables_dir))


def train_test(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    return split_train_test(clean_ticket_rows(spark, tables_dir), seed)


def model_path(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> str:
    """The one place of the model for these tickets and settings."""
    return storage.output_path(spark, f"priority-model-{storage.fingerprint(settings, MODEL_FORMAT)}", tables_dir)


def fit_and_save(spark: SparkSession, tables_dir: str,
                 settings: ForestSettings = DEFAULT_SETTINGS) -> tuple[PriorityModel, DataFrame, DataFrame]:
    """Fit on the training split, save (replacing), return (model, train, test)."""
    train, test = train_test(spark, tables_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    state = storage.input_state(tables.read_table(spark, tables_dir, "tickets"))
    model = fit_priority_model(train, settings)
    path = model_path(spark, tables_dir, settings)
    storage.mark_made_from(spark, path, "")
    save_model(model, path)
    storage.mark_made_from(spark, path, state)
    return model, train, test


def priority_model(spark: SparkSession, tables_dir: str,
                   settings: ForestSettings = DEFAULT_SETTINGS) -> PriorityModel:
    """The saved model, fitted anew first if the tickets have changed since or there is none."""
    path = model_path(spark, tables_dir, settings)
    if storage.is_current(spark, path, storage.input_state(tables.read_table(spark, tables_dir, "tickets"))):
        return load_model(path, settings)
    model, train, _ = fit_and_save(spark, tables_dir, settings)
    train.unpersist()
    return model


def score_test(model: PriorityModel, test: DataFrame) -> DataFrame:
    """Test rows whose priority the model knows, with label, prediction and name."""
    return model.transform(model.label_indexer().transform(test))


def evaluate(scored: DataFrame) -> DataFrame:
    """n_scored, accuracy and weighted_f1 of scored rows."""
    return metrics.summary(metrics.confusion(scored, "label", "prediction"))


# --- jobs ---------------------------------------------------------------


def train_and_evaluate_job(spark: SparkSession, tables_dir: str,
                           settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Split, fit the forest on the training part, save it, and score the held-out part.

    One row: n_train, n_test (scored test rows), accuracy, weighted_f1.  The
    parameters and metrics are appended to the run history.
    """
    from deskline.plans.runs import append_run_rows, new_run_id, training_rows

    model, train, test = fit_and_save(spark, tables_dir, settings)
    scored = score_test(model, test)
    summary = evaluate(scored).withColumnRenamed("n_scored", "n_test")
    n_train = train.count()
    row = summary.select(F.lit(n_train).cast("bigint").alias("n_train"), "n_test", "accuracy", "weighted_f1")
    result = storage.cut_lineage(row)
    train.unpersist()
    append_run_rows(spark, training_rows(spark, new_run_id(), settings, result))
    return result


def fit_priority_model_job(spark: SparkSession, tables_dir: str,
                           settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit the forest on training rows; one row describing it plus n_train."""
    model, train, _ = fit_and_save(spark, tables_dir, settings)
    n_train = train.count()
    train.unpersist()
    return describe_frame(spark, model).withColumn("n_train", F.lit(n_train).cast("bigint"))


def save_model_job(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit, write the model directory (replacing any earlier one) and describe what was written."""
    model, train, _ = fit_and_save(spark, tables_dir, settings)
    train.unpersist()
    return describe_frame(spark, model)


def load_model_job(spark: SparkSession, tables_dir: str, settings: ForestSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Load the saved model once and describe it; fails, naming the path, if none was saved."""
    return describe_frame(spark, load_model(model_path(spark, tables_dir, settings), settings))


def predict_priority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every clean ticket row (either split, any priority)."""
    model = priority_model(spark, tables_dir)
    return model.transform(clean_ticket_rows(spark, tables_dir)).select(
        "number", "prediction", "predicted_priority")


def held_out_atm_alert_priorities(spark: SparkSession, tables_dir: str, channel: str = "ATM Alert") -> DataFrame:
    """Test-split tickets raised by one channel, with true and predicted priority, by number."""
    model = priority_model(spark, tables_dir)
    _, test = train_test(spark, tables_dir)
    picked = test.filter(F.col("contact_type") == F.lit(channel))
    return (score_test(model, picked)
            .select("number", "priority", "predicted_priority")
            .orderBy("number", "priority", "predicted_priority"))


def _scored_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    model = priority_model(spark, tables_dir)
    _, test = train_test(spark, tables_dir)
    return score_test(model, test)


def confusion_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows counted by (true priority, predicted priority)."""
    scored = _scored_test(spark, tables_dir)
    return scored.groupBy("priority", "predicted_priority").agg(F.count("*").alias("n"))


def per_class_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 per true priority on held-out rows."""
    scored = _scored_test(spark, tables_dir)
    conf = metrics.confusion(scored, "priority", "predicted_priority")
    return (metrics.per_class(conf).filter(F.col("support") > 0)
            .select(F.col("c").alias("priority"), "support", "precision", "recall", "f1"))


def compare_feature_subset_strategies(spark: SparkSession, tables_dir: str,
                                      strategies: tuple[str, ...] = ("auto", "onethird")) -> DataFrame:
    """Fit the forest once per features-per-split setting; held-out quality of each."""
    train, test = train_test(spark, tables_dir)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows = None
    for s in strategies:
        settings = ForestSettings(feature_subset_strategy=s)
        model = fit_priority_model(train, settings)
        r = evaluate(score_test(model, test)).select(
            F.lit(s).alias("strategy"), F.col("n_scored").alias("n_test"), "accuracy", "weighted_f1")
        r = storage.cut_lineage(r)
        rows = r if rows is None else rows.unionByName(r)
    train.unpersist()
    return rows


# --- feature views --------------------------------------------------------


def _fitted_orders(spark: SparkSession, tables_dir: str) -> tuple[list[str], list[StringIndexerModel], DataFrame]:
    clean = with_split(clean_ticket_rows(spark, tables_dir))
    labels, cat_models = fit_indexers(clean.filter(F.col("split") == "train"), DEFAULT_SETTINGS)
    return labels, cat_models, clean


def index_label_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of each clean row's priority, order learned on training rows; unseen dropped."""
    labels, _, clean = _fitted_orders(spark, tables_dir)
    label_model = StringIndexerModel.from_labels(labels, inputCol=LABEL_COL, outputCol="label",
                                                 handleInvalid="skip")
    return label_model.transform(clean).select("number", "priority", "label")


def index_categories_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class indexes of the five categorical fields, unseen and null sharing one extra index."""
    _, cat_models, clean = _fitted_orders(spark, tables_dir)
    return PipelineModel(stages=cat_models).transform(clean).select("number", *DEFAULT_SETTINGS.index_cols)


def decode_priority_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each priority in the label order, its index, and the name that index decodes to."""
    labels, _, clean = _fitted_orders(spark, tables_dir)
    label_model = StringIndexerModel.from_labels(labels, inputCol=LABEL_COL, outputCol="label",
                                                 handleInvalid="skip")
    decoder = IndexToString(inputCol="label", outputCol="decoded", labels=labels)
    return decoder.transform(label_model.transform(clean.select(LABEL_COL).distinct())).select(
        "priority", "label", "decoded")


def tokenize_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each distinct description, as the model's tokenizer cuts them."""
    texts = clean_ticket_rows(spark, tables_dir).select("short_description").distinct()
    return Tokenizer(inputCol="short_description", outputCol="words").transform(texts)


def hash_term_frequencies_job(spark: SparkSession, tables_dir: str,
                              num_buckets: int = DEFAULT_SETTINGS.num_hash_features) -> DataFrame:
    """Per distinct description and non-empty bucket, the count of its tokens there."""
    hashed = HashingTF(inputCol="words", outputCol="tf", numFeatures=num_buckets).transform(tokenize_job(spark, tables_dir))
    counts = F.transform(vector_to_array("tf"), lambda n, i: F.struct(i.alias("bucket"), n.alias("count")))
    return hashed.select("short_description", F.inline(F.filter(counts, lambda c: c["count"] > 0)))


def assemble_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Width, term total and the eight tail slots of each clean row's feature vector."""
    _, cat_models, clean = _fitted_orders(spark, tables_dir)
    s = DEFAULT_SETTINGS
    vec = feature_model(cat_models, s).transform(clean).select(
        "number", vector_to_array("features").alias("v"))
    tail = [*s.index_cols, *s.numeric]
    first_tail = s.num_hash_features
    return vec.select(
        "number",
        F.size("v").cast("int").alias("width"),
        F.aggregate(F.slice("v", 1, s.num_hash_features), F.lit(0.0), lambda a, x: a + x).alias("n_terms"),
        *[F.col("v")[first_tail + i].alias(name) for i, name in enumerate(tail)],
    )


# --- class balance and stand-in metrics ----------------------------------------------


def priority_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per (priority, split), with each pair's share of its split."""
    counts = (with_split(clean_ticket_rows(spark, tables_dir))
              .groupBy("priority", "split").agg(F.count("*").alias("n")))
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("split")))


def majority_class_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of always answering the most frequent training priority."""
    labels, _, clean = _fitted_orders(spark, tables_dir)
    majority = labels[0] if labels else None
    scored = clean.filter((F.col("split") == "test") & F.col(LABEL_COL).isin(labels))
    per = scored.groupBy(LABEL_COL).agg(F.count("*").alias("n"))
    return per.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col(LABEL_COL) == F.lit(majority), F.col("n")).otherwise(0)).alias("hits"),
        F.max("n").alias("best"),
    ).select(
        F.lit(majority).cast("string").alias("majority_priority"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("n_scored"),
        (F.col("hits") / F.col("total")).alias("baseline_accuracy"),
        (F.col("best") / F.col("total")).alias("best_test_share"),
    )


def _stand_in_scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with a label, predicted as the class named by their impact value."""
    labels, _, clean = _fitted_orders(spark, tables_dir)
    test = clean.filter(F.col("split") == "test")
    label_model = StringIndexerModel.from_labels(labels, inputCol=LABEL_COL, outputCol="label",
                                                 handleInvalid="skip")
    pred_model = StringIndexerModel.from_labels(labels, inputCol="impact", outputCol="prediction",
                                                handleInvalid="keep")
    return pred_model.transform(label_model.transform(test))


def accuracy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of the impact-named stand-in predictions on labelled test rows."""
    return evaluate(_stand_in_scored(spark, tables_dir)).select("n_scored", "accuracy")


def weighted_f1_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weighted F1 of the impact-named stand-in predictions on labelled test rows."""
    return evaluate(_stand_in_scored(spark, tables_dir)).select("n_scored", "weighted_f1")
