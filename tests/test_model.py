"""The priority model: fit, save, load, unlabelled scoring and decoding."""

from __future__ import annotations

from pyspark.sql import functions as F

from deskline import storage
from deskline.operators.model import ForestSettings, fit_priority_model, load_model, save_model
from deskline.plans.training import clean_ticket_rows
from deskline.operators.split import split_train_test


def test_save_load_same_predictions_and_unlabelled_rows(spark, sf001):
    clean = clean_ticket_rows(spark, sf001)
    train, test = split_train_test(clean)
    model = fit_priority_model(train, ForestSettings(num_trees=5, max_depth=4))
    path = storage.new_run_path(spark, "model-test")
    save_model(model, path)
    loaded = load_model(path)
    assert loaded.labels == model.labels
    # Unlabelled and never-seen priorities are scored too.
    odd = clean.withColumn("priority", F.when(F.col("number") < "INC5", None).otherwise(F.lit("P9")))
    a = model.transform(odd).select("number", "prediction", "predicted_priority")
    b = loaded.transform(odd).select("number", "prediction", "predicted_priority")
    assert a.count() == clean.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    names = {r.predicted_priority for r in a.select("predicted_priority").distinct().collect()}
    assert names <= set(model.labels)
    d = loaded.describe()
    assert d["num_trees"] == 5 and d["max_depth"] == 4 and d["num_features"] == 1008


def test_label_order_learned_from_training_rows_only(spark):
    # Made-up rows: across all rows High is the most frequent, among training rows Low is.
    from deskline.operators.model import fit_indexers
    rows = [("Low", "Phone")] * 4 + [("High", "Phone")] * 2
    train = spark.createDataFrame(rows, "priority string, contact_type string").withColumns(
        {c: F.lit("x") for c in ["category", "impact", "urgency", "regulatory_risk"]})
    labels, cats = fit_indexers(train, ForestSettings())
    assert labels == ["Low", "High"]
    assert cats[0].labels == ["Phone"]
