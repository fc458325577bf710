"""The priority classifier: features, random forest, decoding, save and load.

Features per ticket (1,008 slots): 1,000 hashed term counts of the
description, the class indexes of five categorical fields, then three
measures.  The label order and category orders are learned from training
rows only, in one aggregation pass, and the same label order decodes the
predictions.  The label indexer is not part of the saved scorer, so tickets
without a known priority can be scored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    StringIndexer,
    StringIndexerModel,
    Tokenizer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from deskline.schema import (
    CATEGORICAL_FEATURES,
    FOREST_SEED,
    MAX_DEPTH,
    NUM_HASH_FEATURES,
    NUM_TREES,
    NUMERIC_FEATURES,
    TEXT_FEATURE,
)

LABEL_COL = "priority"
ROWS_PER_PARTITION = 100_000
_INTERMEDIATE = ["words", "tf_features", "features", "rawPrediction", "probability"]


@dataclass(frozen=True)
class ForestSettings:
    num_trees: int = NUM_TREES
    max_depth: int = MAX_DEPTH
    feature_subset_strategy: str = "auto"
    seed: int = FOREST_SEED
    num_hash_features: int = NUM_HASH_FEATURES
    categorical: tuple[str, ...] = tuple(CATEGORICAL_FEATURES)
    numeric: tuple[str, ...] = tuple(NUMERIC_FEATURES)
    text: str = TEXT_FEATURE

    @property
    def index_cols(self) -> list[str]:
        return [f"{c}_idx" for c in self.categorical]

    @property
    def num_features(self) -> int:
        return self.num_hash_features + len(self.categorical) + len(self.numeric)


@dataclass
class PriorityModel:
    """A fitted scorer (feature stages, forest, decoder) plus its label order."""

    scorer: PipelineModel
    labels: list[str]
    settings: ForestSettings = field(default_factory=ForestSettings)

    @property
    def forest(self) -> RandomForestClassificationModel:
        return next(s for s in self.scorer.stages if isinstance(s, RandomForestClassificationModel))

    def label_indexer(self) -> StringIndexerModel:
        """Maps priority names to class indexes, dropping names outside the order."""
        return StringIndexerModel.from_labels(self.labels, inputCol=LABEL_COL, outputCol="label",
                                              handleInvalid="skip")

    def transform(self, df: DataFrame, keep_features: bool = False) -> DataFrame:
        """Add ``prediction`` (class index) and ``predicted_priority`` (its name)."""
        out = self.scorer.transform(df)
        drop = [c for c in _INTERMEDIATE if c in out.columns and not (keep_features and c == "features")]
        if not keep_features:
            drop += [c for c in self.settings.index_cols if c in out.columns and c not in df.columns]
        return out.drop(*drop)

    def describe(self) -> dict:
        f = self.forest
        return {
            "labels": list(self.labels),
            "num_trees": int(f.getNumTrees),
            "max_depth": int(f.getOrDefault("maxDepth")),
            "num_features": int(f.numFeatures),
        }


def fit_indexers(train: DataFrame, settings: ForestSettings) -> tuple[list[str], list[StringIndexerModel]]:
    """Learn the label order and the category orders from training rows in one pass.

    Orders are by descending row count, ties by ascending value.  Categories
    use 'keep': unseen or null values share one extra index.  One indexer is
    built per category column from its own order (a single multi-column
    model rebuilt from label arrays would pad every order to the longest).
    """
    cols = [LABEL_COL, *settings.categorical]
    fitted = StringIndexer(inputCols=cols, outputCols=[f"{c}__order" for c in cols],
                           handleInvalid="keep", stringOrderType="frequencyDesc").fit(train)
    orders = [list(a) for a in fitted.labelsArray]
    cat_models = [
        StringIndexerModel.from_labels(order, inputCol=col, outputCol=out, handleInvalid="keep")
        for col, out, order in zip(settings.categorical, settings.index_cols, orders[1:])
    ]
    return orders[0], cat_models


def text_stages(settings: ForestSettings) -> list:
    return [
        Tokenizer(inputCol=settings.text, outputCol="words"),
        HashingTF(inputCol="words", outputCol="tf_features", numFeatures=settings.num_hash_features),
    ]


def assembler(settings: ForestSettings) -> VectorAssembler:
    return VectorAssembler(inputCols=["tf_features", *settings.index_cols, *settings.numeric],
                           outputCol="features", handleInvalid="skip")


def feature_model(cat_models: list[StringIndexerModel], settings: ForestSettings) -> PipelineModel:
    """Fitted stages that turn a clean ticket into its 1,008-slot vector."""
    return PipelineModel(stages=[*cat_models, *text_stages(settings), assembler(settings)])


def fit_priority_model(train: DataFrame, settings: ForestSettings = ForestSettings()) -> PriorityModel:
    """Fit the forest on clean training tickets.

    ``maxBins`` is raised to the largest category arity (values plus the
    shared unseen index), so the fit succeeds however many distinct values a
    categorical field has.
    """
    # Trees sample rows by partition and position, so both follow from the rows alone, not from the cluster.
    used = [LABEL_COL, settings.text, *settings.categorical, *settings.numeric]
    parts = max(8, -(-train.count() // ROWS_PER_PARTITION))
    train = train.select(*used).repartition(parts, *used).sortWithinPartitions(*used)
    labels, cat_models = fit_indexers(train, settings)
    features = feature_model(cat_models, settings)
    label_model = StringIndexerModel.from_labels(labels, inputCol=LABEL_COL, outputCol="label",
                                                 handleInvalid="skip")
    prepared = (features.transform(label_model.transform(train))
                .select("label", "features")
                .persist(StorageLevel.MEMORY_AND_DISK))
    max_bins = max([32] + [len(m.labels) + 1 for m in cat_models])
    rf = RandomForestClassifier(featuresCol="features", labelCol="label",
                                numTrees=settings.num_trees, maxDepth=settings.max_depth,
                                featureSubsetStrategy=settings.feature_subset_strategy,
                                impurity="gini", bootstrap=True, seed=settings.seed, maxBins=max_bins)
    try:
        forest = rf.fit(prepared)
    finally:
        prepared.unpersist()
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_priority", labels=labels)
    scorer = PipelineModel(stages=[*features.stages, forest, decoder])
    return PriorityModel(scorer=scorer, labels=labels, settings=settings)


def save_model(model: PriorityModel, path: str) -> None:
    """Write the scorer (with its class names in the decoder stage), replacing any earlier model."""
    model.scorer.write().overwrite().save(path)


class ModelLoadError(RuntimeError):
    pass


def load_model(path: str, settings: ForestSettings = ForestSettings()) -> PriorityModel:
    """Read a scorer written by :func:`save_model`; fails naming the path if it cannot."""
    try:
        scorer = PipelineModel.load(path)
    except Exception as exc:
        raise ModelLoadError(f"cannot load priority model from {path}: {exc}") from exc
    decoder = scorer.stages[-1]
    if not isinstance(decoder, IndexToString):
        raise ModelLoadError(f"{path} holds no class names; it was not written by save_model")
    return PriorityModel(scorer=scorer, labels=list(decoder.getLabels()), settings=settings)


def describe_frame(spark, model: PriorityModel, **extra) -> DataFrame:
    """One-row description of a model: labels, trees, depth, width (plus extras)."""
    d = model.describe()
    cols = [
        F.array(*[F.lit(x) for x in d["labels"]]).cast("array<string>").alias("labels"),
        F.lit(d["num_trees"]).cast("int").alias("num_trees"),
        F.lit(d["max_depth"]).cast("int").alias("max_depth"),
        F.lit(d["num_features"]).cast("int").alias("num_features"),
    ]
    cols += [F.lit(v).alias(k) for k, v in extra.items()]
    return spark.range(1).select(*cols)
