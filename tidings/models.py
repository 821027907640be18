"""The bag-of-words logistic-regression text classifier, as one Spark ML model.

The saved ``PipelineModel`` carries its own text preparation, so every caller
-- batch training, holdout evaluation, stream scoring, batch re-scoring --
cleans text the same way:

1. normalise ``text`` into ``normalized_text`` (lower-case, ``a-z0-9``, single
   spaces) with a ``SQLTransformer``;
2. index the string label (``StringIndexer``; skipped when the label column is
   absent, as when scoring unlabelled posts);
3. split into tokens (``Tokenizer``) and drop English stop words
   (``StopWordsRemover``);
4. count terms over a fixed vocabulary (``CountVectorizerModel``);
5. assemble features and classify (``LogisticRegression``);
6. map the predicted index back to its label (``IndexToString``).

The label order and vocabulary are computed with DataFrame jobs that break
ties deterministically (``tidings.operators.features``) and passed to Spark ML
as fixed models, so two fits on the same data give the same model whatever the
partitioning.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import (
    CountVectorizerModel,
    IndexToString,
    SQLTransformer,
    StopWordsRemover,
    StringIndexerModel,
    Tokenizer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.text import NORMALIZE_TEXT_SQL
from tidings.operators import features as feat
from tidings.session import training_partitions

LABEL_INDEX_COL = "label"
PREDICTED_LABEL_COL = "predicted_label"


def normalizer() -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {NORMALIZE_TEXT_SQL} AS normalized_text FROM __THIS__")


def _token_stages():
    return [
        Tokenizer(inputCol="normalized_text", outputCol="tokens"),
        # A fixed locale keeps the saved model loadable on machines whose default
        # JVM locale the stop-word step would reject.
        StopWordsRemover(inputCol="tokens", outputCol="words", locale="en_US"),
    ]


def _count_stages(vocabulary: list[str]):
    return [
        CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features"),
        VectorAssembler(inputCols=["features"], outputCol="attributes"),
    ]


class FittedClassifier:
    """A fitted classifier plus its training rows, kept in memory (spilling if
    need be) so training metrics reuse the prepared features instead of
    re-running the text pipeline.  Call ``release`` when done with ``scored``."""

    def __init__(self, model: PipelineModel, training: DataFrame, labels: list[str]):
        self.model = model
        self.training = training
        self.labels = labels

    def scored(self) -> DataFrame:
        """The training rows with ``prediction`` (and ``predicted_label`` for
        string labels), scored by the fitted classifier stages."""
        tail = [s for s in self.model.stages if isinstance(s, (LogisticRegressionModel, IndexToString))]
        return PipelineModel(tail).transform(self.training)

    def release(self) -> None:
        self.training.unpersist()


class TrainingSet:
    """Prepared training rows, kept in memory (spilling if need be), with the stages
    that prepared them.  Several classifiers can be fitted on one set; call
    ``release`` after the last."""

    def __init__(self, stages: list, rows: DataFrame, labels: list[str]):
        self.stages = stages
        self.rows = rows
        self.labels = labels

    def fit(self, max_iter: int = 100, tol: float = 1e-6, reg_param: float = 0.0, elastic_net_param: float = 0.0) -> PipelineModel:
        """The whole model, text preparation included.  Defaults are unregularised,
        standardised, with intercept, at most 100 iterations and tolerance 1e-6."""
        lr = LogisticRegression(
            featuresCol="attributes",
            labelCol=LABEL_INDEX_COL,
            maxIter=max_iter,
            tol=tol,
            regParam=reg_param,
            elasticNetParam=elastic_net_param,
            standardization=True,
            fitIntercept=True,
        )
        stages = [*self.stages, lr.fit(self.rows)]
        if self.labels:
            stages.append(IndexToString(inputCol="prediction", outputCol=PREDICTED_LABEL_COL, labels=self.labels))
        return PipelineModel(stages)

    def release(self) -> None:
        self.rows.unpersist()


def fit_text_classifier(
    corpus: DataFrame, label_col: str, string_labels: bool = True, keep: tuple[str, ...] = (), **settings: float
) -> FittedClassifier:
    """Fit the classifier on ``corpus``; see ``prepare_training`` for the first
    arguments and ``TrainingSet.fit`` for the ``settings``."""
    training = prepare_training(corpus, label_col, string_labels, keep)
    try:
        return FittedClassifier(training.fit(**settings), training.rows, training.labels)
    except Exception:
        training.release()
        raise


def prepare_training(
    corpus: DataFrame,
    label_col: str,
    string_labels: bool = True,
    keep: tuple[str, ...] = (),
    vocab_size: int = feat.DEFAULT_VOCAB_SIZE,
) -> TrainingSet:
    """Features and label indices of ``corpus`` (columns ``text`` and ``label_col``).

    With ``string_labels`` the label is indexed by falling frequency and
    predictions are mapped back to label strings; otherwise the numeric label
    is the class index itself.  ``keep`` names corpus columns to carry along with
    the training rows.
    """
    # Text is normalised and tokenised once: the word lists are kept (spilling
    # if need be) for the label count, the vocabulary and the features.
    front = [normalizer(), *_token_stages()]
    tokenized = (
        PipelineModel(front).transform(corpus).select(*keep, label_col, "words").persist(StorageLevel.MEMORY_AND_DISK)
    )
    try:
        ranked = feat.fit_vocabulary(tokenized, "words", vocab_size)
        vocabulary = [r.term for r in ranked.orderBy("term_index").collect()]
        labels: list[str] = []
        label_stages = []
        if string_labels:
            label_rows = feat.label_index(tokenized, label_col).orderBy("label_index").collect()
            labels = [r.label for r in label_rows]
            label_stages.append(
                StringIndexerModel.from_labels(labels, inputCol=label_col, outputCol=LABEL_INDEX_COL, handleInvalid="error")
            )
        # Handing over a vocabulary takes longer than many a pass over the rows, so it is done once.
        counting = _count_stages(vocabulary)
        counted = PipelineModel(label_stages + counting).transform(tokenized)
        if not string_labels:
            counted = counted.withColumn(LABEL_INDEX_COL, F.col(label_col).cast("double"))
        # The fit passes over the features once per iteration, and each time every
        # partition adds a gradient as long as the vocabulary to be shipped and merged.
        partitions = training_partitions(corpus.sparkSession, tokenized.count())
        training = (
            counted.select(*keep, label_col, "attributes", LABEL_INDEX_COL)
            .coalesce(partitions)
            .persist(StorageLevel.MEMORY_AND_DISK)
        )
        training.count()
    finally:
        tokenized.unpersist()
    stages = [front[0], *label_stages, *front[1:], *counting]
    return TrainingSet(stages, training, labels)


def model_labels(model: PipelineModel) -> list[str]:
    """The class labels of a fitted string-label classifier, by class index."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("model has no label index")


def scored_columns(scored: DataFrame, *keep: str) -> DataFrame:
    """``*keep, probability, prediction, predicted_label`` with the probability
    vector turned into an array of doubles (one per label, by label index)."""
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        *keep, vector_to_array("probability").alias("probability"), "prediction", PREDICTED_LABEL_COL
    )
