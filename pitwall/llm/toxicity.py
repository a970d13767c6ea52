"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Toxic vocabulary varies by language and corpus, so the lexicon is learned from the word stems that
occur almost exclusively in toxic training texts. Examples are split into five folds, and each
fold's features use the lexicon learned from the other four. These out-of-fold features reflect how
the lexicon performs on unseen text. The trees are trained on four folds and calibrated on the fifth.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.batches import to_list_array, share, split_batches, make_text_udf
from pitwall.llm.tables import unpack_rows
from pitwall.llm.toxic_features import (
    FEATURES,
    extract_dense_features,
    count_stem_frequencies,
)
from pitwall.runtime.scratch import scratch_scope, stage, stage_with_metrics

_FOLDS = 5
_CALIBRATION_FOLD = 0
_MIN_TOXIC_TEXTS = 3
_MIN_TOXIC_SHARE = 0.7
_SLICE_BYTES = 1 << 23


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights, GBT model and calibrator. If `trees` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Mapping[str, float]
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_trees: int = 20,
) -> ToxicityModel:
    """Fit on up to `max_examples` labelled ids, sampled by hash, keeping every predictive stem.

    `labels` has `doc_id` and `toxic`. Null labels and ids are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. No trees are fitted
    unless the training folds contain both classes.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    is_train = F.col("fold") != _CALIBRATION_FOLD
    with scratch_scope(documents.sparkSession):
        examples, metrics = stage_with_metrics(
            documents.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("text")
            .agg(F.max("toxic").alias("toxic"))
            .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(_FOLDS))),
            (F.count_if("toxic") / (F.count("*") + 1)).alias("base_rate"),
            (
                F.some(is_train & F.col("toxic")) & F.some(is_train & ~F.col("toxic"))
            ).alias("mixed"),
        )
        if not metrics["mixed"]:
            return ToxicityModel(metrics["base_rate"], {})
        lexicons = _learn_lexicons(examples)
        dataset = stage(
            examples.select(
                "fold",
                F.col("toxic").cast("double").alias("label"),
                _build_features(examples, F.col("text"), F.col("fold"), lexicons).alias(
                    "values"
                ),
            )
        )
        # Sort the bounded sample in a single partition so training is reproducible across clusters.
        dataset = dataset.coalesce(1).sortWithinPartitions("values", "label")
        dataset = dataset.withColumn("features", array_to_vector("values"))
        classifier = GBTClassifier(
            maxIter=n_trees, maxDepth=3, stepSize=0.3, maxBins=64, seed=0
        )
        gbt_model = classifier.setMinInstancesPerNode(3).fit(dataset.filter(is_train))
        calibrator = _calibrate(gbt_model, dataset.filter(~is_train))
        return ToxicityModel(
            metrics["base_rate"], lexicons[_FOLDS], gbt_model, calibrator
        )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that the text is toxic, and `predicted` (1 if score >= 0.5).

    Only `text` is read. Null text is scored as an empty string, and long text is not truncated.
    Rows are scored independently without a shuffle, so duplicates get the same score and empty
    input gives empty output. Existing columns with the same names are replaced.
    """
    df = documents.select(F.struct("*").alias("row"), "text")
    if model.trees is None:
        df = df.withColumn("score", F.lit(model.base_rate))
    else:
        features = _build_features(df, F.col("text"), F.lit(0), [model.lexicon])
        df = df.withColumn("features", array_to_vector(features))
        df = model.calibration.transform(_with_tree_score(model.trees, df))
    return unpack_rows(
        df, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def _learn_lexicons(examples: DataFrame) -> list[dict[str, float]]:
    """Weight stems by toxicity log odds: one lexicon per held-out fold, then one from all folds."""

    def compute_weight(holdout_fold: int) -> Column:
        n_toxic, n_clean = (
            F.sum(
                F.when(
                    (F.col("fold") != holdout_fold) & in_class, F.col("texts")
                ).otherwise(0)
            )
            for in_class in (F.col("toxic"), ~F.col("toxic"))
        )
        is_predictive = (n_toxic >= _MIN_TOXIC_TEXTS) & (
            n_toxic >= _MIN_TOXIC_SHARE * (n_toxic + n_clean)
        )
        return F.when(
            is_predictive, F.log((n_toxic + 1) / (n_clean + 1)) + F.log(n_toxic)
        )

    stem_weights = (
        examples.mapInArrow(
            _count_stems, "stem string, texts bigint, fold bigint, toxic boolean"
        )
        .groupBy("stem")
        .agg(F.array(*map(compute_weight, range(_FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights").isNotNull())
        .collect()
    )
    return [
        {
            stem: weights[holdout_fold]
            for stem, weights in stem_weights
            if weights[holdout_fold]
        }
        for holdout_fold in range(_FOLDS + 1)
    ]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group_key in (
            pa.table(batch).group_by(["fold", "toxic"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group_key.items())
            )
            for chunk in split_batches([batch.filter(in_group)], _SLICE_BYTES):
                for stems, doc_freqs in count_stem_frequencies(chunk["text"]):
                    key_columns = {
                        name: pa.repeat(value, len(stems))
                        for name, value in group_key.items()
                    }
                    yield pa.record_batch(
                        {"stem": stems, "texts": doc_freqs, **key_columns}
                    )


def _build_features(
    df: DataFrame,
    text: Column,
    lexicon_index: Column,
    lexicons: Sequence[Mapping[str, float]],
) -> Column:
    """Build the feature array for each text, using the lexicon at `lexicon_index`."""
    get_lexicons = share(df.sparkSession, lexicons)

    def featurize(texts: pa.Array, lexicon_indices: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        lexicon_indices = lexicon_indices.to_numpy()
        for index in np.unique(lexicon_indices):
            mask = lexicon_indices == index
            features[mask] = extract_dense_features(
                texts.filter(mask), get_lexicons()[index]
            )
        return to_list_array(
            np.arange(len(texts) + 1) * len(FEATURES), features.ravel()
        )

    return make_text_udf(featurize, "array<double>", _SLICE_BYTES)(text, lexicon_index)


def _with_tree_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn(
        "tree_score", vector_to_array(F.col("probability"))[1]
    )


def _calibrate(
    gbt_model: GBTClassificationModel, holdout: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic regression of labels on tree scores, adding anchors at (0, 0) and (1, 1)."""
    anchors = holdout.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id)", "double(id)"
    )
    scored = (
        _with_tree_score(gbt_model, holdout)
        .select("tree_score", "label")
        .union(anchors)
    )
    return IsotonicRegression(featuresCol="tree_score", predictionCol="score").fit(
        scored
    )
