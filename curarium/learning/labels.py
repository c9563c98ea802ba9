"""Predict a missing categorical annotation from a row's other attributes.

The model is a multinomial logistic regression over hashed categorical features, so missing and
unseen values need no special handling. Identical training rows are aggregated into one weighted
example, so the optimizer iterates over a table far smaller than the input.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, IndexToString, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_max,
    array_position,
    avg,
    col,
    count,
    lit,
    when,
)

from curarium.model import OBJECT_KEY_COLUMNS, RECORD_ID
from curarium.runtime.scratch import materialize

ROW_ROLE = "row_role"
# Scale the hash space with feature cardinality to keep collisions rare.
HASH_BUCKETS_PER_VALUE = 16
MAX_ITERATIONS = 30
# L2 regularization strength, in units of one training row.
PRIOR_STRENGTH = 2.0


class LabelTask(NamedTuple):
    """Configuration for predicting one annotation.

    Attributes:
        field: The annotation column.
        ids: The key columns that identify a row.
        known: The label column, which holds the annotation where it is valid and null elsewhere.
        predicted: The name of the prediction column.
        features: SQL expressions keyed by feature name. They are saved with the model so it can score raw rows.
    """

    field: str
    ids: Sequence[str]
    known: str
    predicted: str
    features: Mapping[str, str]


ASSAY_TYPE = LabelTask(
    field="assay_type",
    ids=(RECORD_ID,),
    known="known_type",
    predicted="predicted_type",
    features={
        "material": "material",
        "platform": "platform",
        "material_on_platform": "array(material, platform)",
        "extraction_kit": "extraction_kit",
        "reads": "array(read_layout, read_length)",
    },
)
STAGE = LabelTask(
    field="stage",
    ids=OBJECT_KEY_COLUMNS,
    known="known_stage",
    predicted="predicted_stage",
    features={
        "extension": "substring_index(object_key, '.', -1)",
        "double_extension": r"regexp_extract(substring_index(object_key, '/', -1), r'\.([^.]+\.[^.]+)\z', 1)",
        "size_magnitude": "floor(log(4, size_bytes))",
        "has_workflow": "nullif(workflow_id, '') IS NOT NULL",
        "bucket": "bucket_name",
        "storage_class": "storage_class",
    },
)


def row_role(label_col: str, is_held_out: Column) -> Column:
    """Assign each row to a split: ``unlabelled`` if its label is null, ``test`` if held out, otherwise ``train``."""
    return (
        when(col(label_col).isNull(), "unlabelled")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def train_classifier(
    df: DataFrame, label_col: str, features: Mapping[str, str]
) -> PipelineModel | None:
    """Fit a classifier for ``label_col`` on the training rows. Return ``None`` if there are none."""
    feature_cols = [f"_feature_{name}" for name in features]
    feature_exprs = [
        f"CAST({sql} AS STRING) AS {name}"
        for name, sql in zip(feature_cols, features.values(), strict=True)
    ]
    featurizer = SQLTransformer(
        statement=f"SELECT *, {', '.join(feature_exprs)} FROM __THIS__"
    )
    train_df = materialize(
        featurizer.transform(df.filter(col(ROW_ROLE) == "train"))
        .groupBy(label_col, *feature_cols)
        .count()
    )
    classes = sorted(
        row[label_col] for row in train_df.select(label_col).distinct().collect()
    )
    if not classes:
        return None

    row_count, cardinality = train_df.agg(
        F.sum("count"), sum(map(approx_count_distinct, feature_cols))
    ).first()
    hasher = FeatureHasher(
        inputCols=feature_cols,
        outputCol="_features",
        numFeatures=HASH_BUCKETS_PER_VALUE * (cardinality + 1),
    )
    regression = LogisticRegression(
        featuresCol="_features",
        labelCol="_class",
        weightCol="count",
        family="multinomial",
        standardization=False,
        regParam=PRIOR_STRENGTH / row_count,
        maxIter=MAX_ITERATIONS,
    )
    indexed_df = train_df.withColumn(
        "_class", array_position(lit(classes), col(label_col)) - 1
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="_predicted", labels=classes
    )
    return PipelineModel(
        [
            featurizer,
            hasher,
            regression.fit(hasher.transform(indexed_df)),
            label_decoder,
        ]
    )


def classify(
    df: DataFrame,
    model: PipelineModel | None,
    keep_cols: Sequence[str],
    prediction_col: str,
) -> DataFrame:
    """Return ``keep_cols``, the predicted class as ``prediction_col``, and its probability as ``confidence``."""
    if model is None:
        return df.selectExpr(
            *keep_cols,
            f"CAST(NULL AS STRING) AS {prediction_col}",
            "CAST(NULL AS DOUBLE) AS confidence",
        )
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    return model.transform(df).select(
        *keep_cols, col("_predicted").alias(prediction_col), confidence
    )


def held_out_accuracy(
    predictions_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return a single row with the test set's row count and accuracy."""
    is_correct = (col(label_col) == col(prediction_col)).cast("double")
    test_df = predictions_df.filter(col(ROW_ROLE) == "test")
    return test_df.agg(count("*").alias("test_rows"), avg(is_correct).alias("accuracy"))
