"""Machine learning jobs that produce suggestions for curator review. They do not modify the registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from curarium.learning import labels, linkage, unusual
from curarium.learning.labels import ROW_ROLE
from curarium.model import ANNOTATION_TYPES, RECORD_ID
from curarium.operators.dictionary import get_field_names
from curarium.operators.objects import get_latest_objects
from curarium.operators.vocabulary import ANNOTATION, VALUE
from curarium.runtime.scratch import materialize
from curarium.runtime.session import create_literal_dataframe
from curarium.scaling.skew import lookup
from curarium.sources.definitions import load_definitions
from curarium.sources.registry import load_dictionary, load_registry
from curarium.sources.tables import DataDir, read_table
from curarium.sources.versions import new_version

STAGES = ("raw", "processed", "analysis", "report")


def _suggest_labels(
    dataset: DataFrame, out_dir: str | None, task: labels.LabelTask
) -> DataFrame:
    """Train a classifier and write the model, all predictions, the test accuracy and a patch for unlabelled rows."""
    model = labels.train_classifier(dataset, task.known, task.features)
    with new_version(dataset.sparkSession, out_dir) as version:
        if model is not None:
            model.save(f"{version.path}/model")
        classified = labels.classify(
            dataset, model, [*task.ids, task.known, ROW_ROLE], task.predicted
        )
        predictions = version.write("predictions", classified)
        version.write(
            "accuracy",
            labels.held_out_accuracy(predictions, task.known, task.predicted),
        )
        unlabelled = predictions.filter(col(task.known).isNull()).withColumnRenamed(
            task.predicted, task.field
        )
        version.write(
            "suggestions",
            unlabelled.select(*task.ids, task.field, "confidence").dropna(),
        )
    return predictions


def impute_assay_type(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict the assay type from a record's other annotations, and suggest it where it is missing or undefined.

    Records whose id ends in 0 or 5 are held out as the test set.
    """
    definitions = load_definitions(spark, data_dir).filter(
        col(ANNOTATION) == "assay_type"
    )
    classes = definitions.select(
        col(VALUE).alias("assay_type"), col(VALUE).alias("known_type")
    ).distinct()
    labelled = lookup(
        load_registry(spark, data_dir),
        classes,
        ["assay_type"],
        "left",
        spread_by=[RECORD_ID],
    )
    dataset = labelled.withColumn(
        ROW_ROLE,
        labels.row_role("known_type", col(RECORD_ID).substr(-1, 1).isin("0", "5")),
    )
    return _suggest_labels(dataset, out_dir, labels.ASSAY_TYPE)


def predict_object_stage(
    spark: SparkSession, data_dir: DataDir, out_dir: str | None = None
) -> DataFrame:
    """Predict the stage tag from an object's name, size and other tags, and suggest it for untagged objects.

    Objects whose latest ``line_id`` is divisible by 5 are held out as the test set.
    """
    listing = read_table(spark, data_dir, "object_listing")
    objects = get_latest_objects(
        listing, ["line_id", "stage", "size_bytes", "workflow_id", "storage_class"]
    )
    labelled = objects.withColumn(
        "known_stage", when(col("stage").isin(*STAGES), col("stage"))
    )
    dataset = materialize(
        labelled.withColumn(
            ROW_ROLE, labels.row_role("known_stage", col("line_id") % 5 == 0)
        )
    )
    return _suggest_labels(dataset, out_dir, labels.STAGE)


def score_unusual_records(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    categorical: Sequence[str] = (),
    ignored: Sequence[str] = (),
) -> DataFrame:
    """Model the co-occurrence of annotation values, and rank all records by how anomalous their combinations are.

    High-cardinality numeric and date fields are binned, and free-text fields are excluded, unless they are
    listed in ``categorical``. The ``field_treatments`` table records how each field was handled.
    """
    records = load_registry(spark, data_dir)
    fields = get_field_names(
        records, load_dictionary(spark, data_dir), annotation_types=ANNOTATION_TYPES
    )
    treatment_overrides = dict.fromkeys(
        categorical, unusual.CATEGORIES
    ) | dict.fromkeys(ignored, unusual.LEFT_OUT)
    model = unusual.train_conflict_model(records, fields, treatment_overrides)
    treatments = create_literal_dataframe(
        spark, list(model.treatments.items()), "field_name string, treatment string"
    )
    with new_version(spark, out_dir) as version:
        version.write("field_treatments", treatments)
        version.write(
            "clashes",
            model.clashes.select(*unusual.CONFLICT_COLUMNS, "records", "bits"),
        )
        return version.write("ranking", unusual.rank_records(records, model))


def link_duplicate_subjects(
    spark: SparkSession,
    data_dir: DataDir,
    out_dir: str | None = None,
    *,
    duplicate_rate: float = linkage.DUPLICATE_RATE,
    min_probability: float = linkage.MIN_PROBABILITY,
) -> DataFrame:
    """Find duplicate subjects by probabilistic record linkage on their patient, outcome and specimen annotations."""
    records = load_registry(spark, data_dir)
    result = linkage.link_subjects(
        records, duplicate_rate=duplicate_rate, min_probability=min_probability
    )
    with new_version(spark, out_dir) as version:
        version.write(
            "field_rates",
            create_literal_dataframe(spark, result.rates, linkage.RATES_SCHEMA),
        )
        version.write("fillers", result.fillers)
        return version.write("links", result.links)
