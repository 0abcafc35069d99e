"""Jobs over a folder of stored tables.

Each function takes a session and the folder holding ``<table>.parquet``
files, reads what it needs and returns a DataFrame. Jobs that write files
take their output folders as arguments (see ``exports``); the functions here
that write place their output under the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dermatrix.operators import (
    activity,
    agreement,
    approx,
    attributes,
    bias,
    capture,
    characteristics,
    cleaning,
    file_impact,
    history,
    matrix,
    model,
    quality,
    registry,
    reliability,
    turnaround,
)
from dermatrix.functions.columns import is_diagnosed, is_nep
from dermatrix.operators.attributes import characteristic_rows, unfit_reason_rows
from dermatrix.plans import exports, nightly_load
from dermatrix.schemas import EVALUATION
from dermatrix.session import scratch_path
from dermatrix.sources import uploads
from dermatrix.sources.tables import read_inputs, read_table

# The platform's characteristic and unfit-reason vocabularies, lower-cased:
# the attributes of the fixed matrix layout.
KNOWN_CHARACTERISTICS = (
    "scales", "induration", "erythema", "papules", "pustules", "vesicles", "crusts",
    "lichenification", "excoriation", "atrophy", "ulceration", "telangiectasia", "érosion",
)
KNOWN_UNFIT_REASONS = (
    "bad_light", "bad_framing", "blurry", "too_far", "hair_obstruction", "reflection",
    "wrong_body_site", "low_resolution",
)


def _ev(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "evaluations")


def _derms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "derms")


def _cc(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "clinical_characteristics")


def _ur(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unfit_reasons")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "upload_lines")


# The matrix and its parts.

def image_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per image: ImageId plus ordered (column, value) cells."""
    return matrix.image_matrix(read_inputs(spark, folder))


def image_matrix_long(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix in long form: one row per counted evaluation and attribute."""
    return matrix.matrix_long(read_inputs(spark, folder))


def observed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix layout in use: position, columnName, dermId, kind, attribute."""
    return matrix.observed_columns(read_inputs(spark, folder))


def matrix_fixed_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix over every registered derm and the platform's full attribute vocabulary."""
    inputs = read_inputs(spark, folder)
    derm_rows = inputs.derms.select("id", "name").collect()
    layout = matrix.fixed_layout(
        [(r["id"], r["name"]) for r in derm_rows], KNOWN_CHARACTERISTICS, KNOWN_UNFIT_REASONS
    )
    return matrix.image_matrix(inputs, layout)


def diagnoses_by_derm(spark: SparkSession, folder: str) -> DataFrame:
    """Per image, each derm's counted evaluation id and diagnosis side by side."""
    return matrix.diagnoses_by_derm(_ev(spark, folder), _derms(spark, folder))


def characteristics_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per evaluationId with a boolean cell per characteristic attribute."""
    return matrix.wide_attributes(characteristic_rows(_cc(spark, folder)), T.BooleanType())


def unfit_reasons_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One row per evaluationId with a true-or-null cell per unfit reason."""
    return matrix.wide_attributes(unfit_reason_rows(_ur(spark, folder)), T.BooleanType())


def image_matrix_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which evaluation filled each image and derm's cells, from when until when."""
    return history.image_matrix_history(_ev(spark, folder), _derms(spark, folder))


def matrix_column_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The matrix columns that appeared or disappeared with each day's loads."""
    return history.matrix_column_drift(read_inputs(spark, folder))


# Registered images.

def reading_backlog(spark: SparkSession, folder: str, day: dt.date = dt.date(2026, 6, 15)) -> DataFrame:
    """Registered images still without a diagnosis at the end of a day."""
    return capture.reading_backlog(read_table(spark, folder, "images"), _ev(spark, folder), _derms(spark, folder), day)


def capture_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per capture device and body site, how many evaluations found the image unfit, and why."""
    images = read_table(spark, folder, "images")
    return capture.capture_quality_report(images, _ev(spark, folder), _derms(spark, folder), _ur(spark, folder))


def diagnosis_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Per upload month, how long images wait for their first diagnosis."""
    images = read_table(spark, folder, "images")
    return turnaround.diagnosis_turnaround(images, _ev(spark, folder), _derms(spark, folder))


# Cleaning, filters and joins.

def evaluations_distinct(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.distinct_evaluations(_ev(spark, folder))


def latest_evaluation_per_image_derm(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.latest_per_image_derm(_ev(spark, folder))


def evaluations_with_derm(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.evaluations_with_derm(_ev(spark, folder), _derms(spark, folder))


def evaluations_conformed(spark: SparkSession, folder: str) -> DataFrame:
    return exports.conform(_ev(spark, folder), EVALUATION)


def unfit_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return _ev(spark, folder).where(is_nep("diagnosis"))


def diagnosed_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return _ev(spark, folder).where(is_diagnosed("diagnosis"))


def evaluation_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    return attributes.evaluation_characteristics(_ev(spark, folder), _cc(spark, folder))


def evaluation_unfit_reasons(spark: SparkSession, folder: str) -> DataFrame:
    return attributes.evaluation_unfit_reasons(_ev(spark, folder), _ur(spark, folder))


# Registry and quality reports.

def derm_registry_check(spark: SparkSession, folder: str) -> DataFrame:
    return registry.derm_registry_check(_derms(spark, folder))


def derm_name_columns(spark: SparkSession, folder: str) -> DataFrame:
    return registry.derm_name_columns(_derms(spark, folder))


def not_null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of the declared non-null columns; fails the run if any holds a null."""
    inputs = read_inputs(spark, folder)
    quality.assert_not_null(inputs)
    return quality.not_null_check(inputs)


def orphan_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_child_rows(read_inputs(spark, folder))


def misplaced_child_rows(spark: SparkSession, folder: str) -> DataFrame:
    return quality.misplaced_child_rows(read_inputs(spark, folder))


def unknown_derm_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unknown_derm_evaluations(_ev(spark, folder), _derms(spark, folder))


def repeated_image_derm_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_image_derm_pairs(_ev(spark, folder))


def conflicting_characteristic_marks(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_characteristic_marks(_cc(spark, folder))


def repeated_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.repeated_rows_report(read_inputs(spark, folder))


def late_evaluations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_evaluations(_ev(spark, folder))


def diagnosis_value_issues(spark: SparkSession, folder: str) -> DataFrame:
    return quality.diagnosis_value_issues(_ev(spark, folder))


def attribute_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return quality.attribute_spellings(_cc(spark, folder), _ur(spark, folder))


# Activity and agreement.

def derm_daily_workload(spark: SparkSession, folder: str) -> DataFrame:
    return activity.derm_daily_workload(_ev(spark, folder), _derms(spark, folder))


def derm_evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.derm_evaluation_summary(_ev(spark, folder), _derms(spark, folder))


def image_evaluation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return activity.image_evaluation_summary(_ev(spark, folder))


def image_first_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    return activity.image_first_evaluation(_ev(spark, folder))


def diagnosis_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return activity.diagnosis_distribution(_ev(spark, folder), _derms(spark, folder))


def evaluator_count_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return activity.evaluator_count_histogram(_ev(spark, folder), _derms(spark, folder))


def images_missing_derms(spark: SparkSession, folder: str) -> DataFrame:
    return activity.images_missing_derms(_ev(spark, folder), _derms(spark, folder))


def image_consensus_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return activity.image_consensus_diagnosis(_ev(spark, folder), _derms(spark, folder))


def conflicting_diagnosis_images(spark: SparkSession, folder: str) -> DataFrame:
    return activity.conflicting_diagnosis_images(_ev(spark, folder), _derms(spark, folder))


def characteristic_prevalence_by_diagnosis(spark: SparkSession, folder: str) -> DataFrame:
    return characteristics.characteristic_prevalence_by_diagnosis(
        _ev(spark, folder), _derms(spark, folder), _cc(spark, folder)
    )


def characteristic_selection_rate_by_derm(spark: SparkSession, folder: str) -> DataFrame:
    return characteristics.characteristic_selection_rate_by_derm(
        _ev(spark, folder), _derms(spark, folder), _cc(spark, folder)
    )


def unfit_reason_counts_by_derm(spark: SparkSession, folder: str) -> DataFrame:
    return characteristics.unfit_reason_counts_by_derm(_ev(spark, folder), _derms(spark, folder), _ur(spark, folder))


def diagnosis_agreement_by_derm_pair(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.diagnosis_agreement_by_derm_pair(_ev(spark, folder), _derms(spark, folder))


def derm_agreement_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly diagnosis agreement and kappa per derm pair."""
    return agreement.derm_agreement_trend(_ev(spark, folder), _derms(spark, folder))


def panel_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """How far the whole panel of derms agrees on each thing it judges."""
    return agreement.panel_reliability(_ev(spark, folder), _derms(spark, folder), _cc(spark, folder))


def diagnosis_bias_by_derm(spark: SparkSession, folder: str) -> DataFrame:
    """Diagnoses that a derm gives more or less often than colleagues do on the same images."""
    return bias.diagnosis_bias_by_derm(_ev(spark, folder), _derms(spark, folder))


def diagnosis_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of different diagnoses given to the same image, and how often."""
    return agreement.diagnosis_confusion(_ev(spark, folder), _derms(spark, folder))


def diagnosis_kappa_by_derm_pair(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.diagnosis_kappa_by_derm_pair(_ev(spark, folder), _derms(spark, folder))


def characteristic_agreement_by_derm_pair(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.characteristic_agreement_by_derm_pair(_ev(spark, folder), _derms(spark, folder), _cc(spark, folder))


def characteristic_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.characteristic_cooccurrence(_ev(spark, folder), _derms(spark, folder), _cc(spark, folder))


def unfit_reason_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return agreement.unfit_reason_cooccurrence(_ev(spark, folder), _derms(spark, folder), _ur(spark, folder))


# Estimates.

def approx_distinct_images_by_derm(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_images_by_derm(_ev(spark, folder), _derms(spark, folder))


def approx_load_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_load_delay_quantiles(_ev(spark, folder), _derms(spark, folder))


def approx_top_diagnoses(spark: SparkSession, folder: str) -> DataFrame:
    return approx.top_diagnoses(_ev(spark, folder))


def rater_reliability_em(spark: SparkSession, folder: str) -> DataFrame:
    """Each derm's reliability (kind derm) and each image's latent diagnosis (kind image)."""
    found = reliability.rater_reliability(_ev(spark, folder), _derms(spark, folder))
    derms = found.derms.withColumn("kind", F.lit("derm"))
    return derms.unionByName(found.images.withColumn("kind", F.lit("image")), allowMissingColumns=True)


def diagnosis_from_characteristics_model(spark: SparkSession, folder: str) -> DataFrame:
    return model.diagnosis_predictions(_ev(spark, folder), _derms(spark, folder), _cc(spark, folder))


# Uploaded CSV files.

def upload_file_validation(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.upload_file_validation(_lines(spark, folder))


def rejected_upload_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the malformed lines to a quarantine table of their own and return what was written."""
    path = scratch_path(spark, "rejected-upload-lines")
    uploads.rejected_upload_lines(_lines(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def rejected_file_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Images left incomplete or missing by each rejected file. Lines are parsed once, into a table of their own."""
    lines, path = _lines(spark, folder), scratch_path(spark, "parsed-upload-lines")
    uploads.parsed_lines(lines).drop("line").write.parquet(path)
    return file_impact.rejected_file_impact(lines, spark.read.parquet(path))


def ingest_evaluations_csv(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.typed_rows(_lines(spark, folder), "evaluations")


def ingest_characteristics_csv(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.typed_rows(_lines(spark, folder), "clinicalCharacteristics")


def ingest_unfit_reasons_csv(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.typed_rows(_lines(spark, folder), "unfitReasons")


def ingest_derms_csv(spark: SparkSession, folder: str) -> DataFrame:
    return uploads.typed_rows(_lines(spark, folder), "derms")


# Jobs that write, into fresh folders under the checkpoint folder.

def strict_nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's export files as one batch: published whole, or refused for a single malformed line."""
    return nightly_load.strict_nightly_load(_lines(spark, folder), scratch_path(spark, "nightly-load"))


def derms_export_job(spark: SparkSession, folder: str) -> DataFrame:
    return exports.derms_export_job(_derms(spark, folder), scratch_path(spark, "derms-export"))


def csv_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    return exports.csv_sink_roundtrip(_ev(spark, folder), scratch_path(spark, "evaluations-csv"))


def image_matrix_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    return exports.image_matrix_csv_job(
        _lines(spark, folder), scratch_path(spark, "matrix-csv"), scratch_path(spark, "rejected-files")
    )


def image_matrix_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.image_matrix_sorted_export(read_inputs(spark, folder), scratch_path(spark, "matrix-sorted-csv"))
