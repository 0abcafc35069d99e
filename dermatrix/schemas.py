"""Declared record schemas of the four export tables.

Each record binds its fields by position when read from CSV and by name when
conformed from any DataFrame. The non-null flags are declarations, checked by
the validation pass rather than by the readers.
"""

from __future__ import annotations

from pyspark.sql import types as T

CLINICAL_CHARACTERISTIC = T.StructType(
    [
        T.StructField("evaluationId", T.LongType(), False),
        T.StructField("name", T.StringType(), False),
        T.StructField("selected", T.BooleanType(), True),
    ]
)

UNFIT_REASON = T.StructType(
    [
        T.StructField("evaluationId", T.LongType(), False),
        T.StructField("unfitReason", T.StringType(), False),
    ]
)

EVALUATION = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("imageId", T.LongType(), False),
        T.StructField("diagnosis", T.StringType(), True),
        T.StructField("dermId", T.StringType(), False),
    ]
)

DERM = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("name", T.StringType(), False),
    ]
)

# Stored table name -> declared record.
TABLE_RECORDS = {
    "derms": DERM,
    "evaluations": EVALUATION,
    "clinical_characteristics": CLINICAL_CHARACTERISTIC,
    "unfit_reasons": UNFIT_REASON,
}

# Export folder kind (the folder after 'uploads/') -> declared record.
UPLOAD_KIND_RECORDS = {
    "derms": DERM,
    "evaluations": EVALUATION,
    "clinicalCharacteristics": CLINICAL_CHARACTERISTIC,
    "unfitReasons": UNFIT_REASON,
}

# Export folder kind -> stored table name.
UPLOAD_KIND_TABLES = {
    "derms": "derms",
    "evaluations": "evaluations",
    "clinicalCharacteristics": "clinical_characteristics",
    "unfitReasons": "unfit_reasons",
}

# The sentinel diagnosis "no evaluation possible". It matches exactly: case and
# surrounding spaces count.
NEP = "NEP"

CHARACTERISTIC_KIND = "characteristic"
UNFIT_REASON_KIND = "unfit_reason"


def non_null_columns(record: T.StructType) -> list[str]:
    return [f.name for f in record.fields if not f.nullable]
