"""Runs that must fail, or keep what they found, before anything else is written."""

import os

import pytest

from dermatrix.operators import quality
from dermatrix.sources.tables import Inputs


def test_null_in_a_declared_column_fails_the_run(spark):
    inputs = Inputs(
        derms=spark.createDataFrame([("derm-1", None)], "id string, name string"),
        evaluations=spark.createDataFrame([(1, 1, "A10.0", "derm-1")], "id long, imageId long, diagnosis string, dermId string"),
        clinical_characteristics=spark.createDataFrame([(1, "Scales", True)], "evaluationId long, name string, selected boolean"),
        unfit_reasons=spark.createDataFrame([(1, "blurry")], "evaluationId long, unfitReason string"),
    )
    with pytest.raises(quality.NullCheckError, match="derms.name"):
        quality.assert_not_null(inputs)
