"""Tests that feature vector assembly returns dense vectors, fills nulls and rejects NaN."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml.linalg import DenseVector
from pyspark.sql.functions import col, lit

from termwise.models.inputs import MISSING_INPUT, VECTOR, ModelInputs


def assemble_vector(spark, values):
    columns = {f"input_{i}": value for i, value in enumerate(values)}
    inputs = ModelInputs(list(columns), categories=[], codes=None)
    return inputs.assemble(spark.range(1).withColumns(columns)).first()[VECTOR]


def test_mostly_zero_inputs_produce_dense_vector(spark):
    vector = assemble_vector(
        spark, [lit(2.5), lit(None).cast("int"), *[col("id")] * 20]
    )
    assert isinstance(vector, DenseVector)
    assert list(vector) == [2.5, MISSING_INPUT, *[0.0] * 20]


def test_nan_input_raises(spark):
    with pytest.raises(SparkRuntimeException, match="is NaN"):
        assemble_vector(spark, [col("id"), col("id") + float("nan")])
