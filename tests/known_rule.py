"""Synthetic feature table whose label is a known function of the features."""

from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, when

from termwise.columns import LABEL, TRAIN, VALID
from termwise.functions.draws import normal, uniform
from termwise.models.inputs import NUMERIC_INPUTS, build_matrix
from termwise.workspace import materialize


def make_feature_df(spark, label):
    """Generate 1,600 training and 400 validation rows with uniformly distributed features.

    About 10% of the rows have a null ``entry_score``.
    """
    columns = {
        name: uniform(seed, "row_id") for seed, name in enumerate(NUMERIC_INPUTS)
    }
    columns |= {
        "set_type": when(col("row_id") < 1_600, TRAIN).otherwise(VALID),
        "admission_id": lit(None).cast("long"),
        "student_id": col("row_id").cast("string"),
        "term_order": lit(20231),
        "registered": lit(20).cast("long"),
        "entry_score": when(uniform(-1, "row_id") > 0.1, columns["entry_score"]),
        "admit_method": floor(uniform(-2, "row_id") * 6).cast("string"),
        "subject_group": lit("A00"),
    }
    df = spark.range(2_000).toDF("row_id").withColumns(columns).withColumn(LABEL, label)
    return materialize(
        df.withColumn("completed", F.round(col(LABEL) * 20).cast("long"))
    )


def make_synthetic_matrix(spark):
    """Build a feature matrix whose label rises with ``prev_gpa`` and falls with ``load_factor``.

    The label also includes noise and small effects for admission method and a null entry score.
    """
    label = (
        0.4
        + 0.5 * col("prev_gpa")
        - 0.3 * col("load_factor")
        + 0.08 * col("admit_method").isin("1", "4").cast("int")
        - 0.1 * col("entry_score").isNull().cast("int")
        + 0.05 * normal(-3, "row_id")
    )
    return build_matrix(make_feature_df(spark, label))
