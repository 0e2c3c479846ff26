"""Small dimension tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Payment codes and their labels, as published with the trip feed's data dictionary.
PAYMENT_LABELS = [
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
]


def payment_labels(spark: SparkSession) -> DataFrame:
    """The payment labels as an inline relation (a local table scan, no file)."""
    values = ", ".join(f"({code}, '{label}')" for code, label in PAYMENT_LABELS)
    return spark.sql(
        f"SELECT CAST(payment_type_id AS BIGINT) AS payment_type_id, payment_label "
        f"FROM VALUES {values} AS t(payment_type_id, payment_label)"
    )


def read_payment_codes(spark: SparkSession, path: str) -> DataFrame:
    """Payment code labels: ``payment_type_id bigint, payment_label string``."""
    return spark.read.parquet(path).select(
        F.col("payment_type_id").cast("long"), F.col("payment_label").cast("string")
    )


def read_quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """The configured cleaning rules: ``step_order, step_name, reason, threshold``."""
    return spark.read.parquet(path).select(
        F.col("step_order").cast("int"),
        F.col("step_name").cast("string"),
        F.col("reason").cast("string"),
        F.col("threshold").cast("double"),
    )
