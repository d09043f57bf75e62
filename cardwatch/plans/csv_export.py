"""Customers and merchants as CSV files with a header, for tools outside the platform."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cardwatch.operators import versions
from cardwatch.plans.inputs import Layers
from cardwatch.session import new_run_dir

#: Quotes within a value are doubled.  NULL is an empty field, an empty text is a quoted one, and spaces and line breaks stay.
CSV_FORM = {
    "header": "true", "quote": '"', "escape": '"', "charToEscapeQuoteEscaping": '"', "nullValue": "", "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header; a new export replaces the previous one."""
    df.write.mode("overwrite").options(**CSV_FORM, emptyValue='""').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back what ``write_csv`` wrote; every value equals the one written.

    Spark would take a quoted empty field for NULL as well, so it reads as a random word first.  Rows with a
    single column that is NULL are empty lines, which CSV readers skip.
    """
    empty = uuid.uuid4().hex
    found = spark.read.schema(schema).options(**CSV_FORM, emptyValue=empty, multiLine="true", mode="FAILFAST").csv(path)
    return found.select(*[F.when(F.col(f.name) == empty, "").otherwise(F.col(f.name)).alias(f.name)
                          if isinstance(f.dataType, StringType) else F.col(f.name) for f in schema])


def as_records(df: DataFrame, dataset: str, key: str) -> DataFrame:
    """(dataset, record_id, record): each row as one JSON object, NULL fields included."""
    return df.select(F.lit(dataset).alias("dataset"), F.col(key).alias("record_id"),
                     F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}).alias("record"))


def dimension_csv_export(spark: SparkSession, root: str, export_dir: str | None = None) -> DataFrame:
    """Export current customers and all merchants as CSV, and return every record as read back from the files.

    The data sets ``customers`` and ``merchants`` lie in ``export_dir``, by default a fresh folder under
    ``spark.checkpoint.dir``.
    """
    layers = Layers(spark, root)
    folder = export_dir or new_run_dir(spark, "dimension_csv")
    customers = versions.customers_current(layers.customers).drop("bronze_update_timestamp")
    records = []
    for name, df, key in (("customers", customers, "customer_id"), ("merchants", layers.merchants, "merchant_id")):
        write_csv(df, f"{folder}/{name}")
        records.append(as_records(read_csv(spark, f"{folder}/{name}", df.schema), name, key))
    return records[0].unionByName(records[1])
