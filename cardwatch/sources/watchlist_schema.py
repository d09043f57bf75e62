"""Loading watchlist files with a schema that the first load infers and stores, and that later loads keep.

A later file with a new field, or with a value of another type, changes nothing in the table: what does not fit is
kept in ``_rescued_data``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.json_text import object_fields, one_object
from cardwatch.operators.census import infer_json_schema
from cardwatch.plans.storage import is_stored
from cardwatch.session import pin_utc
from cardwatch.schemas import WATCHLIST_DROP_SCHEMA
from cardwatch.streaming.runner import run_foreach_batch, stream_source

#: Types that a stored schema can name, and the JSON types that fit them.
NUMBERS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"
FITTING = {"string": r"^STRING$|" + NUMBERS, "double": NUMBERS, "bigint": r"^(TINYINT|SMALLINT|INT|BIGINT)$", "boolean": "^BOOLEAN$"}


def stored_schema(spark: SparkSession, path: str, first_files: DataFrame) -> dict[str, str]:
    """Types of the fields by name, as stored at ``path``; inferred from ``first_files`` and stored if there are none yet."""
    if not is_stored(spark, path):
        infer_json_schema(first_files).select("field_name", "inferred_type").coalesce(1).write.json(path)
    rows = spark.read.schema("field_name string, inferred_type string").json(path).orderBy("field_name").collect()
    return {r.field_name: r.inferred_type for r in rows}


def fit_to_schema(content: Column, schema: dict[str, str]) -> tuple[Column, Column]:
    """The record and the rescued fields of one file's text, both as JSON objects.

    The record has every field of the schema: the file's value, or null if it is missing or has another type.
    Text fields take numbers as their decimal text.  Rescued are fields outside the schema and
    values of another type, unchanged; null if there are none.  Text that isn't one JSON object gives null for both.
    """
    fields = object_fields(content)
    text = one_object(content, "struct<" + ", ".join(f"`{name.replace('`', '``')}`: string" for name in schema) + ">")

    def fits(value: Column, kind: str) -> Column:
        return F.schema_of_variant(value).rlike(FITTING[kind])

    values = [F.when(fits(fields[name], kind), text[name].try_cast(kind)).alias(name) for name, kind in schema.items()]

    def outside(name: Column, value: Column) -> Column:
        found = ~name.isin(list(schema))
        for kind in FITTING:
            named = [n for n, k in schema.items() if k == kind]
            if named:
                found = found | (name.isin(named) & ~F.is_variant_null(value) & ~fits(value, kind))
        return found

    rescued = F.map_filter(fields, outside)
    record = F.to_json(F.struct(*values), {"ignoreNullFields": "false"})
    return F.when(fields.isNotNull(), record), F.when(F.size(rescued) > 0, F.to_json(rescued))


def load_watchlist_files(spark: SparkSession, listing: str, table: str, run_number: int) -> DataFrame:
    """Load every file that no earlier run has loaded, and return all loaded files.

    ``listing`` is a table of files (path, time, size and text) that may grow; ``table`` is a folder for
    the schema, the checkpoint and the rows.  Each non-empty file gives one row (run_number, source_file_path,
    record, _rescued_data).  Nothing is trimmed or deduplicated.
    """
    pin_utc(spark)
    source, options = stream_source(spark, listing)
    files = spark.readStream.schema(WATCHLIST_DROP_SCHEMA).options(**options).parquet(source).where(F.length("content") > 0)

    def load(batch: DataFrame, batch_id: int) -> None:
        record, rescued = fit_to_schema(F.col("content"), stored_schema(batch.sparkSession, f"{table}/schema", batch))
        rows = batch.select(F.lit(run_number).alias("run_number"), F.col("file_path").alias("source_file_path"),
                            record.alias("record"), rescued.alias("_rescued_data"))
        rows.write.mode("overwrite").parquet(f"{table}/rows/batch={batch_id}")

    run_foreach_batch(files, load, f"{table}/checkpoint")
    return spark.read.parquet(f"{table}/rows").drop("batch")
