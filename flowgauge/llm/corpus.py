"""Document keys for operators that compare documents within a corpus.

A document is identified by the composite key of ``doc_id`` and ``version``, a hash of its text.
Duplicate rows therefore count as one document, while rows with the same id but different text are
separate documents, ordered by version. Rows with a null id cannot be referenced and are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

DOC_KEY_COLUMNS = ["doc_id", "version"]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def to_versioned_corpus(docs: DataFrame, *derived_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``version``, ``text`` and any ``derived_cols``, dropping null ids.

    The input's non-text columns are packed into the ``attributes`` struct, which Spark prunes
    unless ``restore_columns`` reads it.
    """
    text = col("text").cast("string")
    attribute_cols = [_named(name) for name in docs.columns if name != "text"]
    return docs.where(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text).alias("version"),
        text.alias("text"),
        struct(*attribute_cols).alias("attributes"),
        *derived_cols,
    )


def max_rows_per_id(corpus: DataFrame) -> int:
    """Return the maximum row count per ``doc_id``, or 1 if empty. Reads only the id column."""
    return corpus.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 1


def restore_columns(
    corpus: DataFrame, original_df: DataFrame, edited: Column | None = None
) -> DataFrame:
    """Project a versioned corpus back to the columns of ``original_df``.

    ``n_chars`` is recomputed for rows where ``edited`` is true.
    """

    def restore_column(name: str) -> Column:
        if name == "text":
            return col("text")
        value = col("attributes")[name]
        if name == "n_chars" and edited is not None:
            length = F.length("text").cast(original_df.schema[name].dataType)
            value = when(edited, length).otherwise(value)
        return value.alias(name)

    return corpus.select(*map(restore_column, original_df.columns))


def _named(name: str) -> Column:
    return col("`" + name.replace("`", "``") + "`")
