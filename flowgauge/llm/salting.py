"""Salting for joining an aggregate back to skewed input, where one key may have a third of the rows.

Salt the input with ``add_salt``, record each key's salts with ``collect_salt_bitmask``, and
replicate the aggregate with ``explode_salts``. A rare key costs one row, while a hot key is spread
over many tasks. Both sides of the join then come directly from a shuffle, which also lets Spark
split any partitions that are still skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    explode,
    expr,
    getbit,
    lit,
    pmod,
    sequence,
    xxhash64,
)

# One salt per bit of the 64-bit mask.
NUM_SALTS = 64


def add_salt(df: DataFrame, *columns: str) -> DataFrame:
    """Add a ``salt`` column hashed from the given columns, so it is deterministic across retries."""
    return df.withColumn("salt", pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int"))


def collect_salt_bitmask() -> Column:
    """Aggregate a group's salt values into a ``salts`` bitmask."""
    return bit_or(expr("shiftleft(1L, salt)")).alias("salts")


def explode_salts(df: DataFrame) -> DataFrame:
    """Replicate each row once per ``salt`` set in its ``salts`` bitmask."""
    all_salts = sequence(lit(0), lit(NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: getbit("salts", salt) == 1)
    return df.withColumn("salt", explode(used_salts)).drop("salts")
