"""Intermediate tables in the shared checkpoint folder.

Writing a result that several later steps read cuts its lineage: a lost executor
then costs a re-read of stored files, not a new computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobasket.sources import fs


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new folder under ``spark.checkpoint.dir`` and read back."""
    spark = df.sparkSession
    folder = fs.scratch_folder(spark, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


#: Sides of a join up to this many rows of a few numbers are sent to all tasks.
SMALL_ROWS = 2_000_000


def small(df: DataFrame) -> DataFrame:
    """``df``, a stored table of a few numbers a row, marked for broadcast if it is small."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
