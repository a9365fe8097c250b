"""Tables that the corpus operators read and store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tourneycast.session import stored as stored


def documents(spark, folder: str) -> DataFrame:
    """The `documents` table of a data folder."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, lengthened until `df` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
