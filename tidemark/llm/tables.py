"""Readers and column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Words are separated by ASCII white space only: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def utf8(text: str | Column) -> Column:
    """The text's UTF-8 bytes; a null text counts as empty."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column, F.lit("")).cast("binary")


def new_name(frame: DataFrame, wanted: str) -> str:
    """``wanted``, lengthened until no column of ``frame`` has that name."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
