"""Token frequencies over a text column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.sources.tables import read_table

def word_count(df: DataFrame, col: str = "text") -> DataFrame:
    """One row per distinct token with its number of occurrences; counts combine map-side.

    Tokens are separated by line breaks and single spaces; nothing else is
    normalised (case, punctuation, tabs and Unicode are kept as stored).
    """
    # Line breaks become spaces, so one single-character split does the work.
    spaced = F.translate(F.col(col), "\r\n", "  ")
    tokens = df.select(F.explode(F.split(spaced, " ")).alias("word")).where(F.col("word") != "")
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n FROM (SELECT unnest(regexp_split_to_array(text, '[\n\r ]')) AS word FROM documents) WHERE word <> '' GROUP BY word
"""


def word_count_report(spark: SparkSession, base: str) -> DataFrame:
    return word_count(read_table(spark, base, "documents"))
