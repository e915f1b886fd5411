"""Word counts over free text, either exact or approximated with a fixed-size sketch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vertical tabs and Unicode spaces do not separate words.
_WORD_PATTERN = r"[^ \t\n\r\f]+"

# Per-task sketches are first merged into this many groups, so no single task has to read them all.
_MERGE_GROUPS = 128

# A frequent-items sketch with m counters has an error of at most 3.5 / m of the total count.
_ERROR_PER_COUNTER = 3.5


def tokenize(df: DataFrame, column: str) -> DataFrame:
    """Explode ``column`` into one row per ``word``, preserving case, punctuation and accents."""
    words = F.explode(F.regexp_extract_all(column, F.lit(_WORD_PATTERN), 0))
    return df.select(
        *(name for name in df.columns if name != column), words.alias("word")
    )


def word_count(df: DataFrame, column: str) -> DataFrame:
    return (
        tokenize(df.select(column), column)
        .groupBy("word")
        .agg(F.count("*").alias("occurrences"))
    )


def frequent_words(df: DataFrame, column: str, min_support: float = 0.001) -> DataFrame:
    """Estimate the most frequent words in a single pass, with memory use independent of vocabulary size.

    Every word with a relative frequency of at least ``min_support`` is returned, and none below
    half of that. The count error is at most ``min_support / 4`` of the total word count.
    """
    max_error = min_support / 4
    num_counters = math.ceil(_ERROR_PER_COUNTER / max_error)
    partial_sketches = (
        tokenize(
            df.select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("group")),
            column,
        )
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("word"), F.lit(num_counters)
            ).alias("summary"),
            F.count("*").alias("words"),
        )
    )
    # Grouping by a constant keeps empty partitions out of the merge, which cannot handle them.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), F.lit(num_counters)
        ).alias("summary"),
        F.sum("words").alias("words"),
    )
    top_k = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(math.ceil(2 / min_support))
    )
    return (
        merged_sketch.select("words", F.inline(top_k))
        .filter(F.col("count") >= (min_support - max_error) * F.col("words"))
        .select(F.col("item").alias("word"), F.col("count").alias("occurrences"))
    )
