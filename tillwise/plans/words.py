"""Query plans for tokenization and word counts over shopper notes and the document corpus."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.jobs.reports import run_word_count
from tillwise.operators import words
from tillwise.plans.inputs import stage_text_files, round_trip_named_files
from tillwise.sources.results import read_result_verbatim
from tillwise.sources.scratch import new_scratch_path
from tillwise.sources.tables import read_table


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the notes to text files and read them back with line numbers."""
    return round_trip_named_files(read_table(spark, data_dir, "text_lines"))


READ_LINES_SQL = "SELECT * FROM text_lines"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the notes into one row per word, keeping the file name and line number."""
    return words.tokenize(read_table(spark, data_dir, "text_lines"), "line")


TOKENIZE_SQL = r"SELECT file_name, line_no, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines"


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in the notes, staged as text files, and write the counts."""
    output_path = new_scratch_path(spark, "word-counts")
    run_word_count(
        spark, stage_text_files(read_table(spark, data_dir, "text_lines")), output_path
    )
    return read_result_verbatim(spark, output_path, "bigint").toDF(
        "word", "occurrences"
    )


WORD_COUNT_JOB_SQL = (
    f"SELECT word, count(*) AS occurrences FROM ({TOKENIZE_SQL}) GROUP BY word"
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact word counts across all documents."""
    return words.word_count(read_table(spark, data_dir, "documents"), "text")


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents) GROUP BY word"""


def find_approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that make up at least 0.1% of the tokens in the documents, without a full word count."""
    return words.frequent_words(read_table(spark, data_dir, "documents"), "text")
