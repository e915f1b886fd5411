"""Predefined queries that apply each operator to a full table. Each query takes ``(spark, data_dir)``.

The data directory contains ``documents``, their ``labels``, the ``benchmark`` items, web ``pages`` and
``embeddings``, each stored as ``<name>.parquet``. SQL statements use the DuckDB dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import near_duplicates, neighbours
from tillwise.llm.contamination import find_leaks
from tillwise.llm.language_model import score_texts, train_language_model
from tillwise.llm.packing import SEQUENCE_CAPACITY, pack_pieces
from tillwise.llm.personal_data import find_personal_data
from tillwise.llm.quality import score_quality, train_quality_model
from tillwise.llm.repeated_lines import remove_repeated_lines
from tillwise.llm.repeated_substrings import remove_repeated_substrings
from tillwise.llm.tokens import tokenize_into_pieces
from tillwise.llm.urls import BLOCKLIST_RULES, classify_urls, make_site_rule

SITE_RULES = (
    make_site_rule("org/", "allow"),
    make_site_rule("example.org/es/", "block"),
    make_site_rule("example.org/en/1", "block"),
    make_site_rule("com/fr/", "allow"),
    make_site_rule("com/de/", "block"),
)
COUNTED_KINDS = ("email", "ip", "card", "phone")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~in_fold(5, 0)).select(
        "doc_id", F.col("quality").alias("label")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(docs, read_training_labels(spark, data_dir))
    )
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", "predicted"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"), SEQUENCE_CAPACITY
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_CAPACITY
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    return near_duplicates.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )


NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS word_no FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM numbered QUALIFY word_no <= greatest(n_words - 5, 0)
), sizes AS (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
), links AS (
    SELECT one, other FROM common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common.n >= 75 * (a.n + b.n - common.n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that already occur earlier in the corpus."""
    deduplicated = remove_repeated_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    n_runs = F.size("removed").cast("bigint")
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed_lines", n_runs.alias("n_removed_runs"), "text"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the blocklist patterns."""
    classified = classify_urls(
        read_corpus_table(spark, data_dir, "pages"), SITE_RULES + BLOCKLIST_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the pattern-based kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def deduplicated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicate 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity with a model trained on 6/7 of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = in_fold(7, 2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_texts(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.totals.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and minimum word-level edit distance."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 10 nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    matches = neighbours.find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % 100 == 0)
    )
    return matches.withColumnRenamed("distance", "score")
