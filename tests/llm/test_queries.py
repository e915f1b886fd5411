"""Test the predefined queries on the sample tables against reference implementations."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.llm.test_language_model import reference_scores
from tests.llm.test_neighbours import reference_nearest_neighbours
from tests.llm.test_packing import assert_contiguous_packing
from tests.llm.test_personal_data import reference_pii_spans
from tests.llm.test_repeated_lines import reference_line_dedup
from tests.llm.test_repeated_substrings import reference_substring_dedup
from tests.support import assert_matches_sql, assert_rows, collect_rows
from tillwise.llm import queries
from tillwise.llm.repeated_lines import MIN_CHARS
from tillwise.llm.tokens import default_tokenizer_path


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def documents(data_dir) -> list[tuple]:
    return read_sorted_rows(data_dir, "documents", "doc_id", "text")


def read_sorted_rows(data_dir, table_name: str, *columns: str) -> list[tuple]:
    return sorted(
        collect_rows(
            pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
        )
    )


def compute_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_quality_scores_predict_held_out_labels(spark, data_root):
    labels = dict(read_sorted_rows(data_root / "sf0.01", "labels", "doc_id", "quality"))
    scores = collect_rows(queries.quality_scores(spark, str(data_root / "sf0.01")))
    assert all(
        held_out == (compute_fold(doc_id, 5) == 0) and predicted == (score >= 0.3)
        for doc_id, held_out, score, predicted in scores
    )
    assert (
        np.mean(
            [
                predicted == labels[doc_id]
                for doc_id, held_out, _, predicted in scores
                if held_out and doc_id in labels
            ]
        )
        >= 0.97
    )
    train_ids = {
        doc_id
        for doc_id, _ in collect_rows(
            queries.read_training_labels(spark, str(data_root / "sf0.01"))
        )
    }
    assert train_ids == {doc_id for doc_id in labels if compute_fold(doc_id, 5)}


def test_packed_pieces(spark, data_dir, documents):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    token_ids = {
        doc_id: np.array(
            tokenizer.encode(text, add_special_tokens=False).ids + [0], "<u4"
        )
        for doc_id, text in documents
    }
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(row.length for row in pieces) == total_tokens
    assert (
        assert_contiguous_packing(
            [(row.sequence_id, row.offset, row.length) for row in pieces], 2048
        )
        <= total_tokens / 2048 + 2
    )


def test_near_duplicate_groups(spark, data_root):
    groups = queries.near_duplicate_groups(spark, str(data_root / "sf0.01")).toArrow()
    assert not all(groups["kept"].to_pylist())
    assert_matches_sql(groups, data_root / "sf0.01", queries.NEAR_DUPLICATE_GROUPS_SQL)


def test_deduplicated_lines(spark, data_dir, documents):
    deduplicated_df = queries.deduplicated_lines(spark, data_dir).select(
        "doc_id", "text", "n_removed_lines"
    )
    assert_rows(deduplicated_df, reference_line_dedup(documents, MIN_CHARS, 1))


def test_url_verdicts(spark, data_dir):
    expected = []
    for page_id, url in read_sorted_rows(data_dir, "pages", "page_id", "url"):
        host, slash, rest = url.partition("://")[2].partition("/")
        path = slash + rest.split("?")[0].split("#")[0]
        site_rules = [
            (rule.text, *rule.text.split("/", 1)) for rule in queries.SITE_RULES
        ]
        matching_rules = [
            text
            for text, domain, prefix in site_rules
            if f".{host}".endswith(f".{domain}") and path.startswith(f"/{prefix}")
        ]
        expected.append(
            (page_id, host, path, max(matching_rules, key=len, default=None))
        )
    assert_rows(
        queries.url_verdicts(spark, data_dir).select("page_id", "host", "path", "rule"),
        expected,
    )


def test_personal_data_spans(spark, data_dir, documents):
    actual = sorted(collect_rows(queries.personal_data_spans(spark, data_dir)))
    for (_, *counts, digest, all_spans), (_, text) in zip(
        actual, documents, strict=True
    ):
        spans = [
            f"{pii_type}:{start}:{end}"
            for pii_type, start, end in reference_pii_spans(text)
        ]
        assert counts == [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in queries.COUNTED_KINDS
        ]
        assert digest == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(all_spans.split(","))


def test_deduplicated_substrings(spark, data_dir, documents):
    expected = [
        (*stats, hashlib.sha256(retained_bytes).hexdigest())
        for *stats, retained_bytes in reference_substring_dedup(documents, 200)
    ]
    assert_rows(queries.deduplicated_substrings(spark, data_dir), expected)


def test_language_model_scores(spark, data_dir, documents):
    expected = reference_scores(
        [row for row in documents if compute_fold(row[0], 7) != 2], documents, 2
    )
    train_tokens = sum(row[1] for row in expected if compute_fold(row[0], 7) != 2)
    actual = sorted(collect_rows(queries.language_model_scores(spark, data_dir)))
    for actual_row, (doc_id, n_tokens, n_known, base_score, _) in zip(
        actual, expected, strict=True
    ):
        assert actual_row[:6] == (
            doc_id,
            compute_fold(doc_id, 7) == 2,
            n_tokens,
            n_known,
            train_tokens,
            pytest.approx(base_score),
        )
    # A single filter false positive can skew the score of a document that repeats the n-gram, but not the corpus-level error.
    relative_errors = [
        abs(actual_row[6] / expected_row[4] - 1)
        for actual_row, expected_row in zip(actual, expected)
    ]
    assert (
        np.mean(relative_errors) < 0.005 and np.quantile(relative_errors, 0.95) < 0.01
    )


def test_benchmark_leaks(spark, data_root):
    items = read_sorted_rows(data_root / "sf0.01", "benchmark", "item_id", "text")
    texts = read_sorted_rows(data_root / "sf0.01", "documents", "doc_id", "text")
    expected = [
        (doc_id, ",".join(str(item_id) for item_id, item in items if item in text))
        for doc_id, text in texts
    ]
    assert any(leaked_ids for _, leaked_ids in expected)
    assert_rows(
        queries.benchmark_leaks(spark, str(data_root / "sf0.01")).select(
            "doc_id", "items"
        ),
        expected,
    )


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    ids, vectors = map(
        np.array,
        zip(
            *read_sorted_rows(data_root / "sf0.1", "embeddings", "vec_id", "embedding")
        ),
    )
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_nearest_neighbours(
            ids, vectors, ids[::100]
        )
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, str(data_root / "sf0.1")).select(
            "query_id", "vec_id", "score"
        )
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)
