import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    Document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_rows, collect_rows
from tillwise.llm import repeated_substrings
from tillwise.llm.bucket_refinement import compute_bucket_pointers
from tillwise.llm.repeated_substrings import remove_repeated_substrings


def reference_substring_dedup(documents: list[Document], window: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed byte count, removed span count and retained bytes."""
    encoded_texts = [(text or "").encode() for _, text in documents]
    counts = Counter(
        data[start : start + window]
        for data in encoded_texts
        for start in range(len(data) - window + 1)
    )
    result = []
    for (doc_id, _), data in zip(documents, encoded_texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if counts[data[start : start + window]] > 1:
                removal_mask[start : start + window] = b"\1" * window
        retained_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                (b"\0" + removal_mask).count(b"\0\1"),
                retained_bytes,
            )
        )
    return result


def assert_dedup_matches_reference(
    spark, documents: list[Document], window: int
) -> None:
    deduplicated_df = remove_repeated_substrings(
        create_corpus_df(spark, documents), window
    )
    expected = reference_substring_dedup(documents, window)
    assert_rows(
        deduplicated_df.select(
            "doc_id", "n_bytes", "n_removed", F.size("removed"), "kept"
        ),
        expected,
    )


@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=120).map(bytes),
    st.integers(1, 14),
)
def test_bucket_pointers_match_suffix_order(data, depth):
    suffix_lengths = np.arange(len(data), 0, -1)
    pointers = compute_bucket_pointers(
        np.frombuffer(data, np.uint8),
        suffix_lengths,
        np.zeros(len(data), np.int64),
        depth,
    )
    buckets = {
        (data[start : start + depth], pointers[start])
        for start in range(len(data) - depth + 1)
    }
    assert [pointer for _, pointer in sorted(buckets)] == sorted(
        {pointer for _, pointer in buckets}
    )
    assert len(dict(buckets)) == len(buckets)


def test_dedup_is_exact_at_length_threshold_and_on_edge_cases(spark):
    at_threshold = generate_text(1, 60)[:200]
    below_threshold = generate_text(2, 60)[:199]
    split_text = generate_text(3, 60)[:300]
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "x" * 200,
        "y" * 201,
        "ab" * 50_000,
    ]
    texts += [
        f"é{generate_text(4, 50)}é",
        f"©{generate_text(4, 50)}è",
        generate_text(5, 40) * 3,
    ]
    assert [
        row[2] for row in reference_substring_dedup(list(enumerate(texts[:9])), 200)
    ] == [200, 200, 0, 0, 0, 0, 0, 0, 201]
    assert_dedup_matches_reference(
        spark, [*enumerate(texts), *make_edge_case_documents()], 200
    )


@pytest.mark.parametrize("window", [1, 13, 70])
def test_dedup_matches_reference_with_skewed_buckets_and_small_chunks(
    spark, as_if_large, monkeypatch, window
):
    monkeypatch.setattr(repeated_substrings, "BUCKET_SEGMENTS", 4)
    monkeypatch.setattr(repeated_substrings, "CHUNK_BYTES", 500)
    rng = random.Random(window)

    def generate_noise(length_limit: int) -> str:
        return "".join(rng.choices("abé", [5, 5, 1], k=rng.randrange(length_limit)))

    passage = generate_text(1, 14)
    texts = [
        generate_noise(90)
        + passage[rng.randrange(30) :] * rng.randrange(2)
        + generate_noise(90)
        for _ in range(150)
    ]
    assert_dedup_matches_reference(
        spark, list(enumerate(texts + texts[:1] * 50)), window
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(remove_repeated_substrings(create_corpus_df(spark, []))) == []
