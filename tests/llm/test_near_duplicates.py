import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    Document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)
from tests.support import assert_rows, collect_rows
from tillwise.llm import near_duplicates
from tillwise.llm.minhash import MinHash
from tillwise.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = tokenize_words(text)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_duplicate_groups(documents: list[Document]) -> list[tuple]:
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in documents]
    roots = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if (
            None not in (id_a, id_b)
            and a
            and 100 * (n_shared := len(a & b)) >= 75 * (len(a) + len(b) - n_shared)
        ):
            min_root, max_root = sorted((roots[id_a], roots[id_b]))
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingle_set), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"changed{seed}"
    return " ".join(words)


def test_groups_respect_exact_jaccard_threshold_and_handle_edge_cases(spark):
    words = generate_text(1, 104).split()
    documents = [
        (1, " ".join(words)),
        (2, " ".join(words[:79]).upper()),
        (3, "\n".join(words[26:])),
        (4, "Two words"),
        (5, "two\twords"),
        (6, "two words more"),
        (7, "É"),
        (8, "é"),
        (9, generate_text(-10, 60)),
        (10, generate_text(-9, 50)),
        (11, generate_text(-6, 70)),
        *make_edge_case_documents(),
    ]
    expected = reference_duplicate_groups(documents)
    assert [row[1:3] for row in expected[:6]] == [
        (100, 1),
        (75, 1),
        (74, 3),
        (1, 4),
        (1, 4),
        (1, 6),
    ]
    assert_rows(
        find_near_duplicate_groups(create_corpus_df(spark, documents)), expected
    )


def test_finds_all_near_duplicates_in_skewed_buckets(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 20_000)
    base_text = generate_text(1, 150)
    shared_prefix = generate_text(2, 100)
    words = generate_text(3, 400).split()
    texts = [
        *[base_text] * 60,
        *(apply_random_edits(base_text, seed, 1 + seed % 6) for seed in range(120)),
        *(
            f"{shared_prefix} {generate_text(100 + seed, 5 + seed % 40)}"
            for seed in range(80)
        ),
        *(" ".join(words[start : start + 100]) for start in range(0, 300, 12)),
    ]
    random.Random(0).shuffle(texts)
    documents = list(enumerate(texts))
    assert_rows(
        find_near_duplicate_groups(create_corpus_df(spark, documents)),
        reference_duplicate_groups(documents),
    )


def test_tiled_comparison_finds_non_pivot_pairs(spark, monkeypatch):
    """Each part of a long text is also its own document, so every pivot is a part and has no near duplicates."""
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2_000)
    parts = [" ".join(f"w{part}x{word}" for word in range(10)) for part in range(30)]
    long_texts = [
        " ".join(parts[start : start + 8]) for start in [*range(8), *range(12, 20)]
    ]
    groups_df = find_near_duplicate_groups(
        create_corpus_df(spark, enumerate(long_texts + parts)), MinHash(1, 75, 40, 1)
    )
    expected_components = [0] * 8 + [8] * 8 + list(range(16, 46))
    assert_rows(
        groups_df.select("doc_id", "component_id"), enumerate(expected_components)
    )


def test_keeps_one_row_per_group(spark):
    text = generate_text(1, 200)
    docs = create_corpus_df(
        spark,
        [
            (3, text),
            (2, apply_random_edits(text, 1, 1)),
            (5, "x"),
            (5, "x"),
            (6, None),
            (7, None),
            (None, text),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows(deduped_df.select("doc_id"), [(2,), (5,), (6,), (7,), (None,)])


def test_empty_corpus_has_no_groups(spark):
    assert collect_rows(find_near_duplicate_groups(create_corpus_df(spark, []))) == []


def test_signature_and_band_collision_rates_track_jaccard_similarity():
    minhash, texts = MinHash(), []
    for seed in range(300):
        words = generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[:79])]
    buckets, signatures = minhash.sketches(*minhash.shingle_sets(pa.array(texts)))
    signature_matches = signatures[::2] == signatures[1::2]
    bucket_matches = buckets[::2] == buckets[1::2]
    assert signature_matches.mean() == pytest.approx(0.75, abs=0.01)
    assert bucket_matches.mean() == pytest.approx(0.75**4, abs=0.02)
    assert (
        bucket_matches.any(axis=1).all()
        and (signature_matches.sum(axis=1) >= minhash.least_agreement()).all()
    )
    assert len(np.unique(buckets[::2])) == buckets[::2].size
