import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_corpus_df, make_edge_case_documents, generate_text
from tests.support import sort_rows, collect_rows, table
from tillwise.llm.quality import (
    FtrlOptimizer,
    filter_by_quality,
    score_quality,
    train_quality_model,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def generate_corrupted_text(seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    words = generate_text(seed, 40).split()
    return [
        " | ".join(words),
        " ".join(f"{word.upper()}!!" for word in words),
        f"{words[0]} " * 40,
    ][seed % 3]


def make_labelled_examples(doc_ids: range) -> list[tuple[int, str, int]]:
    return [
        (
            (i, generate_corrupted_text(i), 0)
            if i % 4 == 0
            else (i, generate_text(i, 10 + i % 90), 1)
        )
        for i in doc_ids
    ]


def train(spark, examples, extra_labels=(), **options):
    docs = create_corpus_df(
        spark, [row[:2] for row in examples] + make_edge_case_documents()
    )
    labels_df = table(
        spark, LABELS_SCHEMA, [*(row[::2] for row in examples), *extra_labels]
    )
    return train_quality_model(docs, labels_df, epochs=2, **options)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr("tillwise.llm.quality.EXAMPLES_PER_SHARD", 70)
        return train(
            spark,
            make_labelled_examples(range(200)),
            [(None, 0), (1, None), (2, 7), (3, 1), (9001, 1), (123456, 0)],
        )


def test_ftrl_update_matches_published_formulas():
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=2)
    z, n = np.zeros((2, 3))
    optimizer.learn(z, n, np.array([0, 2]), np.array([2.0, 0.1]), label=1)
    assert z.tolist() == [-1, 0, -0.05] and n == pytest.approx([1, 0, 0.0025])
    assert optimizer.weights(z, n) == pytest.approx([0.9 / 6, 0, 0])

    optimizer.learn(z, n, np.array([0]), np.array([1.0]), label=0)
    gradient = 1 / (1 + math.exp(-0.15))
    assert z[0] == pytest.approx(
        -1 + gradient - 0.15 * (math.sqrt(1 + gradient**2) - 1) / 0.5
    )


def test_classifies_held_out_documents(spark, model):
    held_out_examples = make_labelled_examples(range(1000, 1200))
    scored_df = score_quality(
        create_corpus_df(spark, [row[:2] for row in held_out_examples]), model
    )
    assert sorted(collect_rows(scored_df.select("doc_id", "predicted"))) == [
        row[::2] for row in held_out_examples
    ]


def test_suffix_of_long_text_affects_score(model):
    prefix = generate_text(1, 5_000)
    clean_score, corrupted_score = model.scores(
        pa.array([prefix, prefix + f" {generate_corrupted_text(1)}" * 1_000])
    ).to_pylist()
    assert corrupted_score < 0.3 < clean_score


def test_score_depends_only_on_text(spark, model):
    scored_rows = collect_rows(
        score_quality(
            create_corpus_df(spark, make_edge_case_documents()), model
        ).select("doc_id", "text", "score")
    )
    assert sort_rows(row[:2] for row in scored_rows) == sort_rows(
        make_edge_case_documents()
    )
    for _, text, score in scored_rows:
        assert 0 <= score <= 1 and score == pytest.approx(
            model.scores(pa.array([text or ""]))[0].as_py()
        )


def test_filter_leaves_retained_rows_unchanged(spark, model):
    docs = create_corpus_df(
        spark,
        [
            (1, generate_text(1, 50)),
            (2, generate_corrupted_text(2)),
            (None, generate_text(3, 50)),
        ],
    )
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert sort_rows(collect_rows(filtered_df)) == sort_rows(
        row for row in collect_rows(docs) if row[0] != 2
    )


def test_training_respects_max_examples(spark, model):
    capped_model = train(spark, make_labelled_examples(range(200)), max_examples=1)
    assert (
        0
        < np.count_nonzero(capped_model.weights)
        <= 210
        < np.count_nonzero(model.weights)
    )


def test_untrained_model_scores_one_half(spark):
    untrained_model = train_quality_model(
        create_corpus_df(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert untrained_model.scores(pa.array(["", "some words"])).to_pylist() == [
        0.5,
        0.5,
    ]
    assert (
        collect_rows(score_quality(create_corpus_df(spark, []), untrained_model)) == []
    )
