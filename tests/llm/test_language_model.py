import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    Document,
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    tokenize_words,
)
from tests.support import assert_rows, sort_rows, collect_rows
from tillwise.llm import language_model
from tillwise.llm.bloom import LogFrequencyFilter, dequantize_counts, build_filter_bits
from tillwise.llm.language_model import (
    HALF_WEIGHT_COUNT,
    HISTORY_WEIGHT,
    score_texts,
    train_language_model,
)

END = "\n"
TRAINING_DOCS = [
    (i, generate_text(i % 40, 5 + i, vocabulary=300)) for i in range(120)
] + make_edge_case_documents()
SCORING_DOCS = [
    *TRAINING_DOCS,
    (500, "never seen BA ke"),
    (501, generate_text(501, 200, vocabulary=300)),
]


def reference_scores(
    training_docs: list[Document], scoring_docs: list[Document], order: int
) -> list[tuple]:
    """Compute expected scores using the Bloom filter's count quantization, but without false positives."""
    counts = Counter()
    for _, text in training_docs:
        tokens = (END, *tokenize_words(text), END)
        counts.update(
            tokens[end - n : end]
            for end in range(2, len(tokens) + 1)
            for n in range(1, min(order, end) + 1)
        )
    total = sum(count + 1 for ngram, count in counts.items() if len(ngram) == 1) + 1
    quantized_counts = Counter(
        {
            ngram: (3 * 2 ** (count.bit_length() - 1) - 1) / 2
            for ngram, count in counts.items()
        }
    )

    result = []
    for doc_id, text in scoring_docs:
        tokens, score = (END, *tokenize_words(text), END), 0
        for end in range(2, len(tokens) + 1):
            probability = (quantized_counts[tokens[end - 1 : end]] + 1) / total
            for ngram in (tokens[end - n : end] for n in range(2, min(order, end) + 1)):
                if history_count := quantized_counts[ngram[:-1]]:
                    weight = (
                        HISTORY_WEIGHT
                        * history_count
                        / (history_count + HALF_WEIGHT_COUNT)
                    )
                    probability = (
                        weight * quantized_counts[ngram] / history_count
                        + (1 - weight) * probability
                    )
            score += math.log10(probability)
        unigram_counts = [counts[(token,)] for token in tokens[1:]]
        base_score = sum(math.log10((count + 1) / total) for count in unigram_counts)
        result.append(
            (
                doc_id,
                len(unigram_counts),
                sum(map(bool, unigram_counts)),
                base_score,
                score,
            )
        )
    return result


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(1)
    keys, absent_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    counts = np.append(rng.zipf(2.0, len(keys) - 1), 2**40)
    bits = build_filter_bits(keys, counts)
    bloom = LogFrequencyFilter(bits, np.array([0, len(bits)]))
    level_errors = bloom.levels(keys) - np.array(
        [count.bit_length() for count in counts.tolist()]
    )
    assert (
        level_errors.min() == 0
        and np.mean(level_errors > 0) < 0.015
        and np.mean(bloom.levels(absent_keys) > 0) < 0.015
    )
    assert dequantize_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", 200_000)
    monkeypatch.setattr(language_model, "PENDING_GRAMS", 10_000)
    model = train_language_model(create_corpus_df(spark, TRAINING_DOCS), order)
    assert model.totals.n_tokens == sum(
        len(tokenize_words(text)) + 1 for _, text in TRAINING_DOCS
    )
    actual = sort_rows(
        collect_rows(score_texts(create_corpus_df(spark, SCORING_DOCS), model))
    )
    expected = sort_rows(reference_scores(TRAINING_DOCS, SCORING_DOCS, order))
    assert [row[:4] for row in actual] == [
        (*row[:3], pytest.approx(row[3])) for row in expected
    ]
    # A score differs only when a lookup hits a false positive, which roughly doubles that count.
    errors = np.array(
        [
            abs(actual_row[4] - expected_row[4])
            for actual_row, expected_row in zip(actual, expected)
        ]
    )
    assert np.mean(errors < 1e-9) > 0.2 and errors.sum() < 0.02 * math.log10(
        2
    ) * order * sum(row[1] for row in actual)


@pytest.mark.parametrize(
    ("training", "shard_bytes"), [(TRAINING_DOCS, 100_000), (TRAINING_DOCS[:1], 2)]
)
def test_scores_match_with_and_without_broadcast(
    spark, monkeypatch, training, shard_bytes
):
    monkeypatch.setattr(language_model, "TEXT_BYTES_PER_SHARD", shard_bytes)
    model = train_language_model(create_corpus_df(spark, training), order=3)
    assert model.n_shards > 8
    broadcast_scores = collect_rows(
        score_texts(create_corpus_df(spark, SCORING_DOCS), model)
    )
    monkeypatch.setattr(language_model, "BROADCAST_BYTES", 0)
    assert_rows(
        score_texts(create_corpus_df(spark, SCORING_DOCS), model), broadcast_scores
    )


def test_held_out_text_scores_higher_than_shuffled_text(spark):
    rng = random.Random(1)
    phrases = [generate_text(seed, 4) for seed in range(50)]
    *training_texts, held_out_text = (
        " ".join(rng.choices(phrases, k=30)) for _ in range(100)
    )
    shuffled_text = " ".join(rng.sample(held_out_text.split(), 120))
    model = train_language_model(create_corpus_df(spark, enumerate(training_texts)))
    original_row, shuffled_row = sorted(
        score_texts(
            create_corpus_df(spark, [(1, held_out_text), (2, shuffled_text)]), model
        ).collect()
    )
    assert original_row.base_score == pytest.approx(shuffled_row.base_score)
    assert shuffled_row.score < original_row.base_score < original_row.score - 100


def test_handles_empty_corpora(spark):
    model = train_language_model(create_corpus_df(spark, []))
    assert_rows(
        score_texts(create_corpus_df(spark, [(1, "a b"), (2, None)]), model),
        [(1, 3, 0, 0.0, 0.0), (2, 1, 0, 0.0, 0.0)],
    )
    assert collect_rows(score_texts(create_corpus_df(spark, []), model)) == []
