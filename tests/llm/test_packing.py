import math
import os
import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from tests.llm.support import create_corpus_df, make_edge_case_documents, generate_text
from tests.support import sort_rows, collect_rows, table
from tillwise.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    pack_pieces,
    pack_documents,
)
from tillwise.llm.tokens import Encoder, default_tokenizer_path

FRAGMENTS = [*"  \n\n\t\u00a0\u2003\u3000\x85\x1c'aZé語1.,!", "'s", "the", ".\n", "..."]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], request.param))


def assert_contiguous_packing(
    placements: list[tuple[int, int, int]], capacity: int
) -> int:
    """Assert that (sequence_id, offset, length) rows are contiguous and within capacity; return the sequence count."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
            "".join
        ),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, texts):
    ids, offsets = Encoder(tokenizer).encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_cache_eviction_does_not_change_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr("tillwise.llm.tokens.CACHE_BYTES", 1_500)
    encoder = Encoder(tokenizer)
    for text in (generate_text(seed, 30, vocabulary=200) for seed in range(20)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_fit_decreasing_picks_fullest_bin_that_fits(lengths):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= 20]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    bins, _ = best_fit_decreasing(np.array(lengths), 20)
    assert sorted(load for load in np.bincount(bins, lengths) if load) == sorted(
        bin_loads
    )


def test_packing_round_trips_all_documents(spark):
    documents = (
        [(i, generate_text(i, 3 * i)) for i in range(40)]
        + [(50, " the" * 63), (51, " the" * 64)]
        + make_edge_case_documents()
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    expected = []
    for doc_id, text in documents:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        boundaries = [0, *range(len(ids) % 64 or 64, len(ids) + 1, 64)]
        expected += [
            (doc_id, i, start, end - start, ids[start:end].tobytes())
            for i, (start, end) in enumerate(pairwise(boundaries))
        ]

    packed_df = pack_documents(create_corpus_df(spark, documents), capacity=64)
    pieces = collect_rows(
        packed_df.select(
            "doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"
        )
    )
    assert sort_rows(piece[:5] for piece in pieces) == sort_rows(expected)
    assert_contiguous_packing(
        [
            (sequence_id, offset, length)
            for *_, length, _, sequence_id, offset in pieces
        ],
        64,
    )
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    assert all(
        sequences[sequence_id][4 * offset :].startswith(ids)
        for *_, ids, sequence_id, offset in pieces
    )


def test_merges_underfilled_bins_across_groups(spark):
    rng = random.Random(1)
    lengths = [rng.randint(1, 12) for _ in range(1_200)]
    pieces_df = table(
        spark,
        "length int, item string, offset string",
        [(length, "mine", "old") for length in lengths],
    )
    packed_df = pack_pieces(pieces_df, capacity=300, group_items=16)
    assert packed_df.columns == ["length", "item", "offset", "sequence_id"]
    placements = collect_rows(packed_df.select("sequence_id", "offset", "length"))
    assert sorted(row[2] for row in placements) == sorted(lengths)
    # Without merging, the 75 groups would need 75 sequences.
    assert assert_contiguous_packing(placements, 300) <= 1.15 * math.ceil(
        sum(lengths) / 300
    )


def test_keeps_all_unmergeable_bins(spark):
    packed_df = pack_pieces(
        table(spark, "length int", [(6,)] * 300), capacity=10, group_items=16
    )
    assert (
        assert_contiguous_packing(
            collect_rows(packed_df.select("sequence_id", "offset", "length")), 10
        )
        == 300
    )


@pytest.mark.parametrize("length", [None, 11])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(PySparkException, match="from 1 to 10"):
        pack_pieces(table(spark, "length int", [(length,)]), capacity=10)


def test_empty_corpus_has_no_sequences(spark):
    assert (
        collect_rows(assemble_sequences(pack_documents(create_corpus_df(spark, []))))
        == []
    )
