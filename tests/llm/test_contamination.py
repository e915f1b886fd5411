import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_corpus_df,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, collect_rows, table
from tillwise.llm import contamination
from tillwise.llm.contamination import (
    PieceIndex,
    MatchTolerance,
    find_best_match,
    drop_contaminated,
    find_leaks,
    expand_with_line_windows,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_best_match(pattern: list, text: list) -> tuple[int, int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


def word_lists_strategy(max_words: int) -> st.SearchStrategy[list[list[str]]]:
    return st.lists(
        st.lists(st.sampled_from("abc"), max_size=max_words), min_size=1, max_size=5
    )


@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=90),
    st.lists(st.integers(0, 3), max_size=90),
)
def test_bit_parallel_edit_distance_matches_dp_reference(pattern, text):
    assert find_best_match(pattern, text) == reference_best_match(pattern, text)


@settings(deadline=None, max_examples=200)
@given(word_lists_strategy(14), word_lists_strategy(40), st.sampled_from([0, 20, 50]))
def test_piece_index_finds_all_items_within_edit_budget(items, texts, max_edit_pct):
    tolerance = MatchTolerance(max_edit_pct, min_words=2)
    texts = texts + [item[1:] + item for item in items]
    index = PieceIndex(range(len(items)), pa.array(map(" ".join, items)), tolerance)
    for text, leaks in zip(
        texts, index.leaks(pa.array(map(" ".join, texts))), strict=True
    ):
        best_matches = [
            (i, len(item), *reference_best_match(item, text))
            for i, item in enumerate(items)
        ]
        assert sorted(leaks) == [
            (i, edits, n, end)
            for i, n, edits, end in best_matches
            if edits <= tolerance.budget(n)
        ]


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 300])
def test_find_leaks_respects_edit_budget_and_handles_edge_cases(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    question = generate_text(1, 20)
    other_question = generate_text(2, 30)
    items = [
        (1, question),
        (1, question),
        (2, other_question),
        (3, None),
        (4, ""),
        (5, "too short"),
        (None, generate_text(-9, 10)),
    ]

    def replace_words(n_words: int) -> str:
        return " ".join(
            "x" if i in range(1, 4 * n_words, 4) else word
            for i, word in enumerate(question.split())
        )

    documents = [
        (
            1,
            f"{generate_text(3, 30_000)} “{question.upper().replace(' ', ',\n')}” - {other_question}",
        ),
        (2, replace_words(4)),
        (3, replace_words(5)),
        (4, "this is too short"),
    ]
    leaks_df = find_leaks(
        create_corpus_df(spark, documents + make_edge_case_documents()),
        with_conflicting_columns(table(spark, ITEMS_SCHEMA, items)),
    )
    expected = [(1, (1, 2), (0, 0)), (2, (1,), (4,)), (3, (), ()), (4, (), ())]
    expected += [
        (doc_id, (None,), (0,)) if text == generate_text(-9, 50) else (doc_id, (), ())
        for doc_id, text in make_edge_case_documents()
    ]
    assert_rows(leaks_df.select("doc_id", "leaks.item_id", "leaks.edits"), expected)


def test_line_windows_require_ten_words_to_count_as_leak(spark):
    lines = [
        generate_text(1, 10),
        generate_text(2, 9),
        generate_text(3, 4),
        generate_text(4, 30),
        generate_text(5, 9),
    ]
    docs = create_corpus_df(
        spark,
        [
            (1, lines[0]),
            (2, f"{lines[1]}\n{lines[4]}"),
            (3, None),
            (4, "\n".join(lines[1:3])),
        ],
    )
    clean_df = drop_contaminated(
        docs,
        expand_with_line_windows(table(spark, ITEMS_SCHEMA, [(1, "\n".join(lines))])),
    )
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "leaks"), [(2, "extra"), (3, "extra")])


def test_empty_tables_have_no_leaks(spark):
    assert_rows(
        find_leaks(
            create_corpus_df(spark, [(1, "a b")]), table(spark, ITEMS_SCHEMA, [])
        ).select("leaks"),
        [((),)],
    )
    assert (
        collect_rows(
            find_leaks(
                create_corpus_df(spark, []),
                table(spark, ITEMS_SCHEMA, [(1, generate_text(1, 9))]),
            )
        )
        == []
    )
