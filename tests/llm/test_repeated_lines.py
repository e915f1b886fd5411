import random
from os.path import commonprefix

import pytest

from tests.llm.support import Document, create_corpus_df, make_edge_case_documents
from tests.support import assert_rows, collect_rows, table
from tillwise.llm import prefix_doubling
from tillwise.llm.prefix_doubling import (
    SuffixLocation,
    find_longest_previous_matches,
    build_suffix_array,
)
from tillwise.llm.repeated_lines import remove_repeated_lines
from tillwise.sources.scratch import working_tables


def reference_line_dedup(
    documents: list[Document], min_chars: int, min_lines: int
) -> list[tuple]:
    seen_suffixes, result = [], []
    for doc_id, text in sorted(documents):
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            length = max(
                (
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in seen_suffixes
                ),
                default=0,
            )
            if (
                length >= min_lines
                and sum(map(len, lines[start : start + length])) >= min_chars
            ):
                removed_indices.update(range(start, start + length))
            seen_suffixes.append(lines[start:])
        result.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in removed_indices
                ),
                len(removed_indices),
            )
        )
    return result


def enumerate_suffixes(sequences: list[list[int]]) -> dict[SuffixLocation, list[int]]:
    return {
        (seq_id, start): symbols[start:]
        for seq_id, symbols in enumerate(sequences)
        for start in range(len(symbols))
    }


def reference_longest_matches(suffixes: dict[SuffixLocation, list[int]]) -> list[tuple]:
    return [
        (
            *location,
            max(
                (
                    len(commonprefix([suffix, suffixes[other]]))
                    for other in suffixes
                    if other < location
                ),
                default=0,
            ),
        )
        for location, suffix in suffixes.items()
    ]


def test_suffix_array_and_longest_matches_agree_with_naive_sort(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(prefix_doubling, "BLOCK_SUFFIXES", 7)
    rng = random.Random(1)
    sequences = [
        [rng.randrange(3) for _ in range(rng.randrange(16))] for _ in range(40)
    ]
    sequences += [[1] * 13, [0, 1] * 7, [2], [2], sequences[5]]
    suffixes = enumerate_suffixes(sequences)
    with working_tables(spark) as store:
        suffix_array_df = build_suffix_array(
            table(
                spark, "sequence_id bigint, symbols array<bigint>", enumerate(sequences)
            ),
            store,
        )
        sorted_rows = sorted(
            collect_rows(
                suffix_array_df.select("position", "sequence_id", "start", "lcp")
            )
        )
        matches = collect_rows(find_longest_previous_matches(suffix_array_df, store))

    actual_suffixes = [suffixes[seq_id, start] for _, seq_id, start, _ in sorted_rows]
    assert [row[0] for row in sorted_rows] == list(range(1, len(suffixes) + 1))
    assert actual_suffixes == sorted(suffixes.values())
    assert [row[3] for row in sorted_rows] == [
        len(commonprefix(pair)) for pair in zip([[], *actual_suffixes], actual_suffixes)
    ]
    assert sorted(matches) == reference_longest_matches(suffixes)


def test_intervals_span_all_block_tree_levels(spark, monkeypatch):
    monkeypatch.setattr(prefix_doubling, "BLOCK_SUFFIXES", 3)
    monkeypatch.setattr(prefix_doubling, "FAN_IN", 4)
    rng = random.Random(2)
    sequences = [
        [rng.randrange(2) for _ in range(rng.randrange(20))] for _ in range(30)
    ]
    suffixes = enumerate_suffixes([[1] * 9, *sequences, *[[0, 1, 0]] * 40, [1] * 70])
    locations = sorted(suffixes, key=suffixes.get)
    sorted_suffixes = [suffixes[location] for location in locations]
    lcps = (
        len(commonprefix(pair)) for pair in zip([[], *sorted_suffixes], sorted_suffixes)
    )
    rows = (
        (*location, position, lcp)
        for position, (location, lcp) in enumerate(zip(locations, lcps), 1)
    )
    suffix_array_df = table(
        spark, "sequence_id bigint, start int, position bigint, lcp int", rows
    )
    with working_tables(spark) as store:
        assert_rows(
            find_longest_previous_matches(suffix_array_df, store),
            reference_longest_matches(suffixes),
        )


@pytest.mark.parametrize(("min_chars", "min_lines"), [(20, 1), (0, 3)])
def test_repeated_line_removal_matches_reference(spark, min_chars, min_lines):
    rng = random.Random(min_chars)
    line_pool = ["", "}", "a short line", "seven..", "a line that is long enough alone"]

    def generate_line() -> str:
        return rng.choice(line_pool) if rng.random() < 0.85 else f"once {rng.random()}"

    documents = [
        (doc_id, "\n".join(generate_line() for _ in range(rng.randint(1, 8))))
        for doc_id in range(60)
    ]
    documents += [(100 + i, documents[i % 3][1]) for i in range(30)]
    deduplicated_df = remove_repeated_lines(
        create_corpus_df(spark, documents), min_chars, min_lines
    )
    expected = reference_line_dedup(documents, min_chars, min_lines)
    assert_rows(deduplicated_df.select("doc_id", "text", "n_removed_lines"), expected)


def test_keeps_first_occurrence_and_handles_edge_cases(spark):
    boilerplate = "exactly twenty chars"
    short_line = "nineteen characters"
    documents = [
        (1, f"{boilerplate}\none\n{short_line}"),
        (2, f"{short_line}\n{boilerplate}\ntwo"),
        (3, boilerplate),
        (None, f"x\n{boilerplate}"),
    ]
    deduplicated_df = remove_repeated_lines(
        create_corpus_df(spark, documents + make_edge_case_documents())
    )
    edge_case_rows = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, ())
        for doc_id, text in make_edge_case_documents()
    ]
    deduplicated_rows = [
        (*documents[0], 3, ()),
        (2, f"{short_line}\ntwo", 3, (1,)),
        (3, "", 1, (0,)),
        (None, "x", 2, (1,)),
    ]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "n_lines", "removed.start"),
        deduplicated_rows + edge_case_rows,
    )


def test_empty_corpus_returns_no_rows(spark):
    assert collect_rows(remove_repeated_lines(create_corpus_df(spark, []))) == []
