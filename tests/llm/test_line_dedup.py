import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import patience, queries
from courtside.llm.line_dedup import remove_shared_blocks, find_shared_lines
from tests.compare import assert_rows
from tests.llm.corpus import (
    documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)


@given(left=st.text("abcdef"), right=st.text("abcdef"))
def test_alignment_pairs_equal_items_in_order(left, right):
    matches = patience.align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(matches))
    assert len(patience.align(left, left)) == len(left)


def test_alignment_anchors_on_unique_items_before_frequent_ones():
    assert patience.align("xxxAB", "ABxxx") == [(3, 0), (4, 1)]
    assert patience.align("xAyxB", "xAxzB") == [(0, 0), (1, 1), (3, 2), (4, 4)]


def make_lines(lines: str) -> tuple[list[str], list[int]]:
    """Return one line per character and the byte sizes: 1 for a space (blank), 20 for uppercase, 4 for a digit, else 10."""
    return list(lines), [
        1 if line == " " else 20 if line.isupper() else 4 if line.isdigit() else 10
        for line in lines
    ]


@pytest.mark.parametrize(
    ("later", "earlier", "removed"),
    [
        ("xaby", "qabr", [1, 2]),
        ("xayb", "ab", []),
        ("xab", "aqb", []),
        ("xa b ", "ab", [1, 2, 3]),
        (" a ", "qa", [0, 1, 2]),
        ("dexabc", "abcde", [0, 1, 3, 4, 5]),
        ("D ExABC", "ABCDE", [0, 1, 2, 4, 5, 6]),
        ("pabxaby", "qabr", [1, 2, 4, 5]),
    ],
)
def test_finds_shared_blocks_meeting_min_size(later, earlier, removed):
    assert find_shared_lines(*make_lines(later), [make_lines(earlier)], 20) == removed


@settings(max_examples=500)
@given(later=st.text("12abC", max_size=30), earlier=st.text("12abC", max_size=30))
def test_shared_lines_match_brute_force(later, earlier):
    lines, sizes = make_lines(f"{later}x")
    spans = combinations(range(len(later) + 1), 2)
    shared = (
        range(start, end)
        for start, end in spans
        if later[start:end] in earlier and sum(sizes[start:end]) >= 20
    )
    assert find_shared_lines(lines, sizes, [make_lines(earlier)], 20) == sorted(
        set().union(*shared)
    )


def test_finds_all_repeated_or_reordered_blocks():
    assert find_shared_lines(*make_lines("abx" * 20_000), [make_lines("ab")], 20) == [
        n for n in range(60_000) if n % 3 < 2
    ]
    lines, sizes = list(range(50_000)), [20] * 50_000
    assert find_shared_lines(lines, sizes, [(lines[:0:-1], sizes[1:])], 20) == lines[1:]


@pytest.mark.parametrize("holders", [2, 12])
def test_removes_block_whose_lines_first_occur_in_different_documents(spark, holders):
    menu = [f"menu entry {i}" for i in range(12)]
    docs = [
        [random_text(key, 20), *lines]
        for key, lines in enumerate([*([line] for line in menu), *[menu] * holders])
    ]
    expected = [
        lines if key <= len(menu) else lines[:1] for key, lines in enumerate(docs)
    ]
    result_df = remove_shared_blocks(documents(spark, enumerate(map("\n".join, docs))))
    assert_rows(result_df.drop("removed_lines"), enumerate(map("\n".join, expected)))


def test_removes_duplicates_at_any_frequency_and_keeps_short_lines(spark, as_if_large):
    passage = [random_text(-n, 4) for n in range(1, 14)]
    phrase = random_text(-20, 6)
    quote = random_text(-21, 6)
    unique_lines = [random_text(1000 + key, 20) for key in range(60)]
    docs = [
        (
            [phrase, unique_lines[key], *passage]
            if key % 2
            else [phrase, unique_lines[key]]
        )
        for key in range(60)
    ]
    docs[2].append(quote)
    docs[4] += [quote, "Unique.", "Of."]
    docs[0].append("Of.")
    expected = [
        docs[0],
        docs[1][1:],
        docs[2][1:],
        *([line] for line in unique_lines[3:]),
    ]
    expected[4] = [unique_lines[4], "Unique.", "Of."]
    result_df = remove_shared_blocks(documents(spark, enumerate(map("\n".join, docs))))
    assert_rows(result_df.drop("removed_lines"), enumerate(map("\n".join, expected)))


@pytest.mark.parametrize("holders", [100, 101])
def test_keeps_only_first_occurrence_of_block_at_any_document_frequency(spark, holders):
    line = "a line that is a block by itself"
    block = ["two shorter lines", "that make a block"]
    docs = [[line, random_text(key, 20), *block] for key in range(holders)]
    result_df = remove_shared_blocks(documents(spark, enumerate(map("\n".join, docs))))
    assert_rows(
        result_df.drop("removed_lines"),
        enumerate(["\n".join(docs[0]), *(lines[1] for lines in docs[1:])]),
    )


def test_removes_entire_frequent_passage_whose_lines_first_occur_in_different_documents(
    spark,
):
    passage = [
        *(f"line {i} of the passage ".ljust(60, "x") for i in range(6)),
        "The end.",
    ]
    docs = [
        [random_text(key, 20), *lines]
        for key, lines in enumerate([*([line] for line in passage), *[passage] * 120])
    ]
    first_copy = len(passage)
    expected = [
        *docs[:first_copy],
        [docs[first_copy][0], "The end."],
        *(lines[:1] for lines in docs[first_copy + 1 :]),
    ]
    result_df = remove_shared_blocks(documents(spark, enumerate(map("\n".join, docs))))
    assert_rows(result_df.drop("removed_lines"), enumerate(map("\n".join, expected)))


def test_removed_lines_match_brute_force(spark, as_if_large):
    rng = random.Random(0)
    line_pool = [
        letter * size for letter in "abc" for size in (1, 4, 9, 14, 28, 29, 60)
    ]
    docs = [tuple(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(800)]
    seen, expected = set(), []
    for lines in docs:
        runs = {
            range(start, end): lines[start:end]
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        blocks = (
            span
            for span, run in runs.items()
            if run == lines or sum(len(line) + 1 for line in run) >= 30
        )
        expected.append(
            sorted(
                {
                    line_number
                    for span in blocks
                    if runs[span] in seen
                    for line_number in span
                }
            )
        )
        seen.update(runs.values())
    result_df = remove_shared_blocks(documents(spark, enumerate(map("\n".join, docs))))
    assert_rows(result_df.select("doc_id", "removed_lines"), enumerate(expected))


def test_handles_edge_case_rows(spark):
    line = random_text(-1, 20)
    long_text = "\n".join(f"line number {i} of a very long text" for i in range(20_000))
    cases = [
        ((1, None), None, []),
        ((2, ""), "", []),
        ((3, ""), "", []),
        ((4, line), line, []),
        ((4, line), line, []),
        ((None, f"first\r\n {line}\r\nlast\n"), "first\r\nlast\n", [1]),
        ((5, long_text), long_text, []),
        ((6, f"new\n{long_text}"), "new", list(range(1, 20_001))),
        ((7, "Hi"), "Hi", []),
        *(((key, "Hi"), "", [0]) for key in range(8, 20)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [row for row, _, _ in cases]), "removed_lines"
    )
    result_df = remove_shared_blocks(docs_df)
    assert result_df.columns == docs_df.columns
    assert_rows(
        result_df.select("doc_id", "text", "removed_lines"),
        [(row[0], *expected) for row, *expected in cases],
    )
    assert remove_shared_blocks(documents(spark, [])).collect() == []


def test_removes_long_duplicate_lines_and_keeps_unseen_lines_in_sample_documents(
    spark, data_dirs
):
    deduped = {
        row.doc_id: row.text
        for row in queries.deduplicated_lines(spark, data_dirs["medium"]).collect()
    }
    seen, docs_with_duplicates = set(), 0
    for doc in sorted(
        sample_rows(data_dirs["medium"], "documents"), key=lambda doc: doc["doc_id"]
    ):
        before, after = (
            [line.strip() for line in text.split("\n")]
            for text in (doc["text"], deduped[doc["doc_id"]])
        )
        assert [line for line in after if line and line not in seen] == [
            x for x in before if x and x not in seen
        ]
        assert not any(len(line) >= 100 and line in seen for line in after)
        docs_with_duplicates += any(
            len(line) >= 100 and line in seen for line in before
        )
        seen.update(before)
    assert docs_with_duplicates > 50
