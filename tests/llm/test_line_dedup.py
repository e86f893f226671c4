import random
import re

import pytest

from corpus_pipeline import delete_repeated_lines
from duecast.functions.expressions import create_small_dataframe
from duecast.llm.line_dedup import MIN_CHARS, MIN_LINES, remove_repeated_lines
from duecast.llm.queries import read_table, repeated_lines
from duecast.llm.suffix_array import build_suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, make_docs_df
from tests.support import index_by_key


def brute_force_line_dedup(texts, min_lines, min_chars):
    """Compare each line with all earlier lines and remove repeated runs that meet the thresholds."""
    suffixes_by_line = {}
    for text in texts:
        lines, removed = text.split("\n") if text else [], set()
        for start, line in enumerate(lines):
            for suffix in suffixes_by_line.setdefault(line, []):
                matches = [a == b for a, b in zip(lines[start:], suffix)]
                run = lines[start : start + [*matches, False].index(False)]
                meets_min_chars = (
                    sum(len(run_line.strip()) for run_line in run) >= min_chars
                )
                if len(run) >= min_lines and (
                    meets_min_chars or re.search(r"[^\W_]", "".join(run))
                ):
                    removed.update(range(start, start + len(run)))
            suffixes_by_line[line].append(lines[start:])
        yield text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_query_matches_brute_force(spark, small_corpus):
    doc_rows = read_table(spark, small_corpus, "documents").orderBy("doc_id").collect()
    rows = index_by_key(repeated_lines(spark, small_corpus), "doc_id")
    expected = list(
        brute_force_line_dedup([row.text for row in doc_rows], MIN_LINES, MIN_CHARS)
    )
    assert [
        (rows[row.doc_id].text, rows[row.doc_id].n_removed) for row in doc_rows
    ] == expected


def test_suffix_array_matches_naive_sort(spark, spread_out):
    rng = random.Random(2)
    docs = [rng.choices([3, 5, 8], k=rng.randint(1, 8)) for _ in range(30)]
    rows = [
        (doc_no, 0, line_no, line_id)
        for doc_no, line_ids in enumerate(docs)
        for line_no, line_id in enumerate(line_ids)
    ]
    lines_df = create_small_dataframe(
        spark, rows, "doc_no long, doc_hash long, line_no int, line_id long"
    )
    expected = sorted(
        (docs[doc_no][line_no:], doc_no, line_no) for doc_no, _, line_no, _ in rows
    )
    actual = [
        (row.doc_no, row.line_no) for row in build_suffix_array(lines_df).collect()
    ]
    assert actual == [suffix[1:] for suffix in expected]


@pytest.mark.parametrize("min_lines, min_chars", [(5, 0), (1, 11)])
def test_overlapping_duplicates_across_partitions_match_brute_force(
    spark, spread_out, min_lines, min_chars
):
    rng = random.Random(min_lines)

    def random_line():
        return rng.choice(
            ["", "}", "}", "}", "été", " spaced ", f"once {rng.random()}"]
        )

    texts = [
        "\n".join(random_line() for _ in range(rng.randint(1, 15))) for _ in range(120)
    ]
    texts += [*EDGE_CASE_TEXTS, texts[3], "\n".join(["same"] * 12)]
    rows = index_by_key(
        remove_repeated_lines(documents(spark, texts), min_lines, min_chars), "doc_id"
    )
    actual = [
        (rows[doc_id].text, rows[doc_id].n_removed) for doc_id in range(len(texts))
    ]
    assert actual == list(brute_force_line_dedup(texts, min_lines, min_chars))
    for doc_id, row in rows.items():
        for start, length, source_id, source_start in row.runs:
            assert (source_id, source_start) < (doc_id, start)
            source_lines = texts[source_id].split("\n")[source_start:]
            assert (
                texts[doc_id].split("\n")[start : start + length]
                == source_lines[:length]
            )


def test_keeps_first_occurrence_when_its_row_is_duplicated(spark):
    docs = make_docs_df(
        spark, [(None, "a\nb\nc"), (4, "x\na\nb\nc\ny"), *[(2, "a\nb\nc")] * 2]
    )
    rows = (
        remove_repeated_lines(docs, min_lines=2, min_chars=0)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == ["", "a\nb\nc", "a\nb\nc", "x\ny"]
    assert rows[-1][2:] == (5, 3, [(1, 3, 2, 0)])


def test_removes_short_duplicates_only_if_they_contain_alphanumerics(spark):
    # The pages and footers are synthetic.
    removed_footers = ["Read more", "7", "漢", "-" * 20]
    retained_footers = ["", " ", "}", "_", "— …"]
    footers = [*removed_footers, *retained_footers] * 3
    texts = [f"Page {i}\n{footer}" for i, footer in enumerate(footers)]
    expected = [
        f"Page {i}" if footer in removed_footers and footer in footers[:i] else texts[i]
        for i, footer in enumerate(footers)
    ]
    docs = documents(spark, texts)
    for cleaned_df in (
        remove_repeated_lines(docs),
        delete_repeated_lines(spark, docs, ""),
    ):
        assert [row.text for row in sorted(cleaned_df.collect())] == expected
