"""Test all operators and stages on nulls, duplicates, long text, name collisions and empty input."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from duecast.functions.expressions import create_small_dataframe
from duecast.llm import mixing
from duecast.llm.decontamination import find_contamination
from duecast.llm.exact_dedup import mark_exact_duplicates
from duecast.llm.franchise import SamplerConfig
from duecast.llm.language_model import score_documents
from duecast.llm.licences import scan_licences
from duecast.llm.line_dedup import remove_repeated_lines
from duecast.llm.queries import train_quality_model, read_table, plan_standard_mix
from duecast.llm.simhash import mark_near_duplicates
from duecast.llm.substring_dedup import remove_repeated_passages
from duecast.llm.toxicity import fit_toxicity
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text

OPERATORS = {
    "decontamination": lambda spark, docs, data_dir: find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    ),
    "quality": lambda spark, docs, data_dir: train_quality_model(docs, data_dir).score(
        docs
    ),
    "language_model": lambda spark, docs, data_dir: score_documents(
        docs, None, SamplerConfig(burn_in=0, samples=1)
    ),
    "licences": lambda spark, docs, data_dir: scan_licences(docs),
    "lines": lambda spark, docs, data_dir: remove_repeated_lines(docs),
    "mixing": lambda spark, docs, data_dir: mixing.with_copy_counts(
        docs, plan_standard_mix(mixing.compute_source_sizes(docs))
    ),
    "simhash": lambda spark, docs, data_dir: mark_near_duplicates(docs),
    "substrings": lambda spark, docs, data_dir: remove_repeated_passages(docs),
    "toxicity": lambda spark, docs, data_dir: fit_toxicity(
        docs, read_table(spark, data_dir, "labels")
    ).score(docs),
    "exact": lambda spark, docs, data_dir: mark_exact_duplicates(
        docs, block_bytes=1 << 18
    ),
}
# Column names that the operators use internally, plus one that needs quoting.
PASSTHROUGH_COLUMNS = (
    """doc_no doc_hash n_rows value name place row found label learn word bit line
    digest content first rank weight size n_chars a.b""".split()
)
OVERWRITTEN_COLUMNS = [
    "score",
    "n_words",
    "spans",
    "kept",
    "copies",
    "copy_no",
    "licence",
    "runs",
]
LONG_DOC_WORD_COUNT = 250_000
EDGE_CASE_ROWS = [
    *[(doc_id, text, "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[(10, "one row that is given twice", None)] * 2,
    (10, "another text under the same id", "web"),
    (None, "a text without any id", "books"),
    (None, None, None),
    (-5, generate_text(random.Random(0), LONG_DOC_WORD_COUNT), "books"),
]


@pytest.fixture(scope="module")
def results(request, spark, small_corpus):
    """Run each selected step on edge-case and empty input, concurrently as each mostly waits."""

    def run_step(step, rows):
        docs = create_small_dataframe(
            spark, rows, "doc_id long, text string, source string"
        )
        docs = docs.withColumns(
            {name: lit("theirs") for name in PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS}
        )
        result_df = (OPERATORS | dict(STAGES))[step](spark, docs, small_corpus)
        return result_df.dtypes, result_df.collect()

    steps = [
        item.callspec.params["step"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            step: [pool.submit(run_step, step, rows) for rows in (EDGE_CASE_ROWS, [])]
            for step in dict.fromkeys(steps)
        }


@pytest.mark.parametrize("step", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(results, step):
    dtypes, rows = results[step][0].result()
    assert len(dict(dtypes)) == len(dtypes)
    assert sorted((row[:3] for row in rows), key=str) == sorted(EDGE_CASE_ROWS, key=str)
    assert {row[name] for row in rows for name in PASSTHROUGH_COLUMNS} == {"theirs"}
    assert any(rows[0][name] != "theirs" for name in OVERWRITTEN_COLUMNS)
    columns_with_nulls = {
        name for row in rows for name, value in row.asDict().items() if value is None
    }
    assert columns_with_nulls <= {
        "doc_id",
        "text",
        "source",
        "keep_id",
        "component_id",
        "licence",
    }
    first, second = (row for row in rows if row.text == "one row that is given twice")
    assert first == second
    assert next(row.n_words for row in rows if row.doc_id == -5) in (
        LONG_DOC_WORD_COUNT,
        "theirs",
    )


@pytest.mark.parametrize("step", dict(STAGES))
def test_stage_returns_unmodified_subset_of_rows(results, step):
    dtypes, rows = results[step][0].result()
    assert [*dict(dtypes)] == [
        "doc_id",
        "text",
        "source",
        *PASSTHROUGH_COLUMNS,
        *OVERWRITTEN_COLUMNS,
    ]
    assert rows and {row[:3] for row in rows} <= set(EDGE_CASE_ROWS)
    preserved_columns = [
        name for name in PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS if name != "copy_no"
    ]
    assert {row[name] for row in rows for name in preserved_columns} == {"theirs"}


@pytest.mark.parametrize("step", [*OPERATORS, *dict(STAGES)])
def test_empty_input_returns_empty_output_with_same_schema(results, step):
    non_empty_result, empty_result = (future.result() for future in results[step])
    assert empty_result == (non_empty_result[0], [])
