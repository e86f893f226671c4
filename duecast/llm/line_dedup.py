"""Deduplicate repeated runs of lines using a suffix array over line ids.

Lines are split on "\\n" and compared verbatim by 128 bits of their SHA-256. A line that occurs only
once cannot be part of a repeat, so only duplicated lines get ids and enter the suffix array. The
text itself is shuffled at most once, to join it to its detected runs.
"""

from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, posexplode, split, struct

from duecast.llm.documents import DOC_KEY, join_results, doc_key_columns
from duecast.llm.suffix_array import POSITION_KEY, find_earlier_repeats, with_rank
from duecast.llm.tables import materialise
from duecast.llm.words import apply_text_udf
from duecast.sources.scratch import release_materialized

MIN_LINES = 1
MIN_CHARS = 20
_RUNS_DDL = (
    "array<struct<line_no: int, n_lines: int, source_id: long, source_line: int>>"
)
_RESULT_DDL = f"struct<text: string, n_lines: long, n_removed: long, runs: {_RUNS_DDL}>"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove from `text` every run of lines that also starts at an earlier position in the corpus.

    A run qualifies if it has at least `min_lines` lines and contains either a letter or digit, or
    at least `min_chars` characters after stripping each line. A blank line or a lone brace is
    therefore removed only as part of a longer repeat. "Earlier" means in a document with a smaller
    `doc_id` (nulls last) or earlier in the same document. Runs are detected on the original input,
    and the first occurrence of any line is always kept.

    Adds the original `n_lines`, `n_removed`, and the maximal `runs` removed, each with the position
    of an earlier occurrence; line numbers are 0-based. A null or empty text has no lines and is
    unchanged. Texts are never truncated. Duplicate rows are treated as a single document rather
    than as repeats of each other.
    """
    exploded_df = docs.filter("text != ''").select(
        *doc_key_columns(), posexplode(split("text", "\n")).alias("line_no", "line")
    )
    digests_df = materialise(
        exploded_df.selectExpr(
            *POSITION_KEY, "unhex(left(sha2(line, 256), 32)) AS digest"
        )
    )
    duplicates_df = with_rank(digests_df, ["digest"], fewest_rows=2)
    lines_df = materialise(
        duplicates_df.withColumnRenamed("rank", "line_id")
        .repartition(*DOC_KEY)
        .distinct()
    )
    release_materialized(digests_df)

    run = struct("line_no", "n_lines", "source_no", "source_line")
    runs_df = (
        find_earlier_repeats(lines_df)
        .groupBy(*DOC_KEY)
        .agg(collect_list(run).alias("runs"))
    )

    def deduplicate_text(result: Column) -> Column:
        remove_fn = partial(_remove_runs, min_lines, min_chars)
        return apply_text_udf(remove_fn, _RESULT_DDL, col("text"), result["runs"])

    return join_results(docs, materialise(runs_df), deduplicate_text)


def _remove_runs(
    min_lines: int, min_chars: int, texts: pa.Array, found: pa.Array
) -> list[tuple]:
    results = []
    for raw_text, runs in zip(
        pc.cast(texts, pa.binary()).to_pylist(), found.to_pylist()
    ):
        lines = raw_text.split(b"\n") if raw_text else []
        kept_lines, removed_runs, cursor = [], [], 0
        for run in sorted(
            (tuple(run.values()) for run in runs or []), key=_run_sort_key
        ):
            start, end = run[0], run[0] + run[1]
            if (
                end > cursor
                and run[1] >= min_lines
                and _has_content(lines[start:end], min_chars)
            ):
                kept_lines += lines[cursor:start]
                removed_runs.append(run)
                cursor = end
        kept_lines += lines[cursor:]
        results.append(
            (
                raw_text and b"\n".join(kept_lines),
                len(lines),
                len(lines) - len(kept_lines),
                removed_runs,
            )
        )
    cleaned_texts = pa.array([result[0] for result in results], pa.binary()).view(
        pa.string()
    )
    return [(text, *result[1:]) for text, result in zip(cleaned_texts, results)]


def _run_sort_key(run: tuple) -> tuple:
    return run[0], -run[1], run


def _has_content(lines: list[bytes], min_chars: int) -> bool:
    chars = "".join(line.strip().decode(errors="replace") for line in lines)
    return len(chars) >= min_chars or any(map(str.isalnum, chars))
