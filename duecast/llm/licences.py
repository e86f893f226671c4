"""Detect licences by the digest of their normalised text, using only Spark SQL functions.

Normalisation ignores case, punctuation, whitespace, list numbering, copyright lines and spelling
variants. The SHA-256 of the normalised text is joined to the digests of a catalogue of known texts.
Each document is looked up both as a whole and line by line, which finds one-line notices embedded
in other text. Matching is exact: changing a single word prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    sha2,
    split,
    struct,
    transform,
    trim,
    when,
)

from duecast.functions.expressions import create_small_dataframe, named_columns
from duecast.llm.documents import DOC_KEY, join_results, doc_key_columns, text
from duecast.llm.known_licences import iter_licence_texts
from duecast.llm.tables import materialise

BROADCAST_BYTES = 64 << 20

# Maps spelling variants that are equivalent in a licence to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "organisation": "organization",
    "per cent": "percent",
    "programme": "program",
    "recognise": "recognize",
    "sub license": "sublicense",
    "sublicence": "sublicense",
    "whilst": "while",
    "wilful": "willful",
}

# A wrapped line of licence text can also start with "copyright", so require a symbol or year next.
_COPYRIGHT = r"(?:copyright[ \t:]*+(?:\(c\)|©|\d{4}|[<\[{])|©|\(c\)[ \t]*+\d{4})"
_LINE_PREFIX = r"^[ \t#*/;%!<>=-]*+"
_RIGHTS_RESERVED = r"\n[^\p{L}\n]*+all rights reserved[^\p{L}\n]*+$"
_NUMBERING = r"\(?(?:\d{1,2}|[a-z])[.)][ \t]"
_IGNORED_PATTERN = (
    rf"(?md){_LINE_PREFIX}(?:{_COPYRIGHT}.*+(?:{_RIGHTS_RESERVED})?|{_NUMBERING})"
)
_NON_WORD_CHAR = r"[^\p{L}\p{N}&\n]"


def builtin_catalogue(spark: SparkSession) -> DataFrame:
    """Return `licence` and `text` for common licences and their standard headers and notices."""
    return create_small_dataframe(
        spark, iter_licence_texts(), "licence string, text string"
    )


def read_catalogue(spark: SparkSession, directory: str) -> DataFrame:
    """Read a catalogue from a directory with one `<licence>.txt` file per licence."""
    licence_name = regexp_replace("_metadata.file_name", r"\.txt$", "")
    files_df = spark.read.text(directory, wholetext=True)
    return files_df.select(licence_name.alias("licence"), col("value").alias("text"))


def scan_licences(
    docs: DataFrame,
    catalogue: DataFrame | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Detect licences in each document, adding `licence`, `notices` and `licences` columns.

    `licence` is the licence matching the entire text, or null; if several share a digest, the first
    by name is used. `notices` holds the 1-based `line_no` and `licence` of each matching line, and
    `licences` holds the sorted names of all matches. A text that is null or has no words matches
    nothing. Texts are never truncated, and duplicate rows get the same result.

    `catalogue` has `licence` and `text` columns; rows missing either are ignored. Its digests are
    broadcast if their size is at most `broadcast_bytes`; otherwise a shuffle join is used.
    """
    if catalogue is None:
        catalogue = builtin_catalogue(docs.sparkSession)
    entries_df = catalogue.select("licence", _normalise_lines(text()).alias("lines"))
    lookup_df = materialise(
        _with_digest(
            entries_df.select("licence", _join_lines(col("lines")).alias("words"))
        )
        .filter("licence IS NOT NULL AND words != ''")
        .select("digest", "licence")
        .distinct()
    )
    lookup_bytes = lookup_df.agg(
        F.sum(octet_length("digest") + octet_length("licence"))
    ).first()[0]
    if (lookup_bytes or 0) <= broadcast_bytes:
        lookup_df = broadcast(lookup_df)

    lines_df = docs.select(*doc_key_columns(), _normalise_lines(text()).alias("lines"))
    full_text_and_lines = concat(array(_join_lines(col("lines"))), "lines")
    candidates_df = lines_df.select(
        *DOC_KEY, posexplode(full_text_and_lines).alias("line_no", "words")
    )
    matches_df = (
        _with_digest(candidates_df.filter("words != ''"))
        .drop("words")
        .join(lookup_df, "digest")
    )
    results_df = matches_df.groupBy(*DOC_KEY).agg(
        *named_columns(
            whole="min(licence) FILTER (WHERE line_no = 0)",
            notices="sort_array(collect_set(struct(line_no, licence)) FILTER (WHERE line_no > 0))",
            licences="sort_array(collect_set(licence))",
        )
    )

    def format_result(result: Column) -> Column:
        array_columns = [
            coalesce(result[c], array()).alias(c) for c in ("notices", "licences")
        ]
        return struct(result["whole"].alias("licence"), *array_columns)

    return join_results(docs, results_df, format_result)


def _normalise_lines(raw_text: Column) -> Column:
    """Split text into lines of lowercase, single-spaced words. Ignored lines become empty."""
    stripped = regexp_replace(lower(raw_text), _IGNORED_PATTERN, "")
    spaced = regexp_replace(stripped, f"{_NON_WORD_CHAR}++", " ")
    return transform(split(spaced, "\n"), lambda line: trim(line))


def _join_lines(lines: Column) -> Column:
    return array_join(array_remove(lines, ""), " ")


def _with_digest(df: DataFrame) -> DataFrame:
    """Add the `digest` of `words` after normalising spelling variants.

    Few texts contain a variant, so a single regex check skips the replacements for the rest.
    """

    def replace_spelling(words: Column, spelling: tuple[str, str]) -> Column:
        return regexp_replace(words, f" {spelling[0]}(?= )", f" {spelling[1]}")

    padded = concat(lit(" "), "words", lit(" "))
    normalised = reduce(replace_spelling, EQUIVALENT_SPELLINGS.items(), padded)
    has_variant = padded.rlike(f" (?:{'|'.join(EQUIVALENT_SPELLINGS)}) ")
    digest = sha2(when(has_variant, normalised).otherwise(padded), 256)
    # A nullable join key would make Spark add a not-null filter that recomputes the digest.
    return df.withColumn("digest", coalesce(digest, lit("")))
