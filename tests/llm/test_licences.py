import textwrap
from importlib.resources import files

import pytest

from duecast.functions.expressions import create_small_dataframe
from duecast.llm.known_licences import LICENCE_TEXTS
from duecast.llm.licences import read_catalogue, scan_licences
from duecast.llm.queries import licence_scan, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import index_by_key, get_physical_plan

# Licence notices in the sample corpus, mapped to their licence IDs.
NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}


def test_query_detects_notice_lines_without_python_udfs(spark, medium_corpus):
    report_df = licence_scan(spark, medium_corpus)
    assert not any(
        keyword in get_physical_plan(report_df)
        for keyword in ("Python", "Arrow", "RDD")
    )
    rows = index_by_key(report_df, "doc_id")
    for doc in read_table(spark, medium_corpus, "documents").collect():
        expected = [NOTICES[line] for line in doc.text.split("\n") if line in NOTICES]
        assert rows[doc.doc_id][2:] == (len(expected), ",".join(sorted(set(expected))))


def test_full_text_match_ignores_formatting_but_not_wording_changes(spark):
    # The copyright holders are fictional.
    bsd = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("HOLDER OR", "OWNER\nOR")
        .replace("\n1.", "\n *")
    )
    wrapped = textwrap.fill(LICENCE_TEXTS["MIT"], 31)
    expected = {
        f"The MIT Licence (MIT)\n\nCopyright (c) 2020 Nobody\n\n{LICENCE_TEXTS['MIT'].upper()}": "MIT",
        textwrap.indent(f"© Nobody\n{wrapped}", "// ").replace("\n", "\r\n"): "MIT",
        LICENCE_TEXTS["MIT"]
        .replace("above copyright", "above\ncopyright")
        .replace('"', "“"): "MIT",
        LICENCE_TEXTS["MIT"]
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "): "MIT",
        f"Copyright 1999-2004 Nobody\nAll rights reserved.\n\n{bsd}": "BSD-3-Clause",
        LICENCE_TEXTS["Apache-2.0"].replace("http", "https"): "Apache-2.0",
        LICENCE_TEXTS["MIT"].replace("free of charge", "for a charge"): None,
        LICENCE_TEXTS["ISC"] + " Not for resale.": None,
        **{text: name for name, text in LICENCE_TEXTS.items()},
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    result_df = scan_licences(documents(spark, expected))
    assert {row.text: row.licence for row in result_df.collect()} == expected


def test_default_catalogue_matches_full_text_of_long_licences(spark):
    licence_dir = files("duecast.llm") / "licence_texts"
    end_marker = "END OF TERMS AND CONDITIONS"
    names = [
        "Apache-2.0",
        "CC-BY-SA-4.0",
        "CC0-1.0",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "MPL-2.0",
    ]
    expected = {}
    for name in names:
        full_text = (licence_dir / f"{name}.txt").read_text(encoding="utf-8")
        without_appendix = "".join(full_text.partition(end_marker)[:2])
        expected |= dict.fromkeys(
            [full_text, full_text.replace("\n", "\r\n"), without_appendix], name
        )
        # The appended clause is fictional.
        expected[f"{full_text}Not for resale."] = None
    rows = sorted(scan_licences(documents(spark, expected)).collect())
    assert [row.licence for row in rows] == list(expected.values())


@pytest.mark.parametrize("broadcast_bytes", [0, 1000])
def test_custom_catalogue_with_ties_and_nulls(spark, spread_out, broadcast_bytes):
    entries = [
        ("B", "Use it."),
        ("A", "use it"),
        ("A", "USE IT"),
        (None, "x"),
        ("C", None),
        ("D", "!"),
    ]
    catalogue = create_small_dataframe(spark, entries, "licence string, text string")
    result_df = scan_licences(
        documents(spark, ["use\nit", "x\n# Use it!", "?"]), catalogue, broadcast_bytes
    )
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == (
        broadcast_bytes > 0
    )
    assert [row[2:] for row in sorted(result_df.collect())] == [
        ("A", [], ["A", "B"]),
        (None, [(2, "A"), (2, "B")], ["A", "B"]),
        (None, [], []),
    ]


def test_reads_catalogue_from_text_files(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Two\nlines")
    assert read_catalogue(spark, str(tmp_path)).collect() == [("Own-1.0", "Two\nlines")]
