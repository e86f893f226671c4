import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from duecast.llm.__main__ import main
from duecast.llm.queries import read_table
from tests.llm.corpora import split_words
from tests.support import index_by_key


def test_each_stage_removes_its_injected_case_and_keeps_the_others(
    spark, medium_corpus, tmp_path, monkeypatch
):
    tables = {
        name: pq.read_table(f"{medium_corpus}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    }
    texts = {row["doc_id"]: row["text"] for row in tables["documents"].to_pylist()}
    labels = {row["doc_id"]: row["quality"] for row in tables["labels"].to_pylist()}
    good_ids = {doc_id for doc_id in labels if labels[doc_id]}

    # Reverse the word order of labelled texts to get synthetic documents not already in the corpus.
    def reverse_texts(doc_ids):
        return sorted(
            {" ".join(texts[i].split()[::-1]) for i in doc_ids},
            key=lambda t: (-len(t), t),
        )

    good_texts = reverse_texts(good_ids)
    junk_texts = reverse_texts(labels.keys() - good_ids)
    benchmark_text = max(tables["benchmark"]["text"].to_pylist(), key=len).replace(
        "\n", " "
    )
    injected = {
        "clean": good_texts[0],
        "junk": junk_texts[0],
        "copy": good_texts[0],
        "quoting": f"{good_texts[2]}\n{good_texts[0]}",
        "near copy": f"{good_texts[0]} coda",
        "leaking": f"{good_texts[3]} {benchmark_text}",
    }
    case_ids = {case: 1000 + i for i, case in enumerate(injected)}
    rows = [
        dict(doc_id=case_ids[c], text=t, source="new", n_chars=len(t))
        for c, t in injected.items()
    ]
    injected_table = pa.Table.from_pylist(rows, tables["documents"].schema)
    tables["documents"] = pa.concat_tables([tables["documents"], injected_table])
    for name, table in tables.items():
        pq.write_table(table, tmp_path / f"{name}.parquet")

    stage_inputs = []

    def capture_input(stage):
        def wrapper(spark, docs_df, data_dir):
            stage_inputs.append(index_by_key(docs_df, "doc_id"))
            assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
            return stage(spark, docs_df, data_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    mixed_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    dropped_by_stage = [
        before.keys() - after.keys()
        for before, after in zip(stage_inputs, stage_inputs[1:])
    ]
    dropped_cases = [
        [case for case in injected if case_ids[case] in dropped]
        for dropped in dropped_by_stage
    ]
    assert dropped_cases == [["junk"], ["copy"], ["near copy"], ["leaking"]]
    assert not dropped_by_stage[0] & good_ids
    assert len(stage_inputs[-1]) > 0.7 * len(stage_inputs[0])
    assert stage_inputs[-1][case_ids["clean"]] == stage_inputs[0][case_ids["clean"]]
    quoting_doc = stage_inputs[-1][case_ids["quoting"]]
    assert (quoting_doc.text, quoting_doc.n_chars) == (
        good_texts[2],
        len(good_texts[2]),
    )

    assert all(
        row[:-1] == stage_inputs[-1][row.doc_id] and row.copy_no in (1, 2)
        for row in mixed_rows
    )
    word_counts = [
        sum(len(split_words(row.text)) for row in rows)
        for rows in (mixed_rows, stage_inputs[-1].values())
    ]
    assert 1.35 < word_counts[0] / word_counts[1] < 1.65


def test_cli_writes_report(spark, small_corpus, tmp_path):
    main(["benchmark_contamination", small_corpus, f"{tmp_path}/report"])
    n_documents = read_table(spark, small_corpus, "documents").count()
    assert spark.read.parquet(f"{tmp_path}/report").count() == n_documents
