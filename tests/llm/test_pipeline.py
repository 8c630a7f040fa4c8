import pytest
from pyspark import TaskContext

import corpus_pipeline
from tests.llm.corpus import (
    collect_by_id,
    documents_from_texts,
    prose,
    normalize_rows,
    words,
)
from tests.support import crash_after_commits


def write_tables(spark, data_dir, documents, labels=(), benchmark=()) -> str:
    tables = {
        "documents": documents,
        "labels": spark.createDataFrame(list(labels), "doc_id bigint, quality int"),
        "benchmark": spark.createDataFrame(
            list(benchmark), "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_drops_exactly_the_expected_documents(spark, tmp_path):
    item = prose(24, "item")
    clean_texts = [prose(120, n) for n in range(40)]
    # Add synthetic low-quality texts, an exact duplicate, a near duplicate and a contaminated text.
    texts = clean_texts + ["!! ".join(words(60, -n)).upper() for n in range(20)]
    texts += [clean_texts[0].replace(" ", "\n "), f"{clean_texts[1]} The end."]
    texts += [f"{prose(80, 'host')} {item} More."]
    labels = [(n, int(n < 40)) for n in range(55)]
    data_dir = write_tables(
        spark, tmp_path, documents_from_texts(spark, texts), labels, [(1, item)]
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [range(40, 60), [60], [61], [62]]
    ):
        stage(spark, docs_df, data_dir).write.parquet(str(tmp_path / name))
        output_df = spark.read.parquet(str(tmp_path / name))
        assert output_df.columns == docs_df.columns
        assert normalize_rows(output_df) == normalize_rows(
            r for r in docs_df.collect() if r.doc_id not in dropped_ids
        )
        docs_df = output_df
    assert sorted(collect_by_id(corpus_pipeline.run(spark, data_dir))) == list(
        range(40)
    )


@pytest.mark.parametrize(
    "table, ids", [("odd", [None, 1, 3, 4, 5, 6, 6, 8, -9, 2**62]), ("empty", [])]
)
def test_pipeline_handles_edge_case_rows_and_empty_tables(
    spark, request, tmp_path, table, ids
):
    data_dir = write_tables(spark, tmp_path, request.getfixturevalue(table))
    packed_df = corpus_pipeline.run(spark, data_dir).where("piece = 0").select("doc_id")
    assert normalize_rows(packed_df) == normalize_rows((n,) for n in ids)


def test_interrupted_run_resumes_after_last_committed_stage(spark, tmp_path):
    texts = [prose(30, n % 10) for n in range(30)]
    data_dir = write_tables(
        spark, tmp_path, documents_from_texts(spark, texts), benchmark=[(1, texts[9])]
    )
    output_dir = str(tmp_path / "stages")
    for num_commits in (0, 2):
        with crash_after_commits(num_commits):
            corpus_pipeline.run_resumable(spark, data_dir, output_dir)

    report = corpus_pipeline.run_resumable(spark, data_dir, output_dir)
    result_path = report.pop("result")
    assert list(report.items()) == list(
        zip([*dict(corpus_pipeline.STAGES)][2:], [10, 9, 9])
    )
    assert sorted(collect_by_id(spark.read.parquet(result_path))) == list(range(9))
    assert corpus_pipeline.run_resumable(spark, data_dir, output_dir) == {
        "result": result_path
    }


def test_task_retries_do_not_affect_results(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    def inject_task_failures(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    docs_df = documents_from_texts(
        spark, [prose(30, n % 10) for n in range(30)]
    ).select("doc_id", "text")
    deduplicated_df = corpus_pipeline.remove_exact_copies(
        spark, inject_task_failures(docs_df), str(tmp_path)
    )
    packed_df = corpus_pipeline.pack(spark, deduplicated_df, str(tmp_path))
    assert sorted(row.doc_id for row in packed_df.collect()) == list(range(10))
