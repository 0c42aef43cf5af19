import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline


def test_each_stage_filters_expected_documents_when_resumed_after_interruption(
    spark, small_dir, tmp_path, monkeypatch
):
    documents, labels, benchmark = (
        pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    high_quality_ids = {row["doc_id"] for row in labels.to_pylist() if row["quality"]}
    long_texts = [
        row["text"]
        for row in documents.to_pylist()
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    ]
    # Build synthetic documents from high-quality texts, reversing the word order so they do not duplicate the sample.
    copied, edited, contaminated, repeated = (
        " ".join(reversed(text.split(" "))) for text in sorted(set(long_texts))[:4]
    )
    synthetic_docs = [
        (1000, copied),
        (1001, copied),
        (1002, edited),
        (1003, f"{edited} The end."),
        (1005, None),
        (1006, ""),
    ]
    synthetic_docs += [
        (1004, f"{contaminated} {benchmark['text'][0]}"),
        (1007, repeated),
        (1007, repeated),
        (None, copied),
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in synthetic_docs]
    documents = pa.concat_tables(
        [documents, pa.Table.from_pylist(rows, documents.schema)]
    )
    documents = documents.append_column("kept", documents["lang"])
    for name, table in (
        ("documents", documents),
        ("labels", labels),
        ("benchmark", benchmark),
    ):
        pq.write_table(table, tmp_path / f"{name}.parquet")

    def raise_interrupt(*_):
        raise InterruptedError

    original_batch_size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(corpus_pipeline, "find_benchmark_leaks", raise_interrupt)
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    monkeypatch.setattr(corpus_pipeline, "score_quality", raise_interrupt)
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    assert (
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
        == original_batch_size
    )
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        output.column_names == documents.column_names for output in stage_outputs
    )
    ids_by_stage = [sorted(output["doc_id"].to_pylist()) for output in stage_outputs]
    assert [
        [doc_id for doc_id in stage_ids if doc_id >= 1000] for stage_ids in ids_by_stage
    ] == [
        [1000, 1001, 1002, 1003, 1004, 1007, 1007],
        [1001, 1002, 1003, 1004, 1007],
        [1001, 1002, 1004, 1007],
        [1001, 1002, 1007],
    ]
    assert high_quality_ids <= set(ids_by_stage[0])
    assert (
        sorted(row.doc_id for row in packed_df.collect() if row.start == 0)
        == ids_by_stage[-1]
    )


def test_empty_tables_pass_through_every_stage(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
