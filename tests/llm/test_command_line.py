from storeloss.llm.__main__ import main


def test_corpus_job_writes_parquet_output(
    spark, supplied, documents, tmp_path, monkeypatch
):
    monkeypatch.setattr("storeloss.command_line.build_session", lambda _: spark)
    main(["find_licenses", supplied, "--result", f"{tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(documents)
