import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.helpers import bag, stop
from tests.llm.corpora import documents
from viewtally.llm.stages import run_stages


def keep_even(_spark, docs, _corpus):
    return docs.filter("doc_id % 2 = 0")


def keep_none(_spark, docs, _corpus):
    return docs.filter("false")


def fail_while_writing(_spark, docs, _corpus):
    return docs.withColumn("text", raise_error("stopped").cast("string"))


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    documents(spark, enumerate("abcde")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def test_failed_job_resumes_after_last_completed_stage(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "out[1]")
    with pytest.raises(PySparkException, match="stopped"):
        run_stages(
            spark,
            [("first", keep_even), ("second", fail_while_writing)],
            corpus,
            output_dir,
        )

    report_df = run_stages(
        spark, [("first", stop), ("second", keep_none)], corpus, output_dir
    )

    assert report_df.drop("table").collect() == [
        ("first", 5, 3, True),
        ("second", 3, 0, False),
    ]


def test_rejects_output_directory_of_another_job(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "out")
    (completed_stage,) = run_stages(
        spark, [("first", keep_even)], corpus, output_dir
    ).collect()

    for stage_name, input_dir in (("other", corpus), ("first", f"{corpus}/other")):
        with pytest.raises(FileExistsError):
            run_stages(spark, [(stage_name, keep_none)], input_dir, output_dir)

    assert bag(spark.read.parquet(completed_stage.table), "text") == bag("ace")
