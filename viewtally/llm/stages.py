"""Run pipeline stages with checkpoints so that an interrupted job can resume."""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from viewtally.llm.corpus import read_table
from viewtally.llm.scratch import write_table
from viewtally.storage.location import Location
from viewtally.storage.tables import create_local_df

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_REPORT_SCHEMA = (
    "stage STRING, rows_in BIGINT, rows_out BIGINT, reused BOOLEAN, table STRING"
)


def run_stages(
    spark: SparkSession, stages: Sequence[Stage], corpus_path: str, output_path: str
) -> DataFrame:
    """Run stages on the ``documents`` in ``corpus_path``, writing each result to ``output_path``.

    A stage is complete once its ``<stage>.done`` marker points to its table, and is then skipped.
    Each attempt writes a new table, so partial output from an interrupted attempt is neither read
    nor deleted. Returns each stage's row counts, whether it was ``reused``, and its ``table`` path.

    An output folder created for a different corpus or different stage names is rejected. Changes to
    the corpus data or a stage's logic are not detected, and require a new output folder.
    """
    folder = Location.resolve(spark, output_path)
    _claim_output_folder(
        folder,
        "\n".join(
            [Location.resolve(spark, corpus_path).uri, *(name for name, _ in stages)]
        ),
    )
    docs = read_table(spark, corpus_path, "documents")
    report = []
    for name, stage in stages:
        done_marker = folder / f"{name}.done"
        if not (reused := done_marker.exists()):
            attempt_location = folder / f"{name}-{uuid4().hex}"
            write_table(stage(spark, docs, corpus_path), attempt_location)
            done_marker.write_text(attempt_location.name)
        table_location = folder / done_marker.read_text()
        rows_in = docs.count()
        docs = spark.read.parquet(table_location.pattern)
        report.append((name, rows_in, docs.count(), reused, table_location.uri))
    return create_local_df(spark, _REPORT_SCHEMA, report)


def _claim_output_folder(folder: Location, job_signature: str) -> None:
    job_file = folder / "job.txt"
    if not job_file.exists():
        job_file.write_text(job_signature)
    elif job_file.read_text() != job_signature:
        raise FileExistsError(f"{folder} holds the results of another job.")
