import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfmargin.llm.base.stages import compute_files_digest, run_stages
from shelfmargin.llm.base.steps import store


def test_resumes_after_last_completed_stage_unless_input_changed(spark, warehouse):
    started_stages = []

    def make_stage(name, expr):
        def apply(spark, docs, data_dir):
            started_stages.append(name)
            return store(docs).select(expr.cast("long").alias("id"))

        return name, apply

    def run_pipeline(version, first_id, scale_expr):
        started_stages.clear()
        stages = [make_stage("add", F.col("id") + 1), make_stage("scale", scale_expr)]
        docs = spark.range(first_id, first_id + 1, numPartitions=1)
        return (
            run_stages(stages, docs, "", warehouse, version).collect(),
            started_stages,
        )

    times_ten = F.col("id") * 10
    with pytest.raises(PySparkException, match="cut off"):
        run_pipeline("one", 1, F.raise_error("cut off"))
    assert run_pipeline("one", 1, times_ten) == ([(20,)], ["scale"])
    assert run_pipeline("one", 1, times_ten) == ([(20,)], [])
    with pytest.raises(PySparkException, match="cut off"):
        run_pipeline("two", 2, F.raise_error("cut off"))
    assert started_stages == ["add", "scale"]
    assert run_pipeline("two", 2, times_ten) == ([(30,)], ["scale"])


def test_files_digest_changes_when_files_are_appended(spark, tmp_path):
    table_path, digests = str(tmp_path / "table"), []
    for _ in range(2):
        spark.range(3, numPartitions=1).write.mode("append").parquet(table_path)
        digests.append(compute_files_digest(spark.read.parquet(table_path)))
    assert (
        digests[0] != digests[1] == compute_files_digest(spark.read.parquet(table_path))
    )
