"""Joins on a key that most rows share are split over several tasks."""

import pytest

from yieldlens.llm import line_dedup, simhash


@pytest.fixture
def small_partitions(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2000",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.files.maxPartitionBytes": "20000",
        "spark.sql.files.openCostInBytes": "20000",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_rows_of_a_common_line_are_split(spark, small_partitions):
    docs = spark.range(4000).selectExpr("id AS doc_id", "concat('all rights reserved\\nline ', id) AS text").repartition(8)
    out = line_dedup.drop_repeated_lines(docs)
    assert "skew=true" in final_plan(out)
    assert out.where("n_dropped = 1 and text = concat('line ', doc_id)").count() == 4000


def test_rows_of_a_common_text_are_split(spark, small_partitions):
    text = "CASE WHEN id % 20 = 0 THEN concat_ws(' ', id, id * 7, id * 11, id * 13) ELSE 'the same few words' END AS text"
    docs = spark.range(4000).selectExpr("id AS doc_id", text).repartition(8)
    out = simhash.near_duplicate_groups(docs)
    assert "skew=true" in final_plan(out)
    assert out.where("component_id = 1").count() >= 3800
