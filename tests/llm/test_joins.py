import pytest
from pyspark.sql.functions import spark_partition_id

from plaudit.llm import joins
from tests.builders import session_conf, values
from tests.comparison import assert_same_rows

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_plain_join_and_distributes_hot_key(spark, how):
    skewed_df = spark.range(6_000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id AS doc_id"
    )
    lookup_df = spark.range(5_000).selectExpr("id AS key", "-id AS value")
    with session_conf(spark, SHUFFLE_JOIN_CONF):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], how)
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", how))
        assert (
            max(values(joined_df.groupBy(spark_partition_id()).count(), "count")) < 800
        )


@pytest.mark.parametrize(
    ("most", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_anti_join_avoids_sort_and_preserves_columns(
    spark, monkeypatch, capsys, most, join
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    docs_df = spark.range(1, 6).selectExpr(
        "'other' AS listed", "id AS doc_id", "0 AS docs"
    )
    unmatched_df = joins.anti_join_by_id(docs_df, spark.range(3).toDF("doc_id"))
    unmatched_df.explain()
    plan = capsys.readouterr().out
    assert join in plan and "Sort" not in plan
    assert unmatched_df.columns == docs_df.columns
    assert sorted(values(unmatched_df, "doc_id")) == [3, 4, 5]


@pytest.mark.parametrize(
    ("most", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_semi_join_broadcasts_ids_only_within_threshold(
    spark, monkeypatch, capsys, most, join
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", most)
    matched_df = joins.semi_join_by_id(
        spark.range(1, 9).toDF("doc_id"), spark.range(3).toDF("doc_id")
    )
    matched_df.explain()
    assert join in capsys.readouterr().out
    assert sorted(values(matched_df, "doc_id")) == [1, 2]
