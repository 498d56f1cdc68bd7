import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, spark_partition_id

from plaudit.plans.ordered import (
    MovingAggregate,
    in_order,
    running_count,
    running_max,
    running_sum,
)
from plaudit.plans.shapes import SLICE_ROWS_CONF
from tests.builders import session_conf, values
from tests.comparison import assert_same_rows


def make_skewed_df(spark, num_rows):
    """Build rows where half share one key, a sixth have a null key, and most tie on ``time``."""
    return spark.range(num_rows).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 'busy' WHEN id % 3 > 0 THEN concat('é', id % 7) END AS key",
        "timestamp_micros(if(id % 5 = 0, xxhash64(id) % 1000000000, 7)) AS time",
        "xxhash64(id, 1) AS tiebreak",
        "id % 11 - 5 AS value",
        "if(id % 13 = 0, id, NULL) AS rare",
    )


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(("slice_rows", "partitions"), [(2, 40), (50, 4), (10_000, 4)])
def test_results_match_window_functions_for_any_slice_size(
    spark, keys, slice_rows, partitions
):
    df = make_skewed_df(spark, 400)
    window = Window.partitionBy(*keys).orderBy("time", "tiebreak")
    expected = df.withColumns(
        {
            "number": count("*").over(window),
            "total": F.sum("value").over(window),
            "peak": F.max("rare").over(window),
            "mean": avg("value").over(window.rowsBetween(-14, 0)),
            "before": first("value").over(window.rowsBetween(-1, 0)),
        }
    )
    conf = {
        SLICE_ROWS_CONF: str(slice_rows),
        "spark.sql.shuffle.partitions": str(partitions),
    }
    with session_conf(spark, conf):
        actual = in_order(
            df,
            keys,
            ["time", "tiebreak"],
            number=running_count(),
            total=running_sum(col("value")),
            peak=running_max(col("rare")),
            mean=MovingAggregate(avg("value"), 15),
            before=MovingAggregate(first("value"), 2),
        )
        assert_same_rows(actual, expected)


def test_skewed_key_is_split_across_partitions(spark):
    conf = {
        SLICE_ROWS_CONF: "200",
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf):
        df = make_skewed_df(spark, 20_000)
        numbered_df = in_order(
            df, ["key"], ["time", "tiebreak"], number=running_count()
        )
        counts_df = numbered_df.groupBy(spark_partition_id()).agg(
            count("number").alias("rows")
        )
        assert max(values(counts_df, "rows")) < 20_000 / 5


def test_running_count_scales_to_thousands_of_slices(spark):
    df = make_skewed_df(spark, 20_000)
    row_number = count("*").over(Window.partitionBy("key").orderBy("time", "tiebreak"))
    expected = df.withColumn("number", row_number).toArrow()
    with session_conf(
        spark, {SLICE_ROWS_CONF: "2", "spark.sql.shuffle.partitions": "5000"}
    ):
        actual = in_order(df, ["key"], ["time", "tiebreak"], number=running_count())
        assert_same_rows(actual, expected)
