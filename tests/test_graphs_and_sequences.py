from __future__ import annotations

import datetime
import random
from itertools import pairwise

from pyspark.sql import functions as F

from gazetile import schemas
from gazetile.analytics.movement import compute_flows, sessionize_visits
from gazetile.operators.graphs import (
    resolve_chain_ends,
    connected_components,
    resolve_lineages,
)
from gazetile.operators.sequences import with_previous, with_prefix_sum
from gazetile.operators.skew import (
    ROWS_PER_TASK,
    skew_aware_join,
    salted_join,
    with_group_aggregates,
)
from tests.support.compare import assert_rows_equal, collect_tuples
from tests.support.drawing import box, make_places_df
from tests.support.world import find_connected_components, group_by_key

START = datetime.datetime(2024, 3, 4, tzinfo=datetime.UTC)

# A long chain rooted at 0, a path into a cycle, a self-loop, and a dangling reference.
LINKS = {
    0: None,
    **{n: n - 1 for n in range(1, 40)},
    100: 101,
    101: 102,
    102: 103,
    103: 101,
    200: 200,
    300: 301,
    301: 999,
}


def test_resolves_lineages(spark, either_join):
    expected = [(n, list(range(n - 1, -1, -1)), "rooted") for n in range(40)] + [
        (100, [101, 102, 103], "cycle"),
        (101, [102, 103], "cycle"),
        (102, [103, 101], "cycle"),
        (103, [101, 102], "cycle"),
        (200, [], "cycle"),
        (300, [301], "dangling"),
        (301, [], "dangling"),
    ]
    assert_rows_equal(
        resolve_lineages(
            spark.createDataFrame(LINKS.items(), "id bigint, parent_id bigint")
        ),
        expected,
    )


def test_resolves_chain_ends(spark, either_join):
    cyclic_rows = [(n, None, None) for n in (100, 101, 102, 103, 200)]
    expected = (
        [(n, 0, n) for n in range(40)] + cyclic_rows + [(300, 999, 2), (301, 999, 1)]
    )
    assert_rows_equal(
        resolve_chain_ends(
            spark.createDataFrame(LINKS.items(), "id bigint, next bigint")
        ),
        expected,
    )


def test_connected_components_across_partitions_with_long_path_and_hub(
    spark, many_partitions
):
    rng = random.Random(13)
    edges = [*pairwise(range(-1500, 0)), *((1, n) for n in range(1, 1500))]
    edges += [
        (rng.randrange(2000, 5000), rng.randrange(2000, 5000)) for _ in range(1500)
    ]
    actual = group_by_key(
        row[::-1]
        for row in collect_tuples(
            connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
        )
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        spark.createDataFrame([], "a bigint, b bigint")
    ).isEmpty()


def test_with_previous_splits_hot_key_and_lags_across_partitions(
    spark, many_partitions
):
    lagged = with_previous(
        spark.range(3000).selectExpr("if(id < 2000, 0, id % 50 + 1) AS key", "id"),
        "key",
        ["id"],
        [],
    )
    expected = [
        (n, n - 1 if 0 < n < 2000 else n - 50 if n >= 2050 else None)
        for n in range(3000)
    ]
    assert_rows_equal(lagged.selectExpr("id", "previous.id AS previous"), expected)
    assert lagged.groupBy("key", "slice").count().agg(F.max("count")).first()[0] < 600


def test_visits_and_flows_span_partitions(spark, many_partitions):
    def make_point_row(point_id: int) -> tuple:
        offset_seconds = 1800 * (point_id >= 100) + 1801 * (point_id >= 900)
        return (
            point_id,
            7,
            START + datetime.timedelta(seconds=offset_seconds),
            9.0 if point_id == 950 else 0.5 + (point_id >= 990),
            0.5,
        )

    points = spark.createDataFrame(
        map(make_point_row, range(1000)), schemas.INPUT_SCHEMAS["points"]
    )
    places = make_places_df(spark, [box(0, 0, 1, 1), box(1, 0, 2, 1)])
    visits = sessionize_visits(points, places).select(
        "first_point_id", "locality_id", "n_points"
    )
    assert sorted(collect_tuples(visits)) == [
        (0, 0, 900),
        (900, 0, 50),
        (951, 0, 39),
        (990, 1, 10),
    ]
    assert collect_tuples(compute_flows(points, places, "locality")) == [
        (0, 1, 1, 1, 0)
    ]


def test_salting_distributes_hot_and_null_keys_without_changing_join_results(
    spark, without_broadcasts, many_partitions
):
    facts = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS key"
    )
    names = spark.range(1000).selectExpr("id AS key", "string(id) AS name")
    for how in ("inner", "left", "semi", "anti"):
        joined = skew_aware_join(facts, names, "key", how)
        assert_rows_equal(
            joined,
            collect_tuples(facts.join(names, "key", how).select(*joined.columns)),
        )
    partition_sizes = (
        salted_join(facts, names, "key", "left").groupBy(F.spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 800


def test_salting_distributes_identical_rows_across_partitions(
    spark, without_broadcasts, many_partitions
):
    duplicates = spark.range(3200, numPartitions=32).select(F.lit(7).alias("key"))
    joined = salted_join(duplicates, spark.range(10).toDF("key"), "key")
    partition_sizes = [
        size
        for _, size in collect_tuples(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 3200 and max(partition_sizes) <= 1000


def test_adds_group_aggregates_to_each_row(spark, either_join):
    with_counts = with_group_aggregates(
        spark.range(600).selectExpr("id", "least(id, 400) AS key"),
        "key",
        n=F.count("*"),
    )
    assert_rows_equal(
        with_counts.select("id", "n"), [(n, 1 if n < 400 else 200) for n in range(600)]
    )


def test_salting_splits_any_number_of_hot_keys(spark, without_broadcasts):
    spark.conf.set(ROWS_PER_TASK, "2")
    facts = spark.range(360_000).withColumn("key", F.col("id") % 12_000)
    joined = salted_join(facts, spark.range(12_000).toDF("key"), "key", keep_lane=True)
    by_key = joined.groupBy("key").agg(
        F.count("*").alias("n_rows"), (F.count_distinct("_lane") > 1).alias("split")
    )
    assert collect_tuples(by_key.groupBy("n_rows", "split").count()) == [
        (30, True, 12_000)
    ]


def test_prefix_sum_spans_partitions(spark, many_partitions):
    totals = with_prefix_sum(spark.range(1000), [F.desc("id")], F.col("id"), "before")
    assert_rows_equal(totals, [(n, sum(range(n + 1, 1000))) for n in range(1000)])
