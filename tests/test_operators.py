"""Test the generic operators against brute-force implementations on multi-partition inputs."""

import itertools
import random
import time
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import executed_plan, create_df, values
from tidewharf.operators import graphs, groups, joins, numbering
from tidewharf.operators.dispatch import DeliverySettings, Response, dispatch
from tidewharf.operators.quantiles import compute_discrete_quantiles
from tidewharf.operators.runs import run_length_encode
from tidewharf.operators.sessions import with_session_start
from tidewharf.session import session_settings

AUTO_BROADCAST_DISABLED = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def many_tasks(spark):
    """Disable AQE coalescing, which merges small inputs and hides partition boundary bugs."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def max_partition_fraction(df) -> float:
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_add_row_numbers_orders_rows_with_nulls_first(spark):
    words = random.Random(1).choices([None, "", "a", "B", "é", "￿", "😀"], k=500)
    numbered_df, row_count = numbering.add_row_numbers(
        create_df(spark, "word string", words), ["word"], "nbr"
    )
    sorted_words = sorted(words, key=lambda word: (word is not None, word))
    assert values(numbered_df, "nbr", "word") == list(enumerate(sorted_words, 1))
    assert row_count == 500


def test_add_row_numbers_distributes_duplicates_across_partitions(spark):
    duplicates_df = spark.range(8000, numPartitions=8).select(
        F.lit("same").alias("word")
    )
    numbered_df, _ = numbering.add_row_numbers(duplicates_df, ["word"], "nbr")
    assert values(numbered_df, "nbr") == list(range(1, 8001))
    assert max_partition_fraction(numbered_df) < 0.3


def test_add_preceding_max_matches_brute_force(spark):
    rng = random.Random(2)
    amounts = [None] * 40 + [
        rng.choice([None, rng.randint(-99, i)]) for i in range(160)
    ]
    df = create_df(spark, "place int, amount bigint", enumerate(amounts))
    prefixes = [
        [a for a in amounts[:position] if a is not None]
        for position in range(len(amounts))
    ]
    result_df, row_count = numbering.add_preceding_max(
        df, ["place"], "amount", "earlier"
    )
    expected = [max(prefix, default=None) for prefix in prefixes]
    assert (values(result_df, "place", "earlier"), row_count) == (
        list(enumerate(expected)),
        200,
    )


@pytest.mark.parametrize("row_count, tiles", [(1, 1), (3, 5), (34, 2), (100, 7)])
def test_tile_number_matches_ntile(spark, row_count, tiles):
    df = spark.range(1, row_count + 1).select(
        numbering.tile_number(F.col("id"), row_count, tiles),
        F.ntile(tiles).over(Window.orderBy("id")),
    )
    assert all(actual == expected for actual, expected in df.collect())


def test_batch_number_rejects_zero_batch_size(spark):
    with pytest.raises(ValueError):
        numbering.batch_number(F.lit(1), 0)


def test_join_dimension_enables_skew_join_optimisation_unlike_plain_join(spark):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id, 7) AS key", "id"
    )
    dimension_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    settings = {
        **AUTO_BROADCAST_DISABLED,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    def get_aggregation_plan(joined_df) -> str:
        return executed_plan(joined_df.groupBy("key").agg(F.sum("id"), F.sum("count")))

    with session_settings(spark, settings):
        assert "skew=true" in get_aggregation_plan(
            joins.join_dimension(fact_df, dimension_df, "key")
        )
        assert "skew=true" not in get_aggregation_plan(
            fact_df.join(dimension_df, "key", "left")
        )


def test_join_dimension_preserves_join_semantics(spark):
    fact_df = create_df(spark, "key bigint", [None, 1, 1, 2])
    dimension_df = create_df(
        spark, "key int, name string", [(None, "null"), (1, "one")]
    )
    expected = [(None, None), (1, "one"), (1, "one"), (2, None)]
    assert values(joins.join_dimension(fact_df, dimension_df, "key")) == expected
    assert values(joins.join_dimension(fact_df, dimension_df, "key", "left_anti")) == [
        None,
        2,
    ]


def test_only_small_tables_are_broadcast(spark):
    fact_df = spark.range(1000)
    dimension_df = spark.range(11)
    with session_settings(spark, AUTO_BROADCAST_DISABLED):
        for limit, is_broadcast in ((11, True), (10, False)):
            joined_df = fact_df.join(
                joins.broadcast_if_small(dimension_df, limit=limit), "id"
            )
            assert ("Broadcast" in executed_plan(joined_df)) == is_broadcast


def test_latest_per_key_takes_all_values_from_one_row(spark):
    df = create_df(
        spark,
        "key int, at int, value string",
        [(1, 1, "old"), (1, 2, None), (2, 1, "x")],
    )
    assert values(groups.latest_per_key(df, ["key"], ["at"])) == [
        (1, 2, None),
        (2, 1, "x"),
    ]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, monkeypatch, limit):
    monkeypatch.setattr(groups, "SURVIVORS_PER_TASK", 100)
    df = spark.range(4000).selectExpr("id >= 1000 AS is_large", "id")
    top_n_df = groups.top_n_per_group(df, ["is_large"], ["id"], limit, "place")
    expected = [(False, i, i + 1) for i in range(min(limit, 1000))]
    expected += [(True, 1000 + i, i + 1) for i in range(limit)]
    assert values(top_n_df) == expected


def test_replicate_rows_distributes_copies_across_partitions(spark):
    counts = {"one": 1, "block": 10, "more": 11, "hot": 5003}
    df = create_df(spark, "name string, copies bigint", counts.items())
    replicated_df = groups.replicate_rows(df, "copies", per_block=10)
    assert Counter(values(replicated_df)) == counts
    assert max_partition_fraction(replicated_df) < 0.25


@pytest.mark.parametrize("hot_rows", [10_000, 20])
def test_run_length_encode_with_and_without_hot_key_splitting(spark, hot_rows):
    rng = random.Random(3)
    states = {
        "steady": ["x"] * 150,
        "busy": rng.choices(["x", "y", None], weights=[6, 1, 1], k=300),
        "quiet": [None, None, "x", None],
    }
    expected = []
    for key in sorted(states):
        lengths = [len(list(run)) for _, run in itertools.groupby(states[key])]
        starts = [0, *itertools.accumulate(lengths)][:-1]
        expected += zip(
            itertools.repeat(key),
            itertools.count(1),
            lengths,
            starts,
            starts[1:] + [None],
        )
    rows = [
        (key, position, state)
        for key in states
        for position, state in enumerate(states[key])
    ]
    rows = create_df(
        spark, "key string, at int, value string", rng.sample(rows, len(rows))
    )
    runs_df = run_length_encode(rows, "key", ["at"], "value", hot_rows)
    assert (
        values(runs_df, "key", "run_nbr", "row_count", "start.at", "next_start.at")
        == expected
    )


def test_new_session_starts_only_when_gap_is_exceeded(spark):
    gap = timedelta(minutes=10)
    epsilon = timedelta(microseconds=1)
    intervals = random.Random(4).choices(
        [0 * gap, epsilon, gap / 3, gap, gap + epsilon, 5 * gap], k=300
    )
    timestamps = list(itertools.accumulate(intervals, initial=datetime(1969, 12, 31)))
    expected = [(timestamps[0], timestamps[0])]
    for timestamp, interval in zip(timestamps[1:], intervals):
        expected.append((timestamp, timestamp if interval > gap else expected[-1][1]))
    df = create_df(spark, "at timestamp_ntz", timestamps)
    assert values(with_session_start(df, "at", gap, "start")) == expected


def test_discrete_quantiles(spark):
    rows = [("ten", days) for days in range(1, 11)] + [
        ("odd", days) for days in (5, 5, 8)
    ]
    quantiles_df = compute_discrete_quantiles(
        create_df(spark, "key string, days int", rows),
        ["key"],
        "days",
        {"median": 50, "p90": 90},
    )
    assert values(quantiles_df) == [("odd", 3, 6.0, 5, 8), ("ten", 10, 5.5, 5, 9)]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(150)] + [
        (-1, node) for node in range(200, 300)
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(100)]
    component_by_node = {node: frozenset([node]) for edge in edges for node in edge}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node |= dict.fromkeys(merged, merged)

    edges_df = create_df(spark, "src bigint, dst bigint", rng.sample(edges, len(edges)))
    labels_df = graphs.connected_components(edges_df, edges_in_memory=16)
    actual = values(
        labels_df.groupBy("component").agg(F.collect_list("node").alias("nodes")),
        "nodes",
    )
    assert sorted(map(sorted, actual)) == sorted(
        map(sorted, set(component_by_node.values()))
    )


def test_breadth_first_search_picks_smallest_parent_on_shortest_path(spark):
    edges = [(5, 3), (9, 3), (3, 1), (1, 4), (9, 4), (4, 5), (4, 4), (1, 7), (8, 5)]
    visited_df = graphs.breadth_first_search(
        create_df(spark, "src bigint, dst bigint", edges),
        create_df(spark, "node bigint", [5, 9]),
    )
    assert values(visited_df) == [
        (1, 2, 3),
        (3, 1, 5),
        (4, 1, 9),
        (5, 0, None),
        (7, 3, 1),
        (9, 0, None),
    ]


def test_follow_pointers_resolves_chains_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 65)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 101), (105, 104)]
    resolved_df = graphs.follow_pointers(
        create_df(spark, "node int, target int", chain + cycles)
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert values(resolved_df) == expected


def test_dispatch_retries_only_transient_failures(spark):
    def sender(request):
        status = request.context[request.attempt - 1]
        if status is None:
            raise TimeoutError("no answer")
        return Response(status, f"{request.url}/{request.key}")

    statuses_by_key = {
        "a": [200],
        "b": [400],
        "c": [401, None, 200],
        "d": [503, 429, None],
    }
    schema = "request_key string, request_json string, context array<int>"
    requests_df = create_df(
        spark,
        schema,
        [(key, "{}", statuses) for key, statuses in statuses_by_key.items()],
    )
    responses_df = dispatch(
        requests_df,
        DeliverySettings(sender, "crm", max_parallel=2, retry_pauses=(0, 0)),
    )
    assert values(responses_df.drop("request_json")) == [
        ("a", 1, 200, "crm/a"),
        ("b", 1, 400, "crm/b"),
        ("c", 3, 200, "crm/c"),
        ("d", 3, None, '{"exception": "no answer"}'),
    ]


def test_dispatch_respects_concurrency_limit_and_pauses_between_batches(spark):
    def sender(request):
        start_time = time.time()
        time.sleep(0.02)
        return Response(200, f"{start_time} {time.time()}")

    requests_df = spark.range(24).selectExpr(
        "string(id) AS request_key",
        "'{}' AS request_json",
        "id DIV 12 AS batch_nbr",
        "id AS position",
        "int(id % 2) AS lane",
    )
    responses_df = dispatch(
        requests_df, DeliverySettings(sender, max_parallel=2, batch_pause=0.3)
    )
    response_rows = values(responses_df, "int(request_key)", "response_json")
    spans = [tuple(map(float, body.split())) for _, body in response_rows]
    assert (
        max(
            sum(start <= timestamp < end for start, end in spans)
            for timestamp, _ in spans
        )
        <= 2
    )
    assert spans[12][0] - spans[10][1] >= 0.3 and spans[13][0] - spans[11][1] >= 0.3
