"""Test connected components, distances and Markov chains against brute-force implementations."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from stampbook.analytics.cards import status_recovery_odds
from stampbook.operators import graph
from stampbook.operators.graph import connected_components, find_nearest_origins
from stampbook.sinks.work import materialize
from tests.support import collect_sorted_rows, run_sql

# Too large for a double to represent every ID exactly, so any float conversion is detected.
LARGE_ID_OFFSET = 2**60


@pytest.fixture(scope="module")
def memberships() -> list[tuple[int, str]]:
    """Build a graph with a long chain of shuffled IDs, a hub with attached chains, a ring and small random groups."""
    rng = random.Random(6)
    ids = [
        rng.choice([-1, 1]) * (LARGE_ID_OFFSET + n)
        for n in rng.sample(range(5000), 1200)
    ]
    chain = ids[:300]
    hub = ids[300:700]
    ring = ids[700:709]
    remaining = ids[709:]
    rows = [
        (node, f"chain {n + offset}")
        for n, node in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(node, "hub") for node in hub[::8]]
    rows += [
        (node, f"spoke {n // 8} {n % 8 + offset}")
        for n, node in enumerate(hub)
        for offset in (0, 1)
    ]
    rows += [
        (node, f"ring {(n + offset) % len(ring)}")
        for n, node in enumerate(ring)
        for offset in (0, 1)
    ]
    rows += [(rng.choice(remaining), f"group {rng.randrange(400)}") for _ in range(500)]
    return list(dict.fromkeys(rows))


def search(
    memberships: list[tuple[int, str]], origins: list[int]
) -> dict[int, tuple[int, int]]:
    """Return the hop count and nearest origin of every reachable node, using breadth-first search."""
    nodes_by_link = defaultdict(set)
    links_by_node = defaultdict(set)
    for node, link in memberships:
        nodes_by_link[link].add(node)
        links_by_node[node].add(link)
    visited = {node: (0, node) for node in sorted(origins)}
    queue = list(visited)
    for node in queue:
        for neighbour in (
            set().union(*(nodes_by_link[link] for link in links_by_node[node]))
            - visited.keys()
        ):
            visited[neighbour] = (visited[node][0] + 1, visited[node][1])
            queue.append(neighbour)
    return visited


@pytest.mark.parametrize(
    "task_rows", [10_000, 200], ids=["in one pass", "by contraction"]
)
def test_connected_components_match_bfs(spark, memberships, task_rows):
    expected = {}
    for node, _ in memberships:
        if node not in expected:
            component = search(memberships, [node])
            expected.update(
                {
                    member: (member, min(component), len(component))
                    for member in component
                }
            )
    result = connected_components(
        spark.createDataFrame(memberships, "node long, link string"), task_rows
    )
    assert collect_sorted_rows(result) == sorted(
        row for row in expected.values() if row[2] > 1
    )


@pytest.mark.parametrize(
    "task_rows", [10_000, 700], ids=["all in tasks", "hub by joins"]
)
def test_nearest_origins_match_bfs(spark, memberships, task_rows):
    first_node_by_link = {link: node for node, link in reversed(memberships)}
    origins = [
        first_node_by_link[link]
        for link in ("chain 0", "chain 101", "spoke 3 8", "spoke 9 8", "ring 0")
    ] + [5]
    origins += [node for node, _ in memberships[-20:]]
    result = find_nearest_origins(
        spark.createDataFrame(memberships, "node long, link string"),
        spark.createDataFrame([(node,) for node in set(origins)], "node long"),
        task_rows,
    )
    assert collect_sorted_rows(result) == sorted(
        (node, *route) for node, route in search(memberships, origins).items()
    )


def test_each_hop_on_long_chain_materializes_only_the_frontier(spark, monkeypatch):
    def materialize_spy(df, *args):
        materialized_df = materialize(df, *args)
        row_counts.append(
            sum(
                pq.read_metadata(file).num_rows for file in materialized_df.inputFiles()
            )
        )
        return materialized_df

    row_counts, chain_length = [], 25
    monkeypatch.setattr(graph, "materialize", materialize_spy)
    chain_df = spark.range(chain_length).selectExpr(
        "id AS node", "explode(array(string(id), string(id + 1))) AS link"
    )
    result = find_nearest_origins(chain_df, spark.range(1).toDF("node"), task_rows=10)
    assert collect_sorted_rows(result) == [
        (node, node, 0) for node in range(chain_length)
    ]
    assert max(row_counts[-2 * chain_length - 1 : -1]) == 2


def test_handles_empty_graph(spark):
    empty_df = spark.createDataFrame([], "node long, link string")
    assert connected_components(empty_df).isEmpty()
    assert collect_sorted_rows(
        find_nearest_origins(empty_df, spark.createDataFrame([(7,)], "node long"))
    ) == [(7, 0, 7)]


@pytest.mark.parametrize("folder", ["tangled", "small"])
def test_recovery_odds_match_fixed_point_iteration(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    statement = """
        SELECT loyalty_plan_id, to_status_id, status_type = 'Success',
               lead(to_status_id) OVER (PARTITION BY user_id, loyalty_plan_id ORDER BY event_date_time, event_id)
        FROM (SELECT DISTINCT * FROM fact_loyalty_card_status_change) LEFT JOIN status_lookup ON code = to_status_id
        WHERE user_id IS NOT NULL AND loyalty_plan_id IS NOT NULL AND to_status_id IS NOT NULL
    """
    transitions = collect_sorted_rows(run_sql(statement, source_dir))
    status_counts = Counter(transition[:2] for transition in transitions)
    probs = Counter()
    for _ in range(500):
        prev_probs, probs = probs, Counter()
        for plan, status, is_success, next_status in transitions:
            probs[plan, status] += (
                1 if is_success else prev_probs[plan, next_status]
            ) / status_counts[plan, status]

    result = collect_sorted_rows(status_recovery_odds(spark, source_dir))
    assert {row[:2]: row[2] for row in result} == status_counts
    for plan, status, _, probability in result:
        assert probability == pytest.approx(probs[plan, status], rel=1e-9, abs=0)
