"""Compare graph algorithms with brute-force references on sample data, hubs, self-loops and long chains."""

import random
from collections import Counter, defaultdict

import pytest

from ledgerloom.graph import components, diffusion
from tests.support import (
    make_fact,
    make_facts_df,
    add_fact_keys,
    collect_sorted_rows,
    run_sql,
)


def ends(row):
    return row["origin_account_id"], row["destination_account_id"]


def filter_transfers(payments):
    return [row for row in payments if row["transaction_type"] == "TRANSFER"]


def reference_nearest_sources(sources, payments):
    neighbours = defaultdict(set)
    for src, dst in map(ends, filter_transfers(payments)):
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    nearest = {source: (0, source) for source in sorted(sources)}
    queue = list(nearest)
    for account in queue:
        hops, source = nearest[account]
        for dst in neighbours[account] - nearest.keys():
            nearest[dst] = (hops + 1, source)
            queue.append(dst)
    return nearest


def reference_connected_components(payments):
    transfers, result = filter_transfers(payments), []
    while transfers:
        members = reference_nearest_sources([ends(transfers[0])[0]], transfers)
        component_edges = [row for row in transfers if ends(row)[0] in members]
        transfers = [row for row in transfers if ends(row)[0] not in members]
        fraud_count = sum(row["isfraud"] == 1 for row in component_edges)
        result.append(
            (
                min(members),
                len(members),
                len(component_edges),
                sum(row["amount"] for row in component_edges),
                fraud_count,
            )
        )
    return sorted(result)


def reference_distances(payments):
    sources = {
        account for row in payments if row["isfraud"] == 1 for account in ends(row)
    }
    return sorted(
        (account, *label)
        for account, label in reference_nearest_sources(sources, payments).items()
    )


def reference_earliest_arrivals(payments):
    arrivals, changed = {}, True
    while changed:
        changed = False
        for row in filter_transfers(payments):
            (sender, receiver), step = ends(row), row["step"]
            if (
                row["isfraud"] == 1 or arrivals.get(sender, step + 1) <= step
            ) and step < arrivals.get(receiver, step + 1):
                arrivals[receiver], changed = step, True
    return sorted(arrivals.items())


def reference_days_to_return(payments):
    out_edges, result = defaultdict(list), []
    transfers = [
        row
        for row in filter_transfers(add_fact_keys(payments))
        if len(set(ends(row))) == 2
    ]
    for row in transfers:
        out_edges[row["origin_account_id"]].append(
            (row["destination_account_id"], row["step"])
        )
    for row in transfers:
        visited, queue = set(), [(row["destination_account_id"], row["step"])]
        for account, arrival_step in queue:
            next_hops = {
                (dst, step)
                for dst, step in out_edges[account]
                if arrival_step <= step <= row["step"] + 30
            } - visited
            visited |= next_hops
            queue += next_hops
        if return_steps := [
            step for account, step in visited if account == row["origin_account_id"]
        ]:
            result.append((row["transaction_sk"], min(return_steps) - row["step"]))
    return result


def reference_page_rank(payments):
    accounts = {account for row in payments for account in ends(row)}
    edges = [
        (*ends(row), float(row["amount"])) for row in payments if row["amount"] > 0
    ]
    out_weight = Counter()
    for sender, _, amount in edges:
        out_weight[sender] += amount
    rank = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(20):
        dangling_mass = sum(rank[account] for account in accounts - out_weight.keys())
        next_rank = dict.fromkeys(
            accounts, (0.15 + 0.85 * dangling_mass) / len(accounts)
        )
        for sender, receiver, amount in edges:
            next_rank[receiver] += 0.85 * rank[sender] * amount / out_weight[sender]
        rank = next_rank
    return rank


@pytest.fixture(scope="module")
def sample(data_dir):
    return run_sql(data_dir, "FROM booked_payments").to_pylist()


@pytest.fixture(scope="module")
def tangle():
    """Build a synthetic graph with a long chain, a hub, a cycle, self-loops and random edges.

    The chain has 300 transfers, one of them out of time order, and a detour that rejoins it through the cycle.
    """
    rng = random.Random(3)
    chain = [
        make_fact(
            f"n{n}", f"n{n + 1}", step=0 if n == 250 else n // 3, isfraud=int(n == 0)
        )
        for n in range(300)
    ]
    hub = [make_fact(f"spoke{n}", "hub", amount=n % 3) for n in range(200)]
    cycle = [make_fact(f"c{n}", f"c{(n + 1) % 40}", step=50) for n in range(40)]
    detour = [make_fact("n30", "c0", step=50), make_fact("c20", "n200", step=50)]
    fraud_labels = [0] * 20 + [1, 2]
    random_edges = [
        make_fact(
            f"r{rng.randrange(120)}",
            f"r{rng.randrange(120)}",
            rng.randrange(9),
            isfraud=rng.choice(fraud_labels),
        )
        for _ in range(110)
    ]
    edge_cases = [
        make_fact("alone", "alone"),
        make_fact("x", "spoke7", type="DEBIT", amount=-1, isfraud=1),
    ]
    return [*chain, *hub, *cycle, *detour, *random_edges, *edge_cases]


@pytest.mark.usefixtures("as_if_large")
class TestSyntheticGraph:
    def test_connected_components_match_reference(self, tangle):
        assert collect_sorted_rows(
            components.find_transfer_networks(make_facts_df(tangle))
        ) == reference_connected_components(tangle)

    def test_pagerank_matches_reference(self, tangle):
        ranks = dict(
            collect_sorted_rows(
                diffusion.compute_account_pagerank(make_facts_df(tangle))
            )
        )
        assert ranks == pytest.approx(reference_page_rank(tangle), rel=1e-10, abs=0)
