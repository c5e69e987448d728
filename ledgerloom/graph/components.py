"""Connected components of the account graph, with payments as edges.

Components are found by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", 2020). In each iteration, every node merges into the neighbour with the smallest hash.
The graph shrinks by a constant factor, so the iteration count is logarithmic even for a long chain.
High-degree nodes only appear as keys in a min aggregation or a salted join, which limits skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgerloom.functions.numeric import sum_money
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.skew import SkewedKey, join_skewed
from ledgerloom.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in the undirected ``(one, other)`` edges to its component's representative, ``leader``."""
    leader_mappings = []
    while True:
        leader_mappings.append(
            materialize(
                _select_min_hash_leaders(edges, seed=len(leader_mappings))
            ).frame
        )
        contracted = materialize(_contract_edges(edges, leader_mappings[-1]))
        edges = contracted.frame
        if not contracted.rows:
            break
    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        final_leaders = materialize(
            leaders.selectExpr("node AS leader", "leader AS final_leader")
        ).frame
        joined = join_skewed(mapping, final_leaders, ["leader"], "left")
        leaders = joined.selectExpr("node", "coalesce(final_leader, leader) AS leader")
    return leaders


def find_fraud_rings(payments: DataFrame) -> DataFrame:
    """Return each account involved in a fraudulent payment, with its ring's id, size and fraud totals."""
    members = materialize(_get_component_members(payments.filter("isfraud = 1"))).frame
    rings = _aggregate_components(members).selectExpr(
        "leader",
        "first_account AS ring_id",
        "accounts AS ring_accounts",
        "payments AS ring_payments",
        "value AS ring_value",
    )
    return join_skewed(
        members.selectExpr("node AS account_id", "leader"), rings, ["leader"]
    ).drop("leader")


def find_transfer_networks(payments: DataFrame) -> DataFrame:
    """Return the connected components of the transfer graph, each with its size, value and fraud count."""
    return _aggregate_components(
        _get_component_members(payments.filter("transaction_type = 'TRANSFER'"))
    ).selectExpr(
        "first_account AS network_id",
        "accounts",
        "payments AS transfers",
        "value AS transfer_value",
        "frauds AS fraud_count",
    )


def _get_component_members(payments: DataFrame) -> DataFrame:
    """Return each account's component leader and outgoing totals. Grouping by sender avoids double counting."""
    outgoing_totals = payments.groupBy(*alias_columns(node="origin_account_id")).agg(
        *alias_columns(
            payments="count(*)", value="sum(amount)", frauds="count_if(isfraud = 1)"
        )
    )
    edges = payments.selectExpr(
        "origin_account_id AS one", "destination_account_id AS other"
    )
    return connected_components(edges).join(outgoing_totals, "node", "left")


def _aggregate_components(members: DataFrame) -> DataFrame:
    return members.groupBy("leader").agg(
        *alias_columns(
            first_account="min(node)",
            accounts="count(*)",
            payments="sum(payments)",
            value=sum_money("value"),
            frauds="sum(frauds)",
        )
    )


def _select_min_hash_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the smallest hash among itself and its neighbours."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, one) <= xxhash64({seed}, other), one, other)"
    )
    candidates = edges.selectExpr(
        "explode(array(one, other)) AS node", f"{min_hash_endpoint} AS candidate"
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their leaders, then drop self-loops and duplicate edges."""
    relabelled = edges
    for endpoint in ("one", "other"):
        relabelled = SkewedKey(edges, [endpoint]).join(
            relabelled, leaders.toDF(endpoint, f"{endpoint}_leader")
        )
    return (
        relabelled.filter("one_leader <> other_leader")
        .selectExpr(
            "least(one_leader, other_leader) AS one",
            "greatest(one_leader, other_leader) AS other",
        )
        .distinct()
    )
