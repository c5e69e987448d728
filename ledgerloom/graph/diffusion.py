"""Score propagation over the payment graph: account PageRank and counterparty risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, monotonically_increasing_id

from ledgerloom.operators.activity import join_both_accounts
from ledgerloom.operators.frames import alias_columns, union_by_name
from ledgerloom.operators.segments import composite_risk_score
from ledgerloom.operators.skew import SkewedKey, join_skewed
from ledgerloom.sources.scratch import checkpoint, materialize

DAMPING = 0.85
INFLUENCE_ITERATIONS = 20
OWN_RISK_WEIGHT = 0.5
RISK_ITERATIONS = 10

_ITERATIONS_PER_CHECKPOINT = 5
# Virtual node holding the rank component shared by all accounts. Account node ids start at 0.
_SHARED_NODE_ID = -1


def diffuse(
    edges: DataFrame, base: DataFrame, start: DataFrame, iterations: int
) -> DataFrame:
    """Iterate ``value = base + sum(weight * value at src)`` synchronously over all nodes.

    ``edges`` is a materialized table of ``(src, dst, weight)``. ``base``, ``start`` and the result have
    columns ``(node, value)``, and missing nodes are treated as 0. The iterations between two
    checkpoints run as a single query, so Spark shuffles or broadcasts the edges only once for them.
    """
    src_key = SkewedKey(edges, ["src"])
    value_sum = expr("sum(value) AS value")
    state = start
    for iteration in range(1, iterations + 1):
        joined = src_key.join(edges, state.selectExpr("node AS src", "value"))
        contributions = joined.selectExpr("dst AS node", "weight * value AS value")
        state = union_by_name([base, contributions]).groupBy("node").agg(value_sum)
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            state = checkpoint(state).frame
    return state


def compute_account_pagerank(
    payments: DataFrame,
    iterations: int = INFLUENCE_ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute amount-weighted PageRank per account. Dangling nodes distribute their rank uniformly.

    An account's rank is a component shared by all accounts plus its incoming contributions. A virtual
    node carries the shared component, which avoids a global aggregation per iteration. Only accounts that
    both send and receive take part before the final iteration; most accounts do only one of the two.
    """
    endpoints = payments.selectExpr(
        "stack(2, origin_account_id, true, destination_account_id, false) AS (account_id, sending)",
        "greatest(amount, 0) AS amount",
    )
    account_stats = endpoints.groupBy("account_id").agg(
        *alias_columns(
            sent="double(sum(if(sending, amount, 0)))",
            receives="bool_or(amount > 0 AND NOT sending)",
        )
    )
    accounts = materialize(
        account_stats.withColumn("node", monotonically_increasing_id())
    )
    uniform_rank = 1 / max(1, accounts.rows)
    edges = materialize(
        _build_pagerank_edges(payments, accounts.frame, damping, uniform_rank)
    ).frame
    shared_node = payments.sparkSession.range(
        _SHARED_NODE_ID, _SHARED_NODE_ID + 1, numPartitions=1
    )
    base = shared_node.selectExpr("id AS node", f"{uniform_rank}D AS value")
    intermediate_ranks = diffuse(
        edges.filter("passed_on"), base, start=base, iterations=iterations - 1
    )
    ranks = diffuse(
        edges, base, start=intermediate_ranks, iterations=min(1, iterations)
    )
    shared_rank = ranks.filter(f"node = {_SHARED_NODE_ID}").collect()[0].value
    account_ranks = accounts.frame.join(ranks, "node", "left")
    return account_ranks.selectExpr(
        "account_id", f"{shared_rank}D + coalesce(value, 0) AS influence"
    )


def _build_pagerank_edges(
    payments: DataFrame, accounts: DataFrame, damping: float, uniform_rank: float
) -> DataFrame:
    """Build edges that send both components of a sender's rank to its payees and deduct it from the shared node."""
    flows = join_both_accounts(payments.filter("amount > 0"), accounts, "amount")
    src_expr = f"explode(if(origin_receives, array(origin_node, {_SHARED_NODE_ID}), array({_SHARED_NODE_ID}))) AS src"
    dst_expr = f"""stack(2,
        destination_node, destination_sent > 0, 1D,
        {_SHARED_NODE_ID}L, true, {-uniform_rank}D
    ) AS (dst, passed_on, effect)"""
    return (
        flows.selectExpr("*", src_expr)
        .selectExpr("src", dst_expr, "double(amount) / origin_sent AS share")
        .groupBy("src", "dst", "passed_on")
        .agg(expr(f"{damping}D * sum(share * effect) AS weight"))
    )


def propagate_risk(
    payments: DataFrame,
    accounts: DataFrame,
    features: DataFrame,
    iterations: int = RISK_ITERATIONS,
) -> DataFrame:
    """Blend each customer's composite risk with that of its counterparties, weighted by payment count.

    Customers get numeric node ids first, because shuffles and joins are much faster on integers than on strings.
    """
    own_risk = features.select(
        "customer_id", composite_risk_score().cast("double").alias("own_risk")
    )
    customers = materialize(
        own_risk.withColumn("node", monotonically_increasing_id())
    ).frame
    pair_counts = materialize(
        _build_counterparty_edges(payments, accounts, customers)
    ).frame
    payment_totals = pair_counts.groupBy(*alias_columns(node="dst")).agg(
        F.sum("count").alias("all_payments")
    )
    nodes = materialize(
        customers.drop("customer_id").join(payment_totals, "node", "left")
    ).frame
    edges = join_skewed(
        pair_counts, nodes.selectExpr("node AS dst", "all_payments"), ["dst"]
    ).selectExpr(
        "src", "dst", f"{1 - OWN_RISK_WEIGHT}D * count / all_payments AS weight"
    )
    base = nodes.selectExpr(
        "node", f"own_risk * if(all_payments IS NULL, 1, {OWN_RISK_WEIGHT}D) AS value"
    )
    network_risk = diffuse(
        materialize(edges).frame,
        base,
        nodes.selectExpr("node", "own_risk AS value"),
        iterations,
    )
    return customers.join(network_risk, "node").selectExpr(
        "customer_id", "own_risk", "value AS network_risk"
    )


def _build_counterparty_edges(
    payments: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Count the payments between each pair of distinct customer nodes, emitting an edge in each direction."""
    account_nodes = join_skewed(
        accounts.select("account_id", "customer_id"), customers, ["customer_id"]
    )
    payment_edges = join_both_accounts(
        payments, materialize(account_nodes.select("account_id", "node")).frame
    )
    bidirectional_expr = "stack(2, origin_node, destination_node, destination_node, origin_node) AS (src, dst)"
    return (
        payment_edges.selectExpr(bidirectional_expr)
        .filter("src <> dst")
        .groupBy("src", "dst")
        .count()
    )
