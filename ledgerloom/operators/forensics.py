"""Fraud investigation queries: fraud patterns, watchlist counterparties and balance breaks."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numeric import sum_money, safe_divide
from ledgerloom.operators.activity import PAYMENT_AGGREGATES, join_both_accounts
from ledgerloom.operators.features import Basis
from ledgerloom.operators.frames import alias_columns
from ledgerloom.operators.ordering import Ordering
from ledgerloom.operators.reports import get_watchlist_customers
from ledgerloom.operators.skew import join_skewed
from ledgerloom.sources.scratch import materialize

TOP_COUNTERPARTIES = 3


def summarize_fraud_patterns(payments: DataFrame) -> DataFrame:
    """Summarise fraud by payment type, high-value status and whether the sender's balance ended at zero.

    Each group includes the precision and recall of the source's ``isflaggedfraud`` flag.
    """
    fraud_count = "count_if(isfraud = 1)"
    flagged_count = "count_if(isflaggedfraud = 1)"
    true_positives = "count_if(isfraud = 1 AND isflaggedfraud = 1)"
    return (
        Basis.of(payments)
        .attach(payments)
        .groupBy(
            "transaction_type",
            *alias_columns(
                is_high_value="coalesce(amount >= high_value, false)",
                empties_sender="newbalanceorig = 0",
            ),
        )
        .agg(
            *alias_columns(
                txn_count="count(*)",
                fraud_count=fraud_count,
                fraud_value=sum_money("if(isfraud = 1, amount, NULL)"),
                flagged_count=flagged_count,
                fraud_share=safe_divide(fraud_count, "count(*)"),
                flag_precision=safe_divide(true_positives, flagged_count),
                flag_recall=safe_divide(true_positives, fraud_count),
            )
        )
    )


def get_watchlist_counterparties(
    payments: DataFrame,
    accounts: DataFrame,
    features: DataFrame,
    top_n: int = TOP_COUNTERPARTIES,
) -> DataFrame:
    """Return each watchlist customer's ``top_n`` counterparties by value, flagging those also on the watchlist.

    Only the legs of watchlist customers are aggregated, and Spark keeps just each task's top rows per customer
    before the final shuffle, so a watchlist merchant with many payers does not cause skew in the ranking stage.
    """
    account_customers = accounts.select("account_id", "customer_id")
    watchlist = get_watchlist_customers(features).selectExpr(
        "customer_id", "true AS listed"
    )
    account_lookup = materialize(
        join_skewed(account_customers, watchlist, ["customer_id"], "left").fillna(
            {"listed": False}
        )
    ).frame
    legs = join_both_accounts(payments, account_lookup, "amount", "isfraud").selectExpr(
        """stack(2,
            origin_customer_id, origin_listed, destination_customer_id, destination_listed,
            destination_customer_id, destination_listed, origin_customer_id, origin_listed
        ) AS (customer_id, listed, counterparty_id, counterparty_listed)""",
        "amount",
        "isfraud",
    )
    rank_expr = "row_number() OVER (PARTITION BY customer_id ORDER BY txn_value DESC, counterparty_id)"
    return (
        legs.filter("listed AND customer_id <> counterparty_id")
        .groupBy("customer_id", "counterparty_id")
        .agg(
            *alias_columns(
                **PAYMENT_AGGREGATES, counterparty_listed="max(counterparty_listed)"
            )
        )
        .selectExpr(
            "customer_id", f"{rank_expr} AS counterparty_rank", "* EXCEPT (customer_id)"
        )
        .filter(f"counterparty_rank <= {top_n}")
    )


def build_account_entries(payments: DataFrame) -> DataFrame:
    """Unpivot payments into sender and receiver ledger entries, each with its ``opening`` and ``closing`` balance.

    A PAYMENT records no balances for its receiver, so it produces no receiver entry.
    """
    return payments.selectExpr(
        """stack(2,
            origin_account_id, false, oldbalanceorg, newbalanceorig,
            destination_account_id, true, oldbalancedest, newbalancedest
        ) AS (account_id, incoming, opening, closing)""",
        "transaction_sk",
        "step",
        "transaction_type",
        "amount",
    ).filter("NOT (incoming AND transaction_type = 'PAYMENT')")


def balance_breaks(payments: DataFrame) -> DataFrame:
    """Find ledger entries whose opening balance differs from the account's previous closing balance."""
    ordered_entries = Ordering(
        build_account_entries(payments),
        ["account_id", "step", "transaction_sk", "incoming"],
    )
    return (
        ordered_entries.with_previous(
            "earlier", "struct(account_id, transaction_sk, closing)"
        )
        .filter("earlier.account_id = account_id AND earlier.closing <> opening")
        .selectExpr(
            "account_id",
            "transaction_sk",
            "if(incoming, 'IN', 'OUT') AS direction",
            "step",
            "earlier.transaction_sk AS previous_sk",
            "earlier.closing AS expected_balance",
            "opening AS opening_balance",
            "opening - earlier.closing AS difference",
        )
    )
