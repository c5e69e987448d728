"""Monthly account statements. Entries are pre-aggregated by day, which bounds window size for hot accounts."""

from pyspark.sql import DataFrame

from ledgerloom.functions.dates import step_to_date, step_to_month
from ledgerloom.functions.literals import array_literal
from ledgerloom.functions.numeric import MONEY_TOTAL_TYPE, sum_money, safe_divide
from ledgerloom.operators.forensics import build_account_entries
from ledgerloom.operators.frames import alias_columns

_IS_CREDIT = "incoming OR transaction_type = 'CASH_IN'"


def account_statements(payments: DataFrame) -> DataFrame:
    """Build one statement per account for each month in ``payments``, starting at the account's first entry.

    The daily balance is the closing balance of the latest entry. ``unexplained`` is the balance change that the
    month's credits and debits do not account for, which indicates unrecorded payments.
    """
    months = array_literal(
        sorted(
            month for (month,) in payments.select(step_to_month()).distinct().collect()
        ),
        "date",
    )
    months_to_fill = f"filter({months}, each -> each >= month AND (next_month IS NULL OR each < next_month))"
    forward_filled_df = (
        _aggregate_active_months(build_account_entries(payments))
        .selectExpr(
            "*",
            "lead(month) OVER (PARTITION BY account_id ORDER BY month) AS next_month",
        )
        .selectExpr("*", f"explode({months_to_fill}) AS stated")
    )

    def if_active(active_expr: str, inactive_expr: str = "0") -> str:
        return f"if(stated = month, {active_expr}, {inactive_expr})"

    days_in_month = "day(last_day(stated))"
    daily_balance_sum = if_active(
        f"opening * {days_in_month} + change_days", f"closing * {days_in_month}"
    )
    return forward_filled_df.select(
        "account_id",
        *alias_columns(
            month_start="string(stated)",
            entries=if_active("entries"),
            opening_balance=if_active("opening", "closing"),
            credits=if_active("credits"),
            debits=if_active("debits"),
            closing_balance="closing",
            unexplained=if_active(
                f"CAST(closing - opening - credits + debits AS {MONEY_TOTAL_TYPE})"
            ),
            avg_daily_balance=safe_divide(
                daily_balance_sum, days_in_month, precision=18, scale=2
            ),
        ),
    )


def _aggregate_active_months(entries: DataFrame) -> DataFrame:
    """Aggregate entries by account and month. ``change_days`` weights each balance change by its days in effect."""
    sort_key = "(transaction_sk, incoming)"
    daily_df = entries.groupBy("account_id", step_to_date().alias("date")).agg(
        *alias_columns(
            entries="count(*)",
            credits=f"sum(if({_IS_CREDIT}, amount, 0))",
            debits=f"sum(if({_IS_CREDIT}, 0, amount))",
            first_opening=f"min_by(opening, {sort_key})",
            closing=f"max_by(closing, {sort_key})",
        )
    )
    opening_expr = "coalesce(lag(closing) OVER (PARTITION BY account_id ORDER BY date), first_opening) AS opening"
    return (
        daily_df.selectExpr("*", opening_expr)
        .groupBy("account_id", *alias_columns(month="trunc(date, 'MM')"))
        .agg(
            *alias_columns(
                entries="sum(entries)",
                credits=sum_money("credits"),
                debits=sum_money("debits"),
                change_days="sum((closing - opening) * (datediff(last_day(date), date) + 1))",
                opening="min_by(opening, date)",
                closing="max_by(closing, date)",
            )
        )
    )
