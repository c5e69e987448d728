"""Schemas, column lists, allowed values and table names shared across the library."""

# The eleven columns of a source payment record, in file order. "org" and "orig" both refer to the sender.
PAYMENT_FIELDS = {
    "step": "int",
    "type": "string",
    "amount": "double",
    "nameorig": "string",
    "oldbalanceorg": "double",
    "newbalanceorig": "double",
    "namedest": "string",
    "oldbalancedest": "double",
    "newbalancedest": "double",
    "isfraud": "bigint",
    "isflaggedfraud": "bigint",
}
PAYMENT_COLUMNS = tuple(PAYMENT_FIELDS)
TEXT_COLUMNS = ("type", "nameorig", "namedest")
BALANCE_COLUMNS = (
    "oldbalanceorg",
    "newbalanceorig",
    "oldbalancedest",
    "newbalancedest",
)
MONEY_COLUMNS = ("amount", *BALANCE_COLUMNS)
FLAG_COLUMNS = ("isfraud", "isflaggedfraud")

# The valid payment types. All except CASH_IN debit the sender's account.
PAYMENT_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN")

RAW_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PAYMENT_FIELDS.items()
)
FEED_SCHEMA = f"delivery_id bigint, received_at timestamp_ntz, {RAW_SCHEMA}"
LINES_SCHEMA = "file_id bigint, line_no bigint, line_text string"
FACT_SCHEMA = """
    transaction_sk bigint, source_hash string, step int, transaction_type string,
    amount decimal(18,2), origin_account_id string, destination_account_id string,
    oldbalanceorg decimal(18,2), newbalanceorig decimal(18,2),
    oldbalancedest decimal(18,2), newbalancedest decimal(18,2),
    isfraud tinyint, isflaggedfraud tinyint, created_at timestamp_ntz
"""
ACCOUNT_SCHEMA = """
    account_id string, account_number string, customer_id string, account_type string,
    account_status string, open_step int, created_at timestamp_ntz
"""
CUSTOMER_SCHEMA = """
    customer_id string, external_party_ref string, customer_type string,
    source_system string, created_at timestamp_ntz
"""

# The warehouse's core tables, in the order a full refresh builds them.
RAW = "raw"
STAGING = "staging_transactions"
REJECTS = "staging_transactions_rejects"
CUSTOMERS = "dim_customer"
ACCOUNTS = "dim_account"
FACTS = "fact_transaction"
FEATURES = "mart_customer_features"
SEGMENTS = "mart_customer_segments"
DERIVED_TABLES = (STAGING, REJECTS, CUSTOMERS, ACCOUNTS, FACTS, FEATURES, SEGMENTS)

# Streaming state: transfers and cash-outs seen so far, retained for matching against later arrivals.
CASHOUT_MOVES = "live_cashout_moves"
# These tables are partitioned by a period derived from step, so an incremental load scans only its own periods.
PERIOD_PARTITIONED_TABLES = (FACTS, CASHOUT_MOVES)
