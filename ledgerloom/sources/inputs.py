"""Parquet readers for the six input tables in a data directory and for payments written by other systems."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas

INPUT_SCHEMAS = {
    "payments_raw": schemas.RAW_SCHEMA,
    "payment_lines": schemas.LINES_SCHEMA,
    "payment_feed": schemas.FEED_SCHEMA,
    "booked_payments": schemas.FACT_SCHEMA,
    "booked_accounts": schemas.ACCOUNT_SCHEMA,
    "booked_customers": schemas.CUSTOMER_SCHEMA,
}


def read_payment_table(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet payments by column name and cast to the payment schema; values that fail to cast become null."""
    casts = (
        f"try_cast({name} AS {data_type}) AS {name}"
        for name, data_type in schemas.PAYMENT_FIELDS.items()
    )
    return spark.read.parquet(path).selectExpr(*casts)


@dataclass(frozen=True)
class InputTables:
    """The input tables in ``folder``, each stored as a ``<name>.parquet`` file or directory."""

    spark: SparkSession
    folder: str

    @cached_property
    def raw(self) -> DataFrame:
        """Typed but uncleaned payments."""
        return self.read("payments_raw")

    @cached_property
    def lines(self) -> DataFrame:
        """Delivered CSV files, archived as one row per line."""
        return self.read("payment_lines")

    @cached_property
    def feed(self) -> DataFrame:
        """Deliveries that have arrived since the booked tables were loaded."""
        return self.read("payment_feed")

    @cached_property
    def payments(self) -> DataFrame:
        """The booked fact table."""
        return self.read("booked_payments")

    @cached_property
    def accounts(self) -> DataFrame:
        """The booked account dimension."""
        return self.read("booked_accounts")

    @cached_property
    def customers(self) -> DataFrame:
        """The booked customer dimension."""
        return self.read("booked_customers")

    @property
    def star(self) -> dict[str, DataFrame]:
        """The three booked star schema tables, keyed by warehouse table name."""
        return {
            schemas.CUSTOMERS: self.customers,
            schemas.ACCOUNTS: self.accounts,
            schemas.FACTS: self.payments,
        }

    def read(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )
