"""Payment ingestion, profiling, cleaning and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.hashing import positional_hash
from ledgerloom.operators import cleaning, forensics, integrity, profiling
from ledgerloom.operators.frames import union_by_name
from ledgerloom.plans import refresh, stages
from ledgerloom.queries.common import create_temp_warehouse
from ledgerloom.schemas import ACCOUNTS, CUSTOMERS, FACTS, RAW, REJECTS, STAGING
from ledgerloom.sources import csv_files
from ledgerloom.sources.inputs import INPUT_SCHEMAS, InputTables


def load_raw_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source CSV files by column position, then load and return the raw table."""
    warehouse = create_temp_warehouse(spark)
    stages.load_raw(
        warehouse, csv_files.parse_by_position(InputTables(spark, data_dir).lines)
    )
    return warehouse.read(RAW)


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source CSV files by header name, rejecting and reporting files with no type or fraud label column."""
    return refresh.read_by_header(
        create_temp_warehouse(spark), InputTables(spark, data_dir).lines
    )


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each source file from all of its lines."""
    return csv_files.infer_schemas(InputTables(spark, data_dir).lines)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of every input table."""
    return profiling.row_counts(
        {name: InputTables(spark, data_dir).read(name) for name in INPUT_SCHEMAS}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each raw column, avoiding the shuffle that a full profile requires."""
    return profiling.null_profile(InputTables(spark, data_dir).raw)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the groups of exact duplicates in the raw payments and the redundant rows they contain."""
    return profiling.duplicate_profile(InputTables(spark, data_dir).raw)


def profile_raw_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, nulls, duplicates and amount outliers in the raw payments."""
    return profiling.profile(InputTables(spark, data_dir).raw)


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw payments more than three standard deviations from the mean amount."""
    return profiling.amount_outliers(InputTables(spark, data_dir).raw)


def validate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate payments, then tag each with the first strict validation rule it fails."""
    return cleaning.with_reject_reason(
        cleaning.normalize_and_deduplicate(InputTables(spark, data_dir).raw)
    )


def validate_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw payments against the lenient rules, dropping only exact duplicates."""
    return cleaning.validate_leniently(InputTables(spark, data_dir).raw).drop(
        "source_hash"
    )


def row_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two row hashes per distinct normalized payment: one skips nulls, the other preserves their position."""
    validated = cleaning.validate(InputTables(spark, data_dir).raw)
    return validated.select(
        "step",
        "nameorig",
        "namedest",
        "source_hash",
        positional_hash().alias("positional_hash"),
    )


def stage_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning stage and return the staging table."""
    warehouse = create_temp_warehouse(spark)
    stages.stage_payments(warehouse, InputTables(spark, data_dir).raw)
    return warehouse.read(STAGING)


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rejects table: every distinct rejected payment with its reject reason and hash."""
    warehouse = create_temp_warehouse(spark)
    warehouse.replace(
        REJECTS, stages.build_staging_tables(InputTables(spark, data_dir).raw)[REJECTS]
    )
    return warehouse.read(REJECTS)


def reject_rates_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many payments each strict validation rule rejects, by month."""
    return profiling.reject_rates_by_month(InputTables(spark, data_dir).raw)


def compare_validation_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the strict and lenient rules disagree, and how much labelled fraud each rejects."""
    return profiling.compare_rule_sets(InputTables(spark, data_dir).raw)


def check_column_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values that are missing, unknown, too long or out of range."""
    return integrity.count_domain_violations(
        InputTables(spark, data_dir).raw, integrity.RAW_DOMAIN_RULES
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in the star schema tables, and duplicate hashes among leniently validated payments."""
    inputs = InputTables(spark, data_dir)
    tables = {
        "booked_customers": (inputs.customers, CUSTOMERS),
        "booked_accounts": (inputs.accounts, ACCOUNTS),
        "booked_payments": (inputs.payments, FACTS),
        "lenient_staging": (
            cleaning.validate_leniently(inputs.raw).filter("reject_reason IS NULL"),
            STAGING,
        ),
    }
    return union_by_name(
        integrity.find_duplicate_keys(df, name, integrity.UNIQUE_KEYS[table])
        for name, (df, table) in tables.items()
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows: payments with no matching account, and accounts with no matching customer."""
    return integrity.find_foreign_key_violations(InputTables(spark, data_dir).star)


def balance_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in account histories, where a payment's opening balance differs from the previous closing balance."""
    return forensics.balance_breaks(InputTables(spark, data_dir).payments)
