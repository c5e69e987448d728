"""The stages of a refresh. Each replaces its tables only after their checks pass, and returns its loads."""

from collections.abc import Callable, Mapping
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame

from ledgerloom.operators import cleaning, integrity, modeling, profiling, reports
from ledgerloom.operators.features import build_customer_features
from ledgerloom.operators.segments import build_customer_segments
from ledgerloom.plans.options import SCORINGS, THRESHOLDS, Options, read_daily_facts
from ledgerloom.schemas import (
    ACCOUNTS,
    CUSTOMERS,
    FACTS,
    FEATURES,
    RAW,
    REJECTS,
    SEGMENTS,
    STAGING,
)
from ledgerloom.session import run_concurrently
from ledgerloom.sources.scratch import materialize
from ledgerloom.sources.warehouse import Load, Warehouse

RAW_PROFILE = "raw_profile"
PARETO_REPORT = "report_pareto_ranking"
WATCHLIST_REPORT = "report_risk_watchlist"

# Maps each report table to its builder function and source table.
REPORTS = {
    PARETO_REPORT: (reports.pareto_ranking, FEATURES),
    "report_monthly_trends": (reports.monthly_trends, FACTS),
    "report_segment_contribution": (reports.segment_contribution, SEGMENTS),
    WATCHLIST_REPORT: (reports.risk_watchlist, SEGMENTS),
    "report_dormant_analysis": (reports.dormant_analysis, SEGMENTS),
}


def validate_and_replace(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], run_id: str | None = None
) -> list[Load]:
    """Replace tables only if the written data passes all integrity checks."""
    return warehouse.replace_all(tables, run_id, audit=integrity.enforce)


def load_raw(
    warehouse: Warehouse, raw_df: DataFrame, run_id: str | None = None
) -> list[Load]:
    """Replace the raw table with typed but otherwise unmodified payments."""
    return [warehouse.replace(RAW, raw_df, run_id)]


def profile_raw(
    warehouse: Warehouse, raw_df: DataFrame, run_id: str | None = None
) -> list[Load]:
    """Write a data quality profile of the raw payments. The results are informational and never fail a run."""
    return [warehouse.replace(RAW_PROFILE, profiling.profile(raw_df), run_id)]


def build_staging_tables(raw_df: DataFrame) -> dict[str, DataFrame]:
    """Apply strict validation to raw payments and split them into the staging and rejects tables."""
    validated_df = cleaning.validate(raw_df)
    return {
        STAGING: modeling.with_surrogate_key(
            cleaning.select_accepted(validated_df), "transaction_id"
        ),
        REJECTS: modeling.with_surrogate_key(
            cleaning.select_rejected(validated_df), "reject_id"
        ),
    }


def stage_payments(
    warehouse: Warehouse, raw_df: DataFrame, run_id: str | None = None
) -> list[Load]:
    """Replace the staging table with the valid, deduplicated payments, and the rejects table with the rest."""
    return validate_and_replace(warehouse, build_staging_tables(raw_df), run_id)


def build_dimension_tables(
    parties: DataFrame, options: Options = Options()
) -> dict[str, DataFrame]:
    """Build the customer and account dimensions from ``parties``, including audit columns."""
    return {
        CUSTOMERS: modeling.with_audit_columns(
            modeling.build_customer_dimension(parties), options.source_system
        ),
        ACCOUNTS: modeling.with_audit_columns(
            modeling.build_account_dimension(parties)
        ),
    }


def build_star_schema(
    warehouse: Warehouse, run_id: str | None = None, options: Options = Options()
) -> list[Load]:
    """Rebuild both dimensions and then the fact table from staging, storing ``options`` as load metadata."""
    staging_df = warehouse.read(STAGING)
    parties = materialize(modeling.extract_parties(staging_df)).frame
    facts = modeling.with_audit_columns(
        modeling.build_payment_facts(
            modeling.repartition_by_period(staging_df, is_stored=True)
        )
    )
    star_tables = {
        **build_dimension_tables(parties, options),
        FACTS: modeling.with_surrogate_key(facts, "transaction_sk"),
    }
    return warehouse.replace_all(
        star_tables, run_id, audit=integrity.enforce, notes=asdict(options)
    )


def build_features(
    warehouse: Warehouse,
    payments: DataFrame,
    accounts: DataFrame,
    run_id: str | None = None,
) -> list[Load]:
    """Rebuild the feature mart."""
    features = build_customer_features(
        payments, accounts, THRESHOLDS[Options.of(warehouse).threshold]
    )
    return validate_and_replace(warehouse, {FEATURES: features}, run_id)


def build_segments(warehouse: Warehouse, run_id: str | None = None) -> list[Load]:
    """Rebuild the segment mart from the feature mart."""
    scoring = SCORINGS[Options.of(warehouse).scoring]
    segments = build_customer_segments(
        warehouse.read(FEATURES), scoring, warehouse.row_count(FEATURES)
    )
    return validate_and_replace(warehouse, {SEGMENTS: segments}, run_id)


def publish_reports(warehouse: Warehouse, run_id: str | None = None) -> list[Load]:
    """Rebuild the five standard reports from the fact table and the marts."""
    inputs = {
        FACTS: read_daily_facts(warehouse),
        FEATURES: warehouse.read(FEATURES),
        SEGMENTS: warehouse.read(SEGMENTS),
    }

    def publish_report(
        name: str, build_report: Callable[[DataFrame], DataFrame], source_table: str
    ) -> Load:
        return warehouse.replace(name, build_report(inputs[source_table]), run_id)

    return run_concurrently(
        warehouse.spark,
        *(partial(publish_report, name, *spec) for name, spec in REPORTS.items())
    )
