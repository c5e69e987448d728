"""Test that incremental loads are idempotent and incrementally updated derived tables match a full rebuild."""

import re
from datetime import date
from decimal import Decimal

import pytest

from ledgerloom.operators import changes, history, integrity, modeling
from ledgerloom.operators.features import Basis, build_customer_features
from ledgerloom.operators.reports import compute_monthly_totals
from ledgerloom.plans import gatekeeping, loading, upkeep
from ledgerloom.schemas import (
    ACCOUNT_SCHEMA,
    ACCOUNTS,
    CUSTOMER_SCHEMA,
    CUSTOMERS,
    FACTS,
    FEATURES,
)
from ledgerloom.session import settings_applied
from ledgerloom.sources.warehouse import Stopped, Warehouse
from tests.support import (
    LOADED_AT,
    make_fact,
    make_facts_df,
    make_payment,
    get_executed_plan,
    make_raw_payments_df,
    collect_sorted_rows,
    table,
)

# Simulate a hash collision: the IDs that C1 hashes to are already assigned to a different natural key.
TAKEN_CUSTOMER = "CU_AB861DC170DC2E43"
TAKEN_ACCOUNT = "AC_AB861DC170DC2E43"
PAYMENT_BATCH = [
    make_payment(5, sender="C1", receiver="C2"),
    make_payment(3, sender="C2", receiver="M1"),
    make_payment(1, amount=-1.0, sender="C9"),
]


@pytest.fixture
def star(warehouse):
    warehouse.replace_all(
        {
            CUSTOMERS: table(
                CUSTOMER_SCHEMA, [(TAKEN_CUSTOMER, "other", "RETAIL", "OLD", LOADED_AT)]
            ),
            ACCOUNTS: table(
                ACCOUNT_SCHEMA,
                [
                    (
                        TAKEN_ACCOUNT,
                        "other",
                        TAKEN_CUSTOMER,
                        "CUSTOMER",
                        "INACTIVE",
                        None,
                        LOADED_AT,
                    )
                ],
            ),
            FACTS: make_facts_df(
                [make_fact(TAKEN_ACCOUNT, TAKEN_ACCOUNT, transaction_sk=70)]
            ),
        }
    )
    return warehouse


def test_load_deduplicates_batches_and_preserves_existing_rows(star):
    existing_rows = {
        name: set(collect_sorted_rows(star.read(name))) for name in loading.STAR_TABLES
    }
    first_counts = loading.load_delivery(
        star, make_raw_payments_df(*PAYMENT_BATCH, PAYMENT_BATCH[0]), "first"
    )
    second_counts = loading.load_delivery(
        star,
        make_raw_payments_df(
            *PAYMENT_BATCH, make_payment(2, sender="C2", receiver="M1")
        ),
        "second",
    )
    assert first_counts == {loading.QUARANTINE: 1, CUSTOMERS: 2, ACCOUNTS: 2, FACTS: 2}
    assert second_counts == {loading.QUARANTINE: 1, CUSTOMERS: 0, ACCOUNTS: 0, FACTS: 1}
    assert all(
        rows <= set(collect_sorted_rows(star.read(name)))
        for name, rows in existing_rows.items()
    )
    assert collect_sorted_rows(star.read(ACCOUNTS), "account_number", "open_step") == [
        ("C2", 3),
        ("M1", 3),
        ("other", None),
    ]
    assert [
        step
        for _, step in collect_sorted_rows(star.read(FACTS), "transaction_sk", "step")
    ][::3] == [1, 2]
    assert set(
        collect_sorted_rows(
            star.read(loading.conflicts_table_name(ACCOUNTS)), "account_number"
        )
    ) == {("C1",)}
    integrity.enforce({name: star.read(name) for name in loading.STAR_TABLES})


@pytest.mark.parametrize("stop_at", [CUSTOMERS, FACTS])
def test_interrupted_load_resumes_without_duplicates(spark, star, stop_at):
    failing_warehouse = Warehouse(
        spark, star.root, stop_before=lambda load: load.table == stop_at
    )
    with pytest.raises(Stopped):
        loading.load_delivery(
            failing_warehouse, make_raw_payments_df(*PAYMENT_BATCH), "march"
        )
    assert star.row_count(FACTS) == 1
    loading.load_delivery(star, make_raw_payments_df(*PAYMENT_BATCH), "march")
    assert collect_sorted_rows(loading.get_load_history(star)) == [
        ("march", name, 2, 3) for name in sorted(loading.STAR_TABLES)
    ]
    assert (
        star.read(loading.QUARANTINE).count()
        == star.read(loading.conflicts_table_name(CUSTOMERS)).count()
        == 1
    )


def test_small_batch_uses_broadcast_semi_join_against_large_table(spark):
    existing_df = spark.range(2_000_000).selectExpr("string(id) AS key")
    new_df = changes.find_new_rows(
        table("key string", [("7",), ("new",)]), existing_df, "key"
    )
    assert "LeftSemi, BuildRight" in get_executed_plan(new_df)
    assert collect_sorted_rows(new_df) == [("new",)]


def test_batch_above_broadcast_threshold_prefilters_existing_keys_before_shuffle(spark):
    existing_df = spark.range(200_000).selectExpr("string(id) AS key")
    batch_df = spark.range(195_000, 205_000).selectExpr(
        "string(nullif(id, 200000)) AS key"
    )
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "32k"}):
        assert changes.prefilter_by_keys(existing_df, batch_df, "key").count() < 20_000
        new_rows = collect_sorted_rows(
            changes.find_new_rows(batch_df, existing_df, "key")
        )
    assert new_rows == [(None,), *((str(key),) for key in range(200_001, 205_000))]


@pytest.mark.parametrize(
    ("step", "is_shuffled"), [("id div 1000", False), ("id % 1000", True)]
)
def test_stored_payments_are_repartitioned_only_to_avoid_small_files(
    spark, step, is_shuffled
):
    payments_df = spark.range(64_000, numPartitions=4).selectExpr(
        f"int({step}) AS step"
    )
    repartitioned_df = modeling.repartition_by_period(payments_df, is_stored=True)
    assert (
        "Exchange" in get_executed_plan(repartitioned_df),
        repartitioned_df.count(),
    ) == (is_shuffled, 64_000)


def test_id_collision_within_batch_flags_all_but_first_name():
    schema = "id string, name string"
    members_df = changes.lookup_dimension(
        table(schema, [("x", "b"), ("x", "a")]), table(schema, []), "id", "name"
    )
    assert collect_sorted_rows(members_df, "id", "name", "id_taken") == [
        ("x", "a", False),
        ("x", "b", True),
    ]


def test_derived_tables_match_full_rebuild_after_loads_and_compaction(
    inputs, warehouse
):
    def update_and_compare():
        upkeep.update_features(warehouse)
        changes_df = upkeep.update_monthly_totals(warehouse)
        payments_df = warehouse.read(FACTS)
        assert collect_sorted_rows(warehouse.read(FEATURES)) == collect_sorted_rows(
            build_customer_features(payments_df, warehouse.read(ACCOUNTS))
        )
        assert collect_sorted_rows(
            warehouse.read(upkeep.MONTHLY_TOTALS)
        ) == collect_sorted_rows(compute_monthly_totals(payments_df))
        return {
            change_kind
            for (change_kind,) in collect_sorted_rows(changes_df, "change_kind")
        }

    # Start with too few payments for a high-value threshold, so that the incremental load introduces one.
    warehouse.replace_all(
        {
            ACCOUNTS: inputs.accounts,
            FACTS: inputs.payments.filter("transaction_sk < 90"),
        }
    )
    assert update_and_compare() == {"INSERTED"}
    loading.load_delivery(warehouse, inputs.feed, "feed", [ACCOUNTS, FACTS])
    assert "INSERTED" in update_and_compare()
    assert update_and_compare() == {"UNCHANGED"}
    warehouse.compact(FACTS)
    update_and_compare()


def test_backfill_overwrites_only_requested_snapshot(warehouse):
    accounts_df = table(
        ACCOUNT_SCHEMA, [("a", "a", "holder", "CUSTOMER", "ACTIVE", 1, LOADED_AT)]
    )
    upkeep.backfill_snapshots(
        warehouse,
        make_facts_df([make_fact("a", "a", 1), make_fact("a", "a", 40)]),
        accounts_df,
    )
    corrected_df = make_facts_df(
        [make_fact("a", "a", 1), make_fact("a", "a", 2), make_fact("a", "a", 40)]
    )
    upkeep.backfill_snapshots(warehouse, corrected_df, accounts_df, [date(2020, 2, 1)])
    snapshots = collect_sorted_rows(
        warehouse.read(upkeep.SNAPSHOTS), "as_of_date", "frequency"
    )
    assert snapshots == [(date(2020, 1, 31), 2), (date(2020, 2, 29), 6)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("customers", [600, 1_800])
def test_snapshot_partition_size_stays_bounded_as_customer_count_grows(customers):
    names = [f"C{i}" for i in range(customers)]
    accounts_df = table(
        ACCOUNT_SCHEMA,
        [(name, name, name, "CUSTOMER", "ACTIVE", 1, LOADED_AT) for name in names],
    )
    monthly_payments = [make_fact("C0", "C1", 15 + 30 * month) for month in range(12)]
    snapshots_df = history.build_monthly_features(
        make_facts_df([*(make_fact(name, "C0") for name in names), *monthly_payments]),
        accounts_df,
    )
    partition_counts_df = (
        snapshots_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [row_count for _, row_count in partition_counts_df.collect()]
    assert sum(partition_sizes) == 12 * customers and max(partition_sizes) < 1_000


def test_appended_surrogate_keys_are_contiguous_without_rescanning_for_max_key(
    star, monkeypatch
):
    loading.load_delivery(
        star, make_raw_payments_df(*PAYMENT_BATCH).repartition(3), "first", [FACTS]
    )
    monkeypatch.delattr(modeling, "last_key")
    loading.load_delivery(
        star, make_raw_payments_df(make_payment(9)), "second", [FACTS]
    )
    assert collect_sorted_rows(star.read(FACTS), "transaction_sk", "step") == [
        (70, 1),
        (71, 3),
        (72, 5),
        (73, 9),
    ]


def test_rows_violating_constraints_are_not_published(star, monkeypatch):
    monkeypatch.setattr(modeling, "ACCOUNT_TYPES", [("UNHEARD_OF", "true")])
    with pytest.raises(
        integrity.IntegrityError, match="account_type breaks allowed_values"
    ):
        loading.load_delivery(star, make_raw_payments_df(*PAYMENT_BATCH), "first")
    assert [star.row_count(name) for name in loading.STAR_TABLES] == [1, 1, 1]


def test_natural_key_with_mismatched_id_is_reported_as_missing_parent(star):
    star.append(
        ACCOUNTS,
        table(
            ACCOUNT_SCHEMA,
            [("AC_X", "M1", TAKEN_CUSTOMER, "MERCHANT", "ACTIVE", 1, LOADED_AT)],
        ),
    )
    assert (
        loading.load_delivery(star, make_raw_payments_df(*PAYMENT_BATCH), "first")[
            FACTS
        ]
        == 2
    )
    assert collect_sorted_rows(
        star.read(loading.MISSING_PARENTS), "child_column", "child_rows"
    ) == [("destination_account_id", 1)]


def test_strict_load_quarantines_long_names_id_collisions_and_orphans_once(star):
    batch_df = make_raw_payments_df(make_payment(5), make_payment(6, receiver="M" * 65))
    outcomes_df = gatekeeping.load_valid_rows(star, batch_df, "first")
    dimension_outcomes = ["KEY_TAKEN", "PUBLISHED", "TOO_LONG"]
    actual = [
        outcome
        for _, outcome in collect_sorted_rows(outcomes_df, "table_name", "outcome")
    ]
    assert actual == [
        *dimension_outcomes,
        *dimension_outcomes,
        "MISSING_PARENT",
        "PUBLISHED",
    ]
    assert ("PUBLISHED",) not in collect_sorted_rows(
        gatekeeping.load_valid_rows(star, batch_df, "second"), "outcome"
    )
    assert [star.row_count(name) for name in loading.STAR_TABLES] == [2, 2, 2]
    assert [
        star.row_count(gatekeeping.quarantine_table_name(name))
        for name in loading.STAR_TABLES
    ] == [2, 2, 1]


@pytest.mark.usefixtures("as_if_large")
def test_unaffected_history_is_pruned_by_predicate_pushdown_without_joins(inputs):
    payments_df, accounts_df = (
        df.selectExpr("*", "false AS is_new")
        for df in (inputs.payments, inputs.accounts)
    )
    plan = get_executed_plan(
        changes.select_affected_payments(
            payments_df, accounts_df, Basis(700, Decimal(5)), Basis(730, Decimal(9))
        )
    )
    assert (
        re.search(r"PushedFilters: \[Or\(GreaterThanOrEqual\(step,670\)", plan)
        and "Join" not in plan
    )
