"""Status audit: reconcile each card's latest manual status with its CRM case.

Staff append the case's transaction id to the comment of a suspension. The next change, a release
or a withdrawal, has no id of its own and inherits it from the suspension.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterdesk import scratch
from afterdesk.audits.findings import Findings
from afterdesk.audits.preparation import prepare_cases, parse_time_column
from afterdesk.functions.identifiers import parse_txn_id
from afterdesk.operators.history import latest_per_key
from afterdesk.operators.joins import join_on, never_broadcast, without_match
from afterdesk.operators.running import with_global_row_number
from afterdesk.operators.shaping import conform_by_name
from afterdesk.rules import DEFAULT_RULES, Rules, StatusRule
from afterdesk.schemas import CASES, CHANGES, require_columns

FINDINGS = ("status_mismatch", "status_only", "case_only", "invalid_key")

CHANGE_COLUMNS = ("pan", "changed_at", "new_status", "comment")
CASE_COLUMNS = (
    "txn_id",
    "card_state",
    "fraud_flag",
    "auth_at",
    "event_user",
    "interaction_user",
)

# Tie-breaker for equal timestamps: the change loaded first is treated as the newer one.
LOAD_ORDER = ("src_order",)


def check_inputs(
    changes: DataFrame, cases: DataFrame, load_order: Sequence[str] = LOAD_ORDER
) -> None:
    """Raise an error if either input is missing a required column."""
    require_columns(changes, CHANGES, [*CHANGE_COLUMNS, *load_order])
    require_columns(cases, CASES, CASE_COLUMNS)


def latest_first_order(load_order: Sequence[str] = LOAD_ORDER) -> list[Column]:
    """Return the sort order for a card's changes: latest first, null timestamps last."""
    return [F.desc_nulls_last("changed_at"), *map(F.asc, load_order)]


def oldest_first(load_order: Sequence[str] = LOAD_ORDER) -> list[Column]:
    """Return the exact reverse of :func:`latest_first_order`."""
    return [F.asc_nulls_first("changed_at"), *map(F.desc, load_order)]


def recency(*payload_columns: str) -> Column:
    """Return a struct ordered by recency, so ``max`` finds the latest change without a sort."""
    return F.struct(
        "changed_at", F.bitwise_not("src_order").alias("precedence"), *payload_columns
    )


def exclude_auto_locks(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Drop automatic changes made by the card processor. Null statuses are kept."""
    return changes.where(~F.col("new_status").eqNullSafe(rules.ignored_status))


def derive_txn_key(changes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add ``txn_key``: the comment suffix for suspensions, and null for other changes."""
    suffix = F.right(F.col("comment"), F.lit(rules.key_width))
    return changes.withColumn(
        "txn_key", F.when(F.col("new_status") == rules.keyed_status, suffix)
    )


def prepare_manual_changes(
    changes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Filter to manual changes, parse ``changed_at`` and derive each row's own ``txn_key``."""
    manual_changes = exclude_auto_locks(
        conform_by_name(changes, drop=["service"]), rules
    )
    return derive_txn_key(parse_time_column(manual_changes, "changed_at", rules), rules)


def sort_status_history(manual_changes: DataFrame) -> DataFrame:
    """Sort manual changes by card and timestamp, both descending, and number them as ``line_no``."""
    return with_global_row_number(
        manual_changes, [F.desc_nulls_last("pan"), *latest_first_order()], "line_no"
    )


def get_latest_statuses(
    changes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    load_order: Sequence[str] = LOAD_ORDER,
) -> DataFrame:
    """Return the latest manual change per card, with its ``txn_key`` and parsed ``txn_id``.

    A missing key is inherited from the immediately preceding change only. A malformed key is not
    replaced and yields a null ``txn_id``.
    """
    latest = latest_per_key(
        prepare_manual_changes(changes, rules),
        [*scope, "pan"],
        latest_first_order(load_order),
        inherited_key=F.col("txn_key"),
    )
    return (
        latest.withColumn("txn_key", F.coalesce("txn_key", "inherited_key"))
        .withColumn("txn_id", parse_txn_id(F.col("txn_key")))
        .drop("inherited_key")
    )


def quarantine_invalid_keys(statuses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the latest statuses into rows with a valid transaction id and rows without one."""
    return statuses.where(F.col("txn_id").isNotNull()), statuses.where(
        F.col("txn_id").isNull()
    )


def _case_contradicts(rule: StatusRule) -> Column:
    matches_rule = F.col("card_state").eqNullSafe(rule.card_state)
    if rule.fraud_flag is not None:
        matches_rule &= F.col("fraud_flag").eqNullSafe(rule.fraud_flag)
    return ~matches_rule


def contradicted_statuses(rules: Rules = DEFAULT_RULES) -> Column:
    """Return an array of the statuses that conflict with a case's card state or fraud flag.

    A null in the case never matches the value that a rule requires.
    """
    statuses = [
        F.when(_case_contradicts(rule), rule.status) for rule in rules.status_rules
    ]
    return F.array_except(
        F.array(*statuses).cast("array<string>"), F.array(F.lit(None))
    )


def expected_status(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the status of the first rule that a case satisfies, or null if there is none."""
    allowed = [
        F.when(~_case_contradicts(rule), rule.status) for rule in rules.status_rules
    ]
    return F.coalesce(*allowed, F.lit(None).cast("string"))


def has_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether any rule covers a change's status."""
    return F.col("new_status").isin([rule.status for rule in rules.status_rules])


def violates_rule(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a joined status-case row violates a status rule."""
    return F.array_contains(contradicted_statuses(rules), F.col("new_status"))


def match_status_to_cases(
    statuses: DataFrame, cases: DataFrame, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Join statuses to cases on ``txn_id`` and ``extra_keys``.

    Case columns whose names collide with status columns are prefixed with ``case_``.
    """
    keys = ["txn_id", *extra_keys]
    collisions = (set(statuses.columns) & set(cases.columns)) - set(keys)
    renamed_cases = conform_by_name(
        cases, rename={name: f"case_{name}" for name in collisions}
    )
    return join_on(statuses, renamed_cases, keys, match_nulls=False)


def find_status_rule_violations(
    statuses: DataFrame,
    cases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return the status-case pairs that violate a rule.

    Each case is exploded into one row per conflicting status, and the status is added to the join
    key. Compliant pairs are never produced, even when many cards and cases share a placeholder id.
    """
    exploded_cases = cases.withColumn(
        "new_status", F.explode(contradicted_statuses(rules))
    )
    return match_status_to_cases(
        statuses, never_broadcast(exploded_cases), [*scope, "new_status"]
    )


def find_statuses_without_case(
    valid_statuses: DataFrame, cases: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the latest statuses whose transaction id matches no case."""
    return without_match(valid_statuses, cases, ["txn_id", *scope], match_nulls=False)


def find_cases_without_status(
    cases: DataFrame, statuses: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return cases whose transaction id is null or matches no card's latest status."""
    return without_match(cases, statuses, ["txn_id", *scope], match_nulls=False)


def audit(
    changes: DataFrame,
    cases: DataFrame,
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    load_order: Sequence[str] = LOAD_ORDER,
) -> Findings:
    """Run the status audit. ``load_order`` lists the tie-breaker columns for equal timestamps."""
    check_inputs(changes, cases, load_order)
    latest = scratch.materialize(get_latest_statuses(changes, rules, scope, load_order))
    valid_statuses, invalid_statuses = quarantine_invalid_keys(latest)
    cases = prepare_cases(cases, rules)
    return {
        "status_mismatch": find_status_rule_violations(
            valid_statuses, cases, rules, scope
        ),
        "status_only": find_statuses_without_case(valid_statuses, cases, scope),
        "case_only": find_cases_without_status(cases, valid_statuses, scope),
        "invalid_key": invalid_statuses,
    }
