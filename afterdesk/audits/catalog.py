"""Registry of the three audits, for jobs that run them together."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from afterdesk.audits import calls, sms, status
from afterdesk.audits.findings import Findings
from afterdesk.concurrency import run_concurrently
from afterdesk.rules import DEFAULT_RULES, Rules
from afterdesk.schemas import BLOCKS, CALLS, CASES, CHANGES, MESSAGES


@dataclass(frozen=True)
class Audit:
    """An audit definition: name, input tables, finding names, and validation and run functions."""

    name: str
    tables: tuple[str, str]
    findings: tuple[str, ...]
    check_inputs: Callable[[DataFrame, DataFrame], None]
    run: Callable[..., Findings]

    def inputs(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        return [tables[name] for name in self.tables]


AUDITS = (
    Audit(
        "status", (CHANGES, CASES), status.FINDINGS, status.check_inputs, status.audit
    ),
    Audit("sms", (MESSAGES, CASES), sms.FINDINGS, sms.check_inputs, sms.audit),
    Audit("call", (BLOCKS, CALLS), calls.FINDINGS, calls.check_inputs, calls.audit),
)
AUDIT_NAMES = tuple(audit.name for audit in AUDITS)

# Event-time column for each finding.
FINDING_TIME_COLUMNS = {
    "status_mismatch": "changed_at",
    "status_only": "changed_at",
    "case_only": "auth_at",
    "invalid_key": "changed_at",
    "missing_sms": "operation_at",
    "missing_case": "operation_at",
    "missing_first_call": "blocked_at",
    "missing_callback": "blocked_at",
    "sla_breach": "blocked_at",
    "cancelled_call": "started_at",
}


def select_audits(names: Iterable[str]) -> list[Audit]:
    """Return the named audits. Raise ``ValueError`` if ``names`` is empty or has an unknown name."""
    requested = set(names)
    if not requested or not requested <= set(AUDIT_NAMES):
        raise ValueError(
            f"choose audits among {', '.join(AUDIT_NAMES)}, not {sorted(requested)}"
        )
    return [audit for audit in AUDITS if audit.name in requested]


def run_all_audits(
    tables: Mapping[str, DataFrame],
    rules: Rules = DEFAULT_RULES,
    scope: Sequence[str] = (),
) -> Findings:
    """Run all audits concurrently on ``tables``, keyed by table name, and return their findings."""
    tasks = [
        partial(audit.run, *audit.inputs(tables), rules, scope) for audit in AUDITS
    ]
    results = run_concurrently(tables[CASES].sparkSession, *tasks)
    return {name: df for findings in results for name, df in findings.items()}
