"""Brute-force reference implementations of logic that is hard to express in SQL."""

from collections import defaultdict

from tests.support.tables import run_sql_spec


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
        prev_row = row
    return prev_row[-1]


def exclusive_assignment(data_dir: str) -> list[dict]:
    """Greedily match each required first call, in deadline order, to its earliest unused call."""
    sort_columns = ("call_deadline", "blocked_at", "operation_id", "phone", "agent")
    obligations = {
        tuple(row[c] for c in sort_columns)
        for row in run_sql_spec(data_dir, "first_call_required")
    }
    call_times = defaultdict(set)
    assigned_times = defaultdict(set)
    results = []
    for call in run_sql_spec(data_dir, "exclude_phone_prefix"):
        if call["started_at"] is not None:
            call_times[call["phone"], call["agent"]].add(call["started_at"])
    for obligation in sorted(
        obligation for obligation in obligations if None not in obligation
    ):
        deadline, blocked_at, _, *join_key = obligation
        candidates = {
            time
            for time in call_times[tuple(join_key)]
            if blocked_at <= time <= deadline
        }
        called_at = min(candidates - assigned_times[tuple(join_key)], default=None)
        assigned_times[tuple(join_key)].add(called_at)
        verdict = "served" if called_at else "shared" if candidates else "no_call"
        results.append(
            {
                **dict(zip(sort_columns, obligation)),
                "called_at": called_at,
                "verdict": verdict,
            }
        )
    return results
