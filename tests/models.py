"""Row-by-row reference implementation of the staged log, used to validate the set-based operators."""

import random
from dataclasses import dataclass, field

from tests.support import make_step_call


@dataclass
class StagedRun:
    """Staged log state for one run. Output rows are (call_seq, table_name, insert_count, finished)."""

    history: list[tuple[int, int]] = field(default_factory=list)
    closed: list[tuple] = field(default_factory=list)
    open: tuple | None = None

    def log(self, call: dict) -> None:
        call_seq = call["call_seq"]
        table = call["target_table"]
        step = call["step_no"]
        row_count = int(call["row_count"] or 0)
        if step < 998 and not call["error_no"]:
            self.open = (
                call_seq,
                table,
                row_count
                + sum(n for prior_step, n in self.history if prior_step < step),
                "N",
            )
        elif self.open:
            self.closed.append((call_seq, self.open[1], self.open[2] + row_count, "Y"))
            self.open = None
        elif not self.history:
            self.closed.append((call_seq, table, row_count, "Y"))
        self.history.append((step, row_count))


STAGED_COLUMNS = ["call_seq", "table_name", "insert_count", "finished"]


def staged_rows(calls: list[dict]) -> list[tuple]:
    """Replay the calls in the given order and return the resulting closed and open rows."""
    runs = {}
    for call in calls:
        runs.setdefault(call["program_id"], StagedRun()).log(call)
    return [row for run in runs.values() for row in [*run.closed, run.open] if row]


def generate_irregular_calls(seed: int, count: int = 900) -> list[dict]:
    """Generate calls with sparse, ascending sequence numbers and random steps, skewed so one run has about a third."""
    rng = random.Random(seed)
    return [
        make_step_call(
            call_seq,
            rng.choice(
                [rng.randrange(1000), rng.randrange(12), rng.randrange(12), 100, 998]
            ),
            rng.choice([None, rng.randint(-50, 1000)]),
            rng.choice([None] * 6 + ["E1"]),
            program_id=f"W{max(0, rng.randint(-40, 80))}",
            target_table=rng.choice("ABC"),
        )
        for call_seq in sorted(rng.sample(range(-200_000, 600_000), count))
    ]
