"""A service that is made up for the tests. It notes every call in a file, as it runs in tasks."""

from __future__ import annotations

import json
import sys
from dataclasses import dataclass, field
from pathlib import Path

import pandas as pd
from pyspark import cloudpickle

from windrow.sources.calls import Clock

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeClock(Clock):
    """Waits pass at once."""

    seconds = 1000.0

    def now(self) -> float:
        return self.seconds

    def sleep(self, seconds: float) -> None:
        self.seconds += seconds


@dataclass
class FakeService:
    """Answers are looked up by a request's parameter values, joined with dashes.

    Attributes:
        failures: How many times a request fails before it is answered.
        failed_logins: How many times connecting fails.
        fatal: A request that ends the task which makes it.
    """

    journal: Path
    answers: dict[str, list[dict]] = field(default_factory=dict)
    failures: dict[str, int] = field(default_factory=dict)
    failed_logins: int = 0
    fatal: str | None = None

    def connect(self) -> FakeService:
        if self.failed_logins:
            self.failed_logins -= 1
            raise ConnectionError("no login")
        return self

    def calls(self) -> list[dict]:
        lines = self.journal.read_text().splitlines() if self.journal.exists() else []
        return [json.loads(line) for line in lines]

    def _answer(self, fields: str, **parameters: str) -> pd.DataFrame | None:
        request = "-".join(parameters.values())
        if request == self.fatal:
            raise SystemExit("killed")
        with self.journal.open("a") as journal:
            journal.write(
                json.dumps({"request": request, "fields": fields, **parameters}) + "\n"
            )
        if self.failures.get(request, 0) > 0:
            self.failures[request] -= 1
            raise ConnectionError("no answer")
        return pd.DataFrame(self.answers[request]) if request in self.answers else None

    stock_basic = stock_company = stk_managers = share_float = _answer
