"""Resumable multi-step jobs."""

import logging
from collections.abc import Callable, Mapping

from lakeferry.plans.ledger import CompletionLedger

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a step fails. Earlier steps remain completed and later steps are not run."""

    def __init__(self, step: str) -> None:
        super().__init__(f"step '{step}' failed")
        self.step = step


def run_steps(
    steps: Mapping[str, Callable[[], object]],
    ledger: CompletionLedger,
    stop_after: str | None = None,
) -> bool:
    """Run steps in order, skipping completed ones. Return False if stopped by ``stop_after``.

    A crash can occur after a step runs but before it is recorded, so steps must be idempotent.
    """
    if stop_after is not None and stop_after not in steps:
        raise ValueError(f"no step '{stop_after}' among {', '.join(steps)}")
    for name, step in steps.items():
        if name in ledger:
            log.info("step '%s' is already done", name)
        else:
            try:
                step()
            except Exception as error:
                raise StepFailed(name) from error
            ledger.record(name)
            log.info("step '%s' done", name)
        if name == stop_after:
            return False
    return True
