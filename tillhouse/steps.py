"""Concurrent execution of a job's per-table steps. Failures are reported without stopping independent steps."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.storage.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Step:
    """A named unit of work for one table."""

    name: str
    action: Callable[[], Any]


@dataclass(frozen=True)
class StepOutcome:
    """A step's return value, or the exception it raised."""

    name: str
    result: Any = None
    error: Exception | None = None


class JobFailed(RuntimeError):
    """Raised when any step of a job fails. ``outcomes`` covers every step that ran, including successful ones."""

    def __init__(self, outcomes: Sequence[StepOutcome]):
        super().__init__(
            "; ".join(
                f"{outcome.name} failed: {outcome.error}"
                for outcome in outcomes
                if outcome.error
            )
        )
        self.outcomes = list(outcomes)


def run_chains(
    spark: SparkSession, chains: Sequence[Sequence[Step]]
) -> list[StepOutcome]:
    """Run chains concurrently, each in order until its first failure. Raise ``JobFailed`` at the end if any failed."""
    with ThreadPoolExecutor(max(len(chains), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(_try_run_chain), chain)
            for chain in chains
        ]
        outcomes = [outcome for future in futures for outcome in future.result()]
    for outcome in outcomes:
        if outcome.error:
            raise JobFailed(outcomes) from outcome.error
    return outcomes


def run_steps(spark: SparkSession, steps: Sequence[Step]) -> list[StepOutcome]:
    """Run all steps concurrently. Raise ``JobFailed`` at the end if any failed."""
    return run_chains(spark, [[step] for step in steps])


def overwrite_all(dfs_by_table: Mapping[Table, DataFrame]) -> list[StepOutcome]:
    """Overwrite several tables concurrently."""
    steps = [
        Step(table.path, partial(table.overwrite, df))
        for table, df in dfs_by_table.items()
    ]
    return run_steps(next(iter(dfs_by_table)).spark, steps)


def _try_run_chain(chain: Sequence[Step]) -> list[StepOutcome]:
    outcomes = []
    for step in chain:
        outcomes.append(_try_run_step(step))
        if outcomes[-1].error:
            break
    return outcomes


def _try_run_step(step: Step) -> StepOutcome:
    try:
        result = step.action()
    except Exception as error:
        log.exception("%s failed", step.name)
        return StepOutcome(step.name, error=error)
    log.info("%s done: %s", step.name, result)
    return StepOutcome(step.name, result)
