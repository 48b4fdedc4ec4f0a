"""Submit one Spark job per table side by side, so that small tables don't queue up."""

import logging
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field
from threading import Lock
from typing import Any

from pyspark import SparkContext

from lakeferry.settings import PARALLEL_LOADS

log = logging.getLogger(__name__)

# Thread-local Spark properties by which a caller labels, pools and cancels its jobs.
_JOB_PROPERTIES = (
    "spark.jobGroup.id",
    "spark.job.description",
    "spark.job.tags",
    "spark.scheduler.pool",
)


class TablesFailed(RuntimeError):
    """Some tables of a job failed; the others were completed."""


@dataclass
class Outcomes:
    """What a job over many tables returned for each, and the errors of those that failed."""

    succeeded: dict[str, Any] = field(default_factory=dict)
    failed: dict[str, Exception] = field(default_factory=dict)

    @property
    def status_code(self) -> int:
        return 500 if self.failed else 200

    def or_raise(self) -> dict[str, Any]:
        """The results, for callers that can't go on with some tables missing."""
        if self.failed:
            first_error = next(iter(self.failed.values()))
            raise TablesFailed(f"failed for {', '.join(self.failed)}") from first_error
        return self.succeeded


def parallel_map(
    action: Callable, items: Iterable, threads: int = PARALLEL_LOADS
) -> list:
    """Apply `action` to every item, under the caller's job group, and keep the items' order."""
    context = SparkContext.getOrCreate()
    inherited = {name: context.getLocalProperty(name) for name in _JOB_PROPERTIES}

    def inherit() -> None:
        for name, value in inherited.items():
            if value is not None:
                context.setLocalProperty(name, value)

    with ThreadPoolExecutor(threads, initializer=inherit) as pool:
        futures = [pool.submit(copy_context().run, action, item) for item in items]
    return [future.result() for future in futures]


def for_each_table(action: Callable[[str], Any], names: Iterable[str]) -> Outcomes:
    """Run `action` for every table. One that fails is logged and doesn't stop the others."""

    def attempt(name: str) -> Any:
        try:
            return action(name)
        except Exception as error:
            log.error("table %s failed: %s", name, error)
            return error

    outcomes = Outcomes()
    names = sorted(names)
    for name, result in zip(names, parallel_map(attempt, names)):
        (outcomes.failed if isinstance(result, Exception) else outcomes.succeeded)[
            name
        ] = result
    return outcomes


def shared_property(compute: Callable) -> property:
    """A property that is computed once, even if the jobs of several tables ask at once."""
    lock = Lock()
    slot = f"_computed{compute.__name__}"

    def get(owner: Any) -> Any:
        with lock:
            if not hasattr(owner, slot):
                setattr(owner, slot, compute(owner))
        return getattr(owner, slot)

    return property(get, doc=compute.__doc__)
