"""Job-wide rate limiting and retries that honor Retry-After, to keep paid model calls within quota."""

import math
import random
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from email.utils import mktime_tz, parsedate_tz
from functools import partial
from threading import Lock

from pyspark import TaskContext
from pyspark.sql import SparkSession

from filingscope.settings import Pacing

_CALLING_TASKS_KEY = "filingscope.callingTasks"
_MIN_WAIT_SECONDS = 0.05


def is_free(model) -> bool:
    """Return whether the model is marked ``free``, meaning that caching its output per text costs more than it saves."""
    return getattr(model, "free", False)


def get_pacing(model) -> Pacing | None:
    return getattr(model, "pacing", None)


class TokenBucket:
    """Enforces one task's share of a rate limit across all of its threads.

    Tokens are issued at fixed wall-clock times and assigned round-robin to the ``tasks``, so all tasks, including later
    and retried ones, stay within the overall rate without coordination. A bucket starts empty and its capacity is its
    share of the burst; excess tokens are discarded. Clock skew between machines can shorten the interval for one call
    per task, but cannot increase the rate.
    """

    def __init__(
        self, pacing: Pacing = Pacing(), task: int = 0, tasks: int = 1, clock=time
    ):
        self._rate = pacing.calls_per_second
        self._capacity = pacing.burst // tasks
        self._task = task
        self._tasks = tasks
        self._clock = clock
        self._unspent = self._upcoming() if self._rate else 0
        self._held_until, self._lock = 0.0, Lock()

    @classmethod
    def of_this_task(cls, pacing: Pacing) -> "TokenBucket":
        context = TaskContext.get()
        if context is None:
            return cls(pacing)
        num_tasks = int(
            context.getLocalProperty(_CALLING_TASKS_KEY) or pacing.max_tasks
        )
        if pacing.calls_per_second and context.partitionId() >= num_tasks:
            raise RuntimeError(
                f"the rate limit is shared among {num_tasks} tasks, but this step calls from more"
            )
        return cls(pacing, context.partitionId(), num_tasks)

    def _upcoming(self) -> int:
        return math.ceil((self._clock.time() * self._rate - self._task) / self._tasks)

    def _sleep_until(self, timestamp: float) -> None:
        if (seconds := timestamp - self._clock.time()) > 0:
            self._clock.sleep(seconds)

    def hold(self, seconds: float) -> None:
        """Block all threads from acquiring tokens for the given number of seconds."""
        self._held_until = max(self._held_until, self._clock.time() + seconds)

    def take(self) -> None:
        """Acquire a token, blocking until one is available."""
        with self._lock:
            while True:
                self._sleep_until(self._held_until)
                if self._rate:
                    token_index = max(self._unspent, self._upcoming() - self._capacity)
                    self._unspent = token_index + 1
                    self._sleep_until(
                        (token_index * self._tasks + self._task) / self._rate
                    )
                if self._clock.time() >= self._held_until:
                    return


@contextmanager
def calling_tasks(spark: SparkSession, tasks: int) -> Iterator[None]:
    """Set the number of tasks that share the rate limit for Spark jobs submitted from this thread."""
    spark.sparkContext.setLocalProperty(_CALLING_TASKS_KEY, str(tasks))
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(_CALLING_TASKS_KEY, None)


def _parse_retry_after(value) -> float | None:
    try:
        return float(value) if math.isfinite(float(value)) else None
    except (TypeError, ValueError):
        date = parsedate_tz(str(value))
        return mktime_tz(date) - time.time() if date else None


def get_retry_after(error: Exception) -> float | None:
    """Return the requested retry delay in seconds, from the response headers or the error's ``retry_after``."""
    headers = getattr(getattr(error, "response", error), "headers", None) or {}
    headers = {name.lower(): value for name, value in headers.items()}
    if (milliseconds := _parse_retry_after(headers.get("retry-after-ms"))) is not None:
        return milliseconds / 1000
    return _parse_retry_after(
        headers.get("retry-after", getattr(error, "retry_after", None))
    )


def _is_transient_error(error: Exception) -> bool:
    status = getattr(error, "status_code", None)
    if isinstance(status, int):
        return status in (408, 429) or status >= 500
    # Match on class names, since client libraries define their own network exceptions.
    return any(
        keyword in error_type.__name__
        for error_type in type(error).__mro__
        for keyword in ("Connection", "Timeout")
    )


@dataclass(frozen=True)
class Retries:
    """Retries transient failures with exponential backoff and jitter.

    A Retry-After delay does not count as an attempt, and pauses all of the task's calls. These delays may total at most
    ``patience_seconds`` per call.
    """

    attempts: int = 4
    first_pause_seconds: float = 1.0
    patience_seconds: float = 3600.0

    def run(self, call: Callable, bucket: TokenBucket | None = None):
        bucket = bucket or TokenBucket()
        failures = 0
        total_delay = 0.0
        while True:
            bucket.take()
            try:
                return call()
            except Exception as error:
                if (delay := get_retry_after(error)) is not None:
                    delay = max(delay, _MIN_WAIT_SECONDS)
                    if (total_delay := total_delay + delay) > self.patience_seconds:
                        raise
                    bucket.hold(delay)
                elif (failures := failures + 1) < self.attempts and _is_transient_error(
                    error
                ):
                    time.sleep(
                        self.first_pause_seconds
                        * 2 ** (failures - 1)
                        * random.uniform(0.5, 1.5)
                    )
                else:
                    raise


class PacedModel:
    """Base class for models that rate-limit every attempt with ``pacing`` and retry failed calls with ``retries``."""

    pacing: Pacing
    retries: Retries

    def open_unpaced(self) -> Callable:
        raise NotImplementedError

    def open(self) -> Callable:
        call = self.open_unpaced()
        bucket = TokenBucket.of_this_task(self.pacing)
        return lambda *args: self.retries.run(partial(call, *args), bucket)


@dataclass(frozen=True)
class RateLimitedWrapper(PacedModel):
    """Wraps any embedder or chat model as a ``PacedModel`` with the same name."""

    model: object
    pacing: Pacing = Pacing()
    retries: Retries = Retries()

    @property
    def name(self) -> str:
        return self.model.name

    def open_unpaced(self) -> Callable:
        return self.model.open()


def with_rate_limit(model, calls_per_second: float | None = None):
    """Add Retry-After handling and an optional rate limit. A free model is returned unchanged if no rate is given."""
    if is_free(model) and calls_per_second is None:
        return model
    if not isinstance(model, PacedModel):
        model = RateLimitedWrapper(model, get_pacing(model) or Pacing())
    if calls_per_second is None:
        return model
    return replace(
        model, pacing=replace(model.pacing, calls_per_second=calls_per_second)
    )
