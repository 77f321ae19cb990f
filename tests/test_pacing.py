"""Tests for rate limiting and Retry-After handling, using a fake clock."""

import time
from email.utils import formatdate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from filingscope.models.embedders import HashingEmbedder
from filingscope.models.hosted import HostedChat
from filingscope.models.pacing import (
    Retries,
    TokenBucket,
    get_retry_after,
    with_rate_limit,
)
from filingscope.settings import Pacing
from tests.fakes import ServiceError


class FakeClock:
    def __init__(self, now: float = 1000.0):
        self.now = now

    def time(self) -> float:
        return self.now

    def sleep(self, seconds: float) -> None:
        self.now += seconds


@given(
    st.lists(
        st.lists(st.floats(0, 3), min_size=1, max_size=25), min_size=1, max_size=5
    ),
    st.integers(0, 12),
)
def test_uncoordinated_tasks_respect_global_rate_limit(pauses_per_task, burst):
    call_times = []
    for task, pauses in enumerate(pauses_per_task):
        clock = FakeClock(1000 + pauses[0])
        for _attempt in range(2):
            bucket = TokenBucket(
                Pacing(calls_per_second=10, burst=burst),
                task,
                len(pauses_per_task),
                clock,
            )
            for pause in pauses:
                bucket.take()
                call_times.append(clock.now)
                clock.sleep(pause + 1e-4)
    call_times = np.sort(call_times)
    for lag in range(1, len(call_times)):
        assert (call_times[lag:] - call_times[:-lag]).min() >= (lag - burst) / 10 - 1e-6


def test_token_bucket_sustains_full_rate_and_caps_idle_refill_at_burst():
    clock = FakeClock()
    bucket = TokenBucket(
        Pacing(calls_per_second=10, burst=6), task=1, tasks=2, clock=clock
    )
    for _ in range(50):
        bucket.take()
    assert clock.now == pytest.approx(1009.9)
    clock.now = 2000.0
    for _ in range(3):
        bucket.take()
    assert clock.now == 2000.0
    bucket.take()
    assert clock.now == pytest.approx(2000.1)


def test_parses_all_retry_after_formats():
    custom_error = RuntimeError()
    custom_error.retry_after = 3
    header_cases = [
        {"Retry-After": "2"},
        {"retry-after-ms": "250", "retry-after": "1"},
        {"Retry-After": "soon"},
        None,
    ]
    assert get_retry_after(custom_error) == 3 and [
        get_retry_after(ServiceError(429, headers)) for headers in header_cases
    ] == [2, 0.25, None, None]
    assert (
        58
        < get_retry_after(
            ServiceError(
                503, {"Retry-After": formatdate(time.time() + 60, usegmt=True)}
            )
        )
        <= 60
    )


def test_retry_after_is_respected_and_consumes_wait_budget_but_not_attempts():
    clock, call_times = FakeClock(), []

    def call_service() -> str:
        call_times.append(clock.now)
        if len(call_times) % 4:
            raise ServiceError(429, {"Retry-After": "7"})
        return "answer"

    assert Retries(attempts=1).run(call_service, TokenBucket(clock=clock)) == "answer"
    assert call_times == [1000, 1007, 1014, 1021]
    with pytest.raises(ServiceError):
        Retries(patience_seconds=20).run(call_service, TokenBucket(clock=clock))
    assert len(call_times) == 7


def test_rate_limit_applies_to_any_model_and_preserves_other_pacing_settings():
    local_model = HashingEmbedder()
    hosted_model = HostedChat(dict, pacing=Pacing(max_tasks=3))
    assert (
        with_rate_limit(local_model) is local_model
        and with_rate_limit(hosted_model) is hosted_model
    )
    assert with_rate_limit(hosted_model, 5).pacing == Pacing(
        max_tasks=3, calls_per_second=5
    )
    assert (
        with_rate_limit(local_model, 500).name == local_model.name
        and with_rate_limit(local_model, 500).open()(["a"]).sum() == 1
    )
    with pytest.raises(ValueError):
        with_rate_limit(hosted_model, 0)
