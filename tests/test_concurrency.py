"""Tests for running independent steps concurrently."""

from functools import partial
from threading import Barrier

import pytest

from footfall.concurrency import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    start_barrier = Barrier(3, timeout=60)

    def count_rows(n_rows):
        start_barrier.wait()
        return spark.range(n_rows).count()

    assert run_concurrently(
        spark, (partial(count_rows, n_rows) for n_rows in (30, 1, 2))
    ) == [30, 1, 2]


def test_error_is_raised_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: completed.append(spark.range(5).count())]
        )
    assert completed == [5]
