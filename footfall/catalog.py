"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans.backtests import jobs as backtests
from footfall.plans.baselines import jobs as baselines
from footfall.plans.exploration import jobs as exploration
from footfall.plans.features import jobs as features
from footfall.plans.ingest import jobs as ingest
from footfall.plans.modelling import jobs as modelling
from footfall.plans.refresh import jobs as refresh
from footfall.plans.traffic import jobs as traffic
from footfall.streaming import jobs as streaming

# Every public function defined in a jobs module is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        baselines,
        backtests,
        features,
        modelling,
        traffic,
        ingest,
        exploration,
        refresh,
        streaming,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
