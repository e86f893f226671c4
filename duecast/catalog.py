"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from duecast.plans import (
    evaluation,
    features,
    ingest,
    labels,
    ledger,
    model_inputs,
    monthly,
    panel,
    portfolio,
    quality,
    sampling,
    scoring,
    training,
)
from duecast.streaming import jobs as streams

MODULES = (
    monthly,
    ingest,
    panel,
    ledger,
    labels,
    features,
    model_inputs,
    sampling,
    training,
    evaluation,
    scoring,
    quality,
    portfolio,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
