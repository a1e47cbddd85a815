"""Registry of all jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillcast.plans import (
    categories,
    correlations,
    distributions,
    exploration,
    forecasts,
    influence,
    ingest,
    inputs,
    openings,
    predictions,
    quality,
    segments,
    study,
    summary,
    tuning,
)
from tillcast.streaming import jobs as streams

Job = Callable[..., DataFrame]

# Job modules, in analysis pipeline order.
_MODULES = (
    ingest,
    quality,
    distributions,
    categories,
    openings,
    correlations,
    exploration,
    segments,
    inputs,
    predictions,
    influence,
    tuning,
    summary,
    study,
    forecasts,
    streams,
)

# Sort keys for displaying reports. The first entry whose columns are all present in the result is used.
_DISPLAY_SORT_KEYS = (
    ("report_order",),
    ("section", "revenue_rank"),
    ("dimension", "revenue_rank"),
    ("revenue_rank",),
    ("model_name", "dimension", "predicted_rank"),
    ("model_name", "predicted_rank"),
    ("dimension", "predicted_rank"),
    ("predicted_rank",),
    ("model", "driver_rank"),
    ("driver_rank", "decile"),
    ("city", "feature_rank"),
    ("feature_rank",),
    ("importance_rank",),
    ("correlation_rank",),
    ("model_rank",),
    ("x_rank",),
    ("rmse", "model"),
    ("model_name", "bin"),
    ("feature", "bin"),
    ("bin",),
    ("record_id",),
    ("plan_id",),
    ("cluster_id",),
    ("open_year", "open_month"),
    ("open_year",),
)


def _is_job(member: object, module: ModuleType) -> bool:
    """Check for a public function defined in ``module`` that requires only ``spark`` and ``data_dir`` and returns a DataFrame."""
    if (
        not inspect.isfunction(member)
        or member.__module__ != module.__name__
        or member.__name__.startswith("_")
    ):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, parameter in signature.parameters.items()
        if parameter.default is parameter.empty
    ]
    return (
        required_params == ["spark", "data_dir"]
        and signature.return_annotation is DataFrame
    )


JOBS: dict[str, Job] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if _is_job(member, module)
}


def describe_job(job: Job) -> str:
    """Return the first line of the job's docstring with double backticks removed."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")


def accepts_option(job: Job, option: str) -> bool:
    """Return whether the job accepts the given option, such as ``output_dir``."""
    return option in inspect.signature(job).parameters


def get_display_sort_keys(df: DataFrame) -> tuple[str, ...]:
    """Return the columns to sort a job's result by for display, or an empty tuple if it has no natural order."""
    return next(
        (
            sort_keys
            for sort_keys in _DISPLAY_SORT_KEYS
            if set(sort_keys) <= set(df.columns)
        ),
        (),
    )
