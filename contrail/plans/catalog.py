"""Every job and report in ``contrail.plans``, by name.

A job is a public function of ``(spark, root)`` returning a DataFrame,
defined in one of the plan modules; its name is the function's name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import anomaly, cleaning, congestion, incremental, ingest, loads, refresh, streams

PLAN_MODULES = (cleaning, congestion, anomaly, ingest, streams, loads, refresh, incremental)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    found = {}
    for module in PLAN_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns_frame = sig.return_annotation in ("DataFrame", DataFrame)
            if list(sig.parameters) == ["spark", "root"] and returns_frame:
                found[name] = fn
    return found
