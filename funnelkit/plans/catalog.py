"""Every named job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from funnelkit.plans import demo, funnel, models, reports, store, streams, views

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    """Public job functions of the plan modules, keyed by function name."""
    found: dict[str, Job] = {}
    for module in (funnel, reports, views, store, models, streams, demo):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            if name in ("build_store", "landed_store", "view_funnels", "refresh_views"):
                continue
            found[name] = fn
    return dict(sorted(found.items()))
