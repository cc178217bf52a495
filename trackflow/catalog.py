"""Every named query of the library, by name, for the command line and for discovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackflow.plans import (
    archive,
    behaviour,
    commits,
    devices,
    legacy,
    log_audit,
    places,
    presence,
    readings,
    recovery,
    sketches,
    steps,
    streams,
    traces,
    tracks,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    readings, presence, devices, log_audit, commits, legacy, traces, sketches,
    streams, archive, places, behaviour, steps, tracks, recovery,
)
_EXCLUDED = {
    "load_readings", "load_rejects", "log_stream", "run_connected_devices", "run_archive", "live_totals_as_of",
    "decoded_log", "readable_records", "device_arrivals_batch",
}
_RENAMED = {"offset_high_water_query": "offset_high_water"}


def all_queries() -> dict[str, Query]:
    """Public functions of the plan modules that take (spark, data_dir), by query name."""
    found: dict[str, Query] = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or name in _EXCLUDED or not callable(fn):
                continue
            if getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(getattr(fn, "__code__", None).co_varnames[:2]) if hasattr(fn, "__code__") else []
            if params == ["spark", "data_dir"]:
                found[_RENAMED.get(name, name)] = fn
    return dict(sorted(found.items()))
