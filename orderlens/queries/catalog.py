"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = (
    "loading",
    "exploration",
    "quality",
    "segmentation",
    "sales",
    "shipping",
    "risk",
    "baskets",
    "refresh",
    "streams",
    "estimates",
    "predictions",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = (importlib.import_module(f"{__package__}.{topic}") for topic in TOPICS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
