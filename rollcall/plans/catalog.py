"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from rollcall.plans import (
    loading,
    maintenance,
    models,
    producing,
    reading,
    reports,
    streams,
)


def public_functions(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules`, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


PLANS = public_functions(
    producing, reading, loading, maintenance, reports, models, streams
)
