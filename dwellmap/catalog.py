"""Discovery of the jobs, streams and reports that can be run by name."""

import inspect
import pkgutil
from collections.abc import Callable, Iterator
from importlib import import_module


def _iter_public_functions(*packages: str) -> Iterator[Callable]:
    for package in map(import_module, packages):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    yield function


def _find_functions_by_prefix(package: str, prefix: str) -> dict[str, Callable]:
    by_name = {
        function.__name__: function for function in _iter_public_functions(package)
    }
    return {
        name.removeprefix(prefix): by_name[name]
        for name in sorted(by_name)
        if name.startswith(prefix)
    }


def jobs() -> dict[str, Callable]:
    """Return the ``run_*`` functions in :mod:`dwellmap.jobs`."""
    return _find_functions_by_prefix("dwellmap.jobs", "run_")


def get_streams() -> dict[str, Callable]:
    """Return the ``start_*`` functions in :mod:`dwellmap.streaming`."""
    return _find_functions_by_prefix("dwellmap.streaming", "start_")


def reports() -> dict[str, Callable]:
    """Return the functions whose first two parameters are ``spark`` and ``tables_dir``."""
    by_name = {
        function.__name__: function
        for function in _iter_public_functions(
            "dwellmap.plans", "dwellmap.models", "dwellmap.jobs"
        )
        if list(inspect.signature(function).parameters)[:2] == ["spark", "tables_dir"]
    }
    return dict(sorted(by_name.items()))
