"""Named queries. Each takes a SparkSession and the directory of landed tables, and returns a DataFrame.

Each module has a ``<module>_sql`` counterpart with DuckDB SQL reference implementations of its exact
(non-approximate) queries, written for clarity rather than scale. The tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Discover all named queries: public functions in this package that require only ``spark`` and ``data_dir``."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__):
        module = importlib.import_module(f"{__name__}.{module_info.name}")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            required_params = [
                p.name
                for p in inspect.signature(function).parameters.values()
                if p.default is p.empty
            ]
            if required_params == ["spark", "data_dir"] and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))
