"""Name -> report function, for every report in ``bizlens.plans``.

Report functions are the public functions of the plan modules whose names
start with their domain prefix; each takes ``(spark, data_dir)`` plus
keyword parameters and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bizlens import streaming
from bizlens.plans import clickstream, delivery, ledger, sales, subscriptions

_PREFIXES = {
    delivery: "delivery_",
    subscriptions: "subs_",
    ledger: "ledger_",
    sales: "sales_",
    clickstream: "click_",
}


def _collect() -> dict[str, Callable[..., DataFrame]]:
    out: dict[str, Callable[..., DataFrame]] = {}
    for module, prefix in _PREFIXES.items():
        for name, obj in vars(module).items():
            if name.startswith(prefix) and callable(obj) and getattr(obj, "__module__", "") == module.__name__:
                out[name] = obj
    for name in streaming.__all__:
        out[name] = getattr(streaming, name)
    return out


REPORTS: dict[str, Callable[[SparkSession, str], DataFrame]] = _collect()
