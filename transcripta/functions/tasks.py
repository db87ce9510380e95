"""Make this package's Python functions available inside Spark's Python workers.

Grouped pandas functions are pickled on the driver and run in worker
processes.  Pickling this package's functions by value means a cluster does
not need the package installed on every executor image.
"""

from __future__ import annotations

import sys

_DONE = False


def ship_package() -> None:
    global _DONE
    if _DONE:
        return
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["transcripta"])
    _DONE = True
