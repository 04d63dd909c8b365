"""Make this package's functions usable on Python workers without installing it.

Functions sent to executors (pandas UDFs, ``mapInPandas`` and
``applyInPandas`` bodies) are pickled by value, so executors need neither
the package on their path nor a shipped archive.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

_done = False


def ship_by_value() -> None:
    global _done
    if not _done:
        cloudpickle.register_pickle_by_value(sys.modules["tidemark"])
        _done = True
