"""Making functions that run in Python workers independent of how the
package is installed on the executors.

Functions handed to ``mapInPandas`` are pickled with the job.  Modules that
define such functions call ``ship_by_value(__name__)`` so that their code
travels by value and executors need not have ``feedmill`` installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
