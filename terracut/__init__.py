"""Terracut: extract regions from map releases, load them into tables and analyse them with Spark."""

import sys

from pyspark import cloudpickle

from terracut.model import (
    DEFAULT_DATASETS,
    DEFAULT_REGION,
    DEFAULT_RELEASE,
    Dataset,
    Region,
)

__all__ = ["DEFAULT_DATASETS", "DEFAULT_REGION", "DEFAULT_RELEASE", "Dataset", "Region"]

# Pickle the package's UDFs by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
