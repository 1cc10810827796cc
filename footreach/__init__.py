"""Walking access to public transit, computed on Spark.

The package turns a street map into a pedestrian network, snaps houses and stops to it and
routes between them. See ``plans`` for end-to-end jobs and ``operators`` for their building blocks.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
