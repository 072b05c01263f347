"""Parse scraped pages, JSON responses and files from economic publishers into dated tables."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers by value so that executors do not need this package installed.
# This rules out `type` statements, because their aliases are only pickled by reference.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
