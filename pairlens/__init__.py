"""pairlens: record-pair comparison jobs on Apache Spark.

The library builds pair tables from person records, rolls values up per
entity, scores pairs with comparison levels (exact match, string
similarities, date differences, array overlap, token rarity, geographic
distance, vector cosine) and counts, filters or clusters the results.
Every job is a DataFrame plan; Python runs only inside Arrow-batched UDFs
for the three string measures Spark lacks.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run on Python workers (Arrow UDFs, mapInPandas bodies) are
# shipped by value, so workers need not have this package on their path.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
