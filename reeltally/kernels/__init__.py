"""NumPy kernels that run inside tasks, on data that Spark has partitioned and shuffled."""

import sys

from pyspark import cloudpickle

# Serialize the kernels with their tasks, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit batches by row count only. A byte limit makes Spark measure the batch after every row.
ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
