"""Exception types that a job can record and recover from."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

# Exceptions raised by Spark or the storage layer when a job fails.
JOB_ERRORS = (OSError, Py4JJavaError, PySparkException)
