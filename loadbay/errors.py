"""Exceptions raised during a load."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException


class LoadError(Exception):
    """Raised when a load cannot run with the given inputs or target."""


class DefinitionError(LoadError):
    """Raised when a load definition fails validation.

    ``verdict`` is the error code: ``not_json``, ``bad_kind``, ``bad_field`` or ``bad_value``.
    """

    def __init__(self, verdict: str, reason: str):
        super().__init__(f"{verdict}: {reason}")
        self.verdict = verdict


# All exception types a failed load can raise, from either loadbay or Spark.
LOAD_FAILURES = (LoadError, PySparkException, Py4JJavaError)


def first_line(error: Exception) -> str:
    """Return the first line of the error message, omitting query plans and stack traces."""
    message = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    return message.strip().partition("\n")[0]
