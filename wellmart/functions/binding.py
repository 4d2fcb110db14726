"""Let-bindings for reusing an intermediate value within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how ``body`` references it.

    Spark does not eliminate common subexpressions across ``when`` branches or lambda calls.
    """
    return transform(array(value), lambda bound: body(bound))[0]
