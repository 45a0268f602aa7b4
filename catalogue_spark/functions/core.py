"""Expression plumbing shared by the column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once.

    Column helpers that refer to their input several times would otherwise copy the input's
    whole expression tree into each reference; nested helpers then grow exponentially and
    the plan becomes slow to build. Binding the value as a lambda variable keeps the tree
    linear and evaluates the value once per row.
    """
    return F.get(F.transform(F.array(value), body), 0)
