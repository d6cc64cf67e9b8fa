"""Helpers to avoid repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` in a generator so that downstream filters reuse its result instead of recomputing it.

    When pushing a predicate below a projection, the optimiser inlines the projected expression
    once per reference. Predicates on a generator's output are not pushed down.
    """
    return explode(array(expr))
