"""Column-level rules: text, time, geometry and risk labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body) -> Column:
    """Evaluate ``body(v)`` with ``v`` bound to ``value`` once.

    A rule that looks at its input several times would otherwise copy the whole
    input expression into the plan at every use; binding it through a
    one-element ``transform`` keeps plans linear in the number of rules.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
