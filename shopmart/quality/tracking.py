"""Audit of the assumptions that the web facts make about tracking data.

The facts use the tracker's session ids, sequence numbers and URIs as is. A single anomalous row
is not an error, so these are violation rates to monitor rather than pass/fail tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide, zeroifnull

from shopmart.models.vocabulary import UNKNOWN_USER_ID

_KNOWN_USER_SQL = f"nullif(user_id, {UNKNOWN_USER_ID})"

# Maps each assumption to two per-session aggregates: (checked count, violation count).
ASSUMPTIONS = {
    "product_event_names_a_product": (
        "count_if(event_type = 'product')",
        "count_if(event_type = 'product' and ifnull(viewed_product_id, '') = '')",
    ),
    "department_event_names_a_department": (
        "count_if(event_type = 'department')",
        "count_if(event_type = 'department' and ifnull(viewed_brand, '') = '')",
    ),
    "session_views_a_product": ("1", "count_if(event_type = 'product') = 0"),
    "session_has_one_login_at_most": (
        "1",
        f"min({_KNOWN_USER_SQL}) < max({_KNOWN_USER_SQL})",
    ),
    "session_starts_at_one": ("1", "min(sequence_number) != 1"),
    "session_skips_no_number": (
        "1",
        "max(sequence_number) != count(distinct sequence_number)",
    ),
    "session_repeats_no_number": ("1", "count(*) != count(distinct sequence_number)"),
}


def audit_tracking(parsed_events: DataFrame) -> DataFrame:
    """Count the events or sessions `checked` and the `violations` for each `assumption`."""
    metrics = [metric for pair in ASSUMPTIONS.values() for metric in pair]
    sessions = parsed_events.groupBy("session_id").agg(
        *[expr(f"bigint({metric}) as figure_{i}") for i, metric in enumerate(metrics)]
    )
    totals = sessions.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in sessions.columns[1:]]
    )
    stack_rows = [
        f"'{name}', figure_{2 * i}, figure_{2 * i + 1}"
        for i, name in enumerate(ASSUMPTIONS)
    ]
    return totals.selectExpr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) as (assumption, checked, violations)"
    ).withColumn("violation_rate", try_divide("violations", "checked"))
