"""Domain constants for the shop. All values are matched exactly, including case and whitespace."""

from datetime import timedelta

# Sentinel user id for logged-out events.
UNKNOWN_USER_ID = -1
USER_TYPES = ["registered", "inferred", "unknown"]

ORDER_STATUSES = ["Processing", "Shipped", "Complete", "Cancelled", "Returned"]

# Event types that count as page views, and those that form the purchase funnel, in step order.
PAGE_VIEW_TYPES = ["home", "department", "product"]
FUNNEL_STEPS = ["home", "department", "product", "cart", "purchase"]
FUNNEL_STEP_NUMBERS = list(range(1, len(FUNNEL_STEPS) + 1))

# Maps event types to session outcomes in priority order; the first matching entry applies.
SESSION_OUTCOMES = {
    "cancel": "cancelled",
    "purchase": "purchased",
    "cart": "cart_abandoned",
}
DEFAULT_OUTCOME = "browse_only"

# Inactivity gap after which the tracker starts a new session.
SESSION_TIMEOUT = timedelta(minutes=30)
