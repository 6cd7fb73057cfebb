"""DataFrame-to-DataFrame operators shared by batch jobs and streams."""

from orderlens.operators.enrich import enrich_events, keep_valid_events, with_event_fields
from orderlens.operators.lateness import event_lateness_profile, resent_message_summary
from orderlens.operators.metrics import (
    daily_brand_revenue,
    daily_category_revenue,
    daily_country_orders,
    daily_cross_border_orders,
    daily_payment_stats,
    daily_payment_stats_order_grain,
    null_profile,
)
from orderlens.operators.reports import (
    category_ranking,
    category_units_mix,
    payment_distribution,
    payment_distribution_amount,
    stored_event_count,
    stored_event_peek,
    top_categories,
    top_countries,
    top_countries_revenue,
)
from orderlens.operators.skew import frequent_keys, salted_left_join
from orderlens.operators.validation import (
    classify_messages,
    message_rejection_summary,
    quarantine_rejected_messages,
    rejected_messages,
)

__all__ = [
    "category_ranking",
    "category_units_mix",
    "classify_messages",
    "daily_brand_revenue",
    "daily_category_revenue",
    "daily_country_orders",
    "daily_cross_border_orders",
    "daily_payment_stats",
    "daily_payment_stats_order_grain",
    "enrich_events",
    "event_lateness_profile",
    "frequent_keys",
    "keep_valid_events",
    "message_rejection_summary",
    "null_profile",
    "payment_distribution",
    "payment_distribution_amount",
    "quarantine_rejected_messages",
    "rejected_messages",
    "resent_message_summary",
    "salted_left_join",
    "stored_event_count",
    "stored_event_peek",
    "top_categories",
    "top_countries",
    "top_countries_revenue",
    "with_event_fields",
]
