"""Domain-neutral DataFrame operators."""

from bizlens.operators.asof import asof_rows
from bizlens.operators.balances import month_end_balances, signed_amount
from bizlens.operators.before_after import before_after, window_totals
from bizlens.operators.dealing import deal_rows, partitions_for
from bizlens.operators.funnel import every_add_funnel, single_add_funnel, visit_item_counts
from bizlens.operators.intervals import interval_join
from bizlens.operators.percentiles import approx_percentiles, exact_percentiles
from bizlens.operators.ranking import dense_rank_in_group, keep_extremes, top_k
from bizlens.operators.runs import consecutive_runs
from bizlens.operators.shares import pivot_share
from bizlens.operators.transitions import latest_state, spells

__all__ = [
    "approx_percentiles", "asof_rows", "before_after", "consecutive_runs",
    "dense_rank_in_group", "every_add_funnel", "exact_percentiles", "interval_join", "keep_extremes",
    "latest_state", "month_end_balances", "pivot_share", "signed_amount", "single_add_funnel",
    "spells", "top_k", "visit_item_counts", "window_totals",
]
