"""Reports kept current incrementally: event streams and batch merges."""

from bizlens.streaming.balances import ledger_balance_upsert
from bizlens.streaming.hourly import click_hourly_activity_stream
from bizlens.streaming.sessions import click_inactivity_sessions_stream
from bizlens.streaming.visitors import click_rolling_visitors_approx
from bizlens.streaming.visits import click_visit_summary_stream

__all__ = [
    "click_hourly_activity_stream", "click_inactivity_sessions_stream", "click_rolling_visitors_approx",
    "click_visit_summary_stream", "ledger_balance_upsert",
]
