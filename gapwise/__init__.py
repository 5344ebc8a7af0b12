"""Batch and streaming sessionisation on Spark, with timeouts that depend on the event type."""

from gapwise.operators.bursts import SessionRollup
from gapwise.operators.decode import decode_events, usable
from gapwise.operators.eviction import Eviction
from gapwise.operators.sessionize import sessionize
from gapwise.rule import BY_ARRIVAL, BY_EVENT_TIME, LogLayout, PerEventGap, SessionRule
from gapwise.spark import build_session

__all__ = [
    "BY_ARRIVAL",
    "BY_EVENT_TIME",
    "Eviction",
    "LogLayout",
    "PerEventGap",
    "SessionRollup",
    "SessionRule",
    "build_session",
    "decode_events",
    "sessionize",
    "usable",
]
