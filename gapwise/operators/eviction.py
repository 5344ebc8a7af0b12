"""Session state eviction in a streaming job, after which a key's next event opens a new session."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import unix_micros, when

from gapwise.operators.watermark import watermark_ms
from gapwise.rule import STATE_TTL_MS


@dataclass(frozen=True)
class Eviction:
    """Policy that ends a session by state TTL or event-time timer, without a new event for its key.

    Attributes:
        lifetime_ms: the state TTL, measured from when the session's last event was seen. Events
            need a ``seen_at`` timestamp.
        timers: also evict a session when the watermark advances and reaches its expiry. Events
            need the columns added by :func:`gapwise.operators.watermark.with_high_water_mark`.
    """

    lifetime_ms: int = STATE_TTL_MS
    timers: bool = True

    @property
    def remembered(self) -> dict[str, str]:
        """Names and types of the last event's columns that must be stored in session state."""
        return {
            "seen_at": "timestamp",
            **({"high_water_ms": "bigint"} if self.timers else {}),
        }

    @property
    def clocks(self) -> tuple[str, ...]:
        """Names of the columns that record the stream's progress when an event arrived."""
        return ("seen_at", "high_water_before_ms") if self.timers else ("seen_at",)

    def cause(
        self,
        expiry: Column,
        state: Column,
        now: Column,
        high_water_ms: Column | None = None,
    ) -> Column:
        """Return the eviction cause (``timer`` or ``ttl``), or null if not yet evicted.

        Args:
            expiry: the session's expiry.
            state: a struct with the :attr:`remembered` columns.
            now, high_water_ms: the :attr:`clocks` columns.
        """
        idle_us = unix_micros(now) - unix_micros(state["seen_at"])
        ttl_cause = when(idle_us >= self.lifetime_ms * 1_000, "ttl")
        if not self.timers:
            return ttl_cause
        fired = (high_water_ms > state["high_water_ms"]) & (
            watermark_ms(high_water_ms) >= expiry
        )
        return when(fired, "timer").otherwise(ttl_cause)
