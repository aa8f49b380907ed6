"""Structured Streaming jobs over a folder where flight-feed CSV files keep arriving."""

from tarmac.streaming.feed import (
    feed_delays_by_airline,
    feed_late_departures,
    ingest_flight_feed,
    read_feed_stream,
)

__all__ = ["feed_delays_by_airline", "feed_late_departures", "ingest_flight_feed", "read_feed_stream"]
