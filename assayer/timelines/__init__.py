"""Ordered per-key computations that stay parallel under heavy key skew."""

from assayer.timelines.scans import highest, latest, total
from assayer.timelines.timeline import Timeline

__all__ = ["Timeline", "highest", "latest", "total"]
