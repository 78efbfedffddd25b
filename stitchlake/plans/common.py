"""Defaults shared by the jobs."""

from __future__ import annotations

# Reference time of the jobs that look back from "now": the end of the event period.
DEFAULT_AS_OF = "2025-07-01 00:00:00"
