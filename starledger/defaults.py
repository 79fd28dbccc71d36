"""Default arguments for the predefined queries.

Age and freshness metrics depend on the as-of date. The queries pin that date to keep their results
reproducible; the underlying jobs always take it as an argument.
"""

from datetime import UTC, datetime

NOW = datetime(2026, 5, 5, 18, 30, tzinfo=UTC)
AS_OF = NOW.date()
RUN_DATE = AS_OF.replace(day=1)
HOST = "forge.example"
