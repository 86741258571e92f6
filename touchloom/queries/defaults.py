"""Fixed defaults that keep query results deterministic."""

from datetime import UTC, datetime

RUN_ID = "first"
NEXT_RUN_ID = "second"

# Fixed timestamp used as the current time in query runs.
CLOCK = datetime(2024, 2, 26, 14, 37, 59, tzinfo=UTC)

# Watermark for incremental jobs: rows modified before this are treated as already processed.
LAST_RUN = datetime(2024, 1, 27, tzinfo=UTC)
