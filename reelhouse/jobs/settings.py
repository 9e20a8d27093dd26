"""Run parameters of the jobs."""

from datetime import datetime, timezone

UTC = timezone.utc

# Run time of a transform or ingest run; every row it appends carries this stamp.
RUN_TS = datetime(2025, 1, 10, 0, 0, 0, tzinfo=UTC)
# Load time of the export that the withdrawal job takes back.
WITHDRAWN_LOAD = datetime(2025, 1, 5, 3, 0, 0, tzinfo=UTC)
# Cutoff recorded by the watermark job.
WATERMARK_CUTOFF = datetime(2025, 1, 9, 3, 0, 0, 1, tzinfo=UTC)
# Text searched by the title search job.
SEARCH_TEXT = "Limited Series"
# Ranks kept by the top-word and top-title reports.
TOP_WORDS = 20
TOP_TITLES = 5
# Share of export rows that makes a title heavy.
HEAVY_SHARE = 0.01
