"""Default job parameters.

Timestamps are fixed rather than read from the system clock, so a job called with only an input
directory is reproducible. Scheduled runs pass their own; the CLI defaults `clock` to now.
"""

from datetime import UTC, datetime, timedelta

CURRENT_TIME = datetime(2025, 3, 10, tzinfo=UTC)
CHANGED_SINCE = datetime(2025, 3, 3, tzinfo=UTC)
SNAPSHOT_TIME = datetime(2025, 2, 10, tzinfo=UTC)
LOG_CUTOFF = datetime(2025, 2, 24, tzinfo=UTC)
PUSH_CUTOFF = datetime(2025, 3, 8, tzinfo=UTC)

LOOKBACK = timedelta(hours=1)
DEDUP_DELAY = timedelta(days=1)
SESSION_GAP = timedelta(minutes=30)
OFFER_DEADLINE = timedelta(minutes=10)

PAGE_LIMIT = 100
BUNDLE_SIZE = 25
MAX_TYPED_COLUMNS = 5_000

# Record partitioning: days per time period, and target row count per tenant group.
PERIOD_DAYS = 14
GROUP_ROWS = 5_000_000

# Approximate upper bound on the records rewritten by one update to a published table.
PART_ROWS = 1_000_000

APPID = "brivano-league"
DBNAME = "season"

# Body fields that reference other records of the same tenant by ID.
LINK_MEMBERS = ("parent", "team", "home", "away")

# Collections backed by a typed input table named app_<collection>.
TYPED_COLLECTIONS = ("teams", "matches")
