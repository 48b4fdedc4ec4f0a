"""Platform defaults. Each can be overridden through a job parameter."""

from datetime import timedelta

# Replication: tables or key ranges copied concurrently, and the truncation limit for large values.
PARALLEL_LOADS = 8
LARGE_VALUE_BYTES = 32 * 1024

# Warehouse: the age after which only an initial load picks up a file, the sync interval and time
# budget, and the table freshness thresholds.
HISTORIC_AFTER = timedelta(days=7)
SYNC_PERIOD = timedelta(hours=3)
SYNC_BUDGET = timedelta(seconds=900)
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 24

# Loads and compaction: the maximum files per scan, which also bounds the size of each file listing.
FILES_AT_ONCE = 10_000

# Compaction: the target file size, and the number of file batches rewritten concurrently.
MEGABYTE = 1024 * 1024
FILESIZE_MB = 64
MAX_CONCURRENT_BATCHES = 16

# REST service: the only flag value that triggers a full load, the ids per list page, the rate
# limit, and the retry policy for failed fetches.
FULL_LOAD = "1"
PAGE_SIZE = 1000
RATE_LIMIT = 10
RATE_PERIOD = timedelta(seconds=5)
MAX_RETRIES = 5
RETRY_DELAY = timedelta(seconds=5)
# How often a live extraction commits its calls. Bounds the rework after a restart or lost task.
COMMIT_INTERVAL = timedelta(minutes=10)

# Streaming: the number of buckets that state is partitioned into by key. Fixed at state creation.
STATE_BUCKETS = 32

# Delivery: the buffer flush thresholds, and the debounce period before the catalog is rebuilt.
BUFFER_BYTES = 64 * MEGABYTE
BUFFER_INTERVAL = timedelta(seconds=60)
SETTLE_TIME = timedelta(seconds=120)
