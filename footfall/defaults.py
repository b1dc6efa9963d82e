"""Default job settings. Each can be overridden where it is used."""

# Kafka topic of the app log, and consumer group of the daily-active-device job.
TOPIC = "ODS_BASE_LOG"
GROUP = "dau_app_group"

# Time zone used to derive dates and hours.
ZONE = "UTC"

# Micro-batch interval, and TTL of a daily seen-device set, measured from its last session start.
BATCH_SECONDS = 5
SET_TTL_SECONDS = 24 * 3600

# Maximum arrival-time lag of a partition behind the others before state eviction stops waiting.
PARTITION_LAG_HOURS = 6

# Daily index names are this prefix followed by the date as yyyyMMdd.
INDEX_PREFIX = "dau_info_"

# Movie search defaults: query phrase, page size and highlight tags.
SEARCH_PHRASE = "operation red sea"
PAGE_SIZE = 2
HIGHLIGHT_TAGS = ("<span color='red'>", "</span>")
