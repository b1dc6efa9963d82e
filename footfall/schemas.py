"""Schemas for the input tables and the records shared across jobs."""

APP_LOG_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, msg_key string, msg_value string, "
    "arrived_at timestamp"
)
OFFSET_COMMITS_SCHEMA = (
    "commit_id bigint, topic string, group_id string, partition_id bigint, until_offset bigint, "
    "committed_at timestamp"
)
SUBSCRIPTIONS_SCHEMA = "group_id string, topic string, reset_policy string"
SEEN_DEVICES_SCHEMA = "dt string, mid string, expires_at timestamp"
DEVICE_LABELS_SCHEMA = "mid string, is_bot boolean, reviewed_at timestamp"
MOVIES_SCHEMA = "doc_id bigint, name string, score double, synopsis string"
MOVIE_SUBMISSIONS_SCHEMA = "id string, movie_name string"
SEARCH_REQUESTS_SCHEMA = "request_id bigint, query_text string, sort_order string, page_from int, page_size int"

# The activity record: device, account, area, channel, app version, event date, hour and timestamp.
ACTIVITY_SCHEMA = "mid string, uid string, ar string, ch string, vc string, dt string, hr string, ts bigint"
ACTIVITY_COLUMNS = ("mid", "uid", "ar", "ch", "vc", "dt", "hr", "ts")

INDEX_DOCUMENT_SCHEMA = f"index_day string, {ACTIVITY_SCHEMA}"
INDEX_WRITES_SCHEMA = f"write_id bigint, batch_id bigint, {INDEX_DOCUMENT_SCHEMA}"
REJECT_SCHEMA = "topic string, partition_id bigint, msg_offset bigint, reason string, msg_value string"

# A valid message parsed into typed fields.
RECORD_SCHEMA = (
    "partition_id bigint, msg_offset bigint, mid string, uid string, ar string, ch string, "
    "vc string, has_page boolean, page_id string, last_page_id string, ts bigint, dt string, "
    "hr string"
)

# Fields extracted from the "common" and "page" objects of the JSON payload.
COMMON_FIELDS = ("mid", "uid", "ar", "ch", "vc")
PAGE_FIELDS = ("page_id", "last_page_id")

# Key columns.
TOPIC_PARTITION_KEY = ("topic", "partition_id")
MESSAGE_POSITION_KEY = ("topic", "partition_id", "msg_offset")
CONSUMER_OFFSET_KEY = ("topic", "group_id", "partition_id")
DEVICE_DAY_KEY = ("dt", "mid")
DOCUMENT_KEY = ("index_day", "mid")

# Total orderings of messages within a topic: by broker arrival time and by device event time.
ARRIVAL_ORDER = ("arrived_at", "partition_id", "msg_offset")
EVENT_ORDER = ("ts", "partition_id", "msg_offset")
