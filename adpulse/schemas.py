"""Field lists of the inputs and column lists of the outputs."""

# Keys of one JSON ad event, in the order the parsed table carries them.
EVENT_KEYS = (
    "date", "hour", "time", "action", "media_id", "media_name", "media_industry",
    "video_resource_id", "video_name", "video_episode", "scene_id", "style_id", "ctype",
    "ad_id", "ad_name", "advertiser_id", "advertiser_name", "platform",
    "user_current_province", "user_current_city", "ui_sex", "ui_age", "user_id",
    "user_name", "user_interest", "device_fingerprint", "device_mac", "device_cpu",
    "device_brand", "device_model", "device_name", "device_memory", "device_sys_version",
    "device_network", "device_carrier",
)

# The 19 fields every hourly JSON report needs to be non-blank.
REPORT_FIELDS = (
    "date", "hour", "action", "media_id", "media_name", "media_industry",
    "video_resource_id", "video_name", "scene_id", "style_id", "ad_id", "ad_name",
    "advertiser_id", "advertiser_name", "platform", "user_current_province",
    "user_current_city", "ui_sex", "ctype",
)

# The fields a device behaviour record needs to be non-blank.
DEVICE_FIELDS = ("date", "hour", "device_fingerprint", "action", "time")
DEVICE_FIELDS_WITH_MAC = DEVICE_FIELDS + ("device_mac",)

# Message columns carried next to the parsed fields.
MESSAGE_POSITION = ("kafka_partition", "kafka_offset")

# Zero-based positions of the named fields of a pipe-delimited event line.
PIPE_POSITIONS = (
    ("event_type", 0), ("log_date", 1), ("log_hour", 2), ("media_id", 4),
    ("scene_id", 5), ("video_resource_id", 6), ("video_name", 7), ("style_id", 9),
    ("ad_id", 11), ("ad_name", 12), ("advertiser_id", 14),
)
PIPE_FIELDS = tuple(name for name, _ in PIPE_POSITIONS)

# Device behaviour record: (output column, event key); the first three are never defaulted.
DEVICE_RECORD = (
    ("log_date", "date"), ("log_hour", "hour"), ("device_fingerprint", "device_fingerprint"),
    ("device_cpu", "device_cpu"), ("device_brand", "device_brand"),
    ("device_model", "device_model"), ("device_name", "device_name"),
    ("device_memory", "device_memory"), ("device_mac", "device_mac"),
    ("device_system_version", "device_sys_version"), ("device_network", "device_network"),
    ("device_carrier", "device_carrier"), ("user_id", "user_id"),
    ("user_name", "user_name"), ("user_age", "ui_age"), ("user_sex", "ui_sex"),
    ("user_interest", "user_interest"), ("province", "user_current_province"),
    ("city", "user_current_city"), ("behavior", "action"), ("media_name", "media_name"),
    ("video_name", "video_name"), ("episode", "video_episode"), ("ad_id", "ad_id"),
    ("ad_name", "ad_name"), ("log_time", "time"),
)
DEVICE_RECORD_COLUMNS = tuple(out for out, _ in DEVICE_RECORD)

# Text shown for a device detail that was missing or empty ("not obtained").
NOT_OBTAINED = "未获取"

WAREHOUSE_COLUMNS = (
    "event_type", "log_date", "log_hour", "request_id", "media_id", "scene_id", "video_resource_id",
    "video_name", "video_episode", "style_id", "ctype", "ad_id", "ad_name", "advertiser_name",
    "advertiser_id", "platform", "province", "city", "sex", "device_fingerprint", "log_time", "dt")

# Schemas of the landed tables, read as declared instead of inferred from file footers.
_MESSAGE_DDL = ("msg_key string, value string, topic string, kafka_partition int, kafka_offset bigint, "
                "kafka_ts timestamp_ntz, ts_type int")
LANDED_TABLES = {
    "ad_messages": _MESSAGE_DDL,
    "profile_messages": _MESSAGE_DDL,
    "flume_lines": "line_id bigint, file_name string, line_no int, value string",
    "warehouse_adlog": ", ".join(f"{c} string" for c in WAREHOUSE_COLUMNS),
    "sdk_beacons": "line_id bigint, value string",
    "user_accounts": "account_id bigint, name string, age int",
}
