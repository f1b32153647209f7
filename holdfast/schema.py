"""The activity log schema and constants for its known column values."""

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# One row per user event. `ts` and `registration` are epoch milliseconds; all fields are nullable.
LOG_SCHEMA = StructType(
    [
        StructField("user_id", StringType()),
        StructField("session_id", LongType()),
        StructField("item_in_session", LongType()),
        StructField("ts", LongType()),
        StructField("registration", LongType()),
        StructField("page", StringType()),
        StructField("status", LongType()),
        StructField("song", StringType()),
        StructField("length", DoubleType()),
        StructField("level", StringType()),
        StructField("gender", StringType()),
        StructField("user_agent", StringType()),
        StructField("auth", StringType()),
        StructField("first_name", StringType()),
        StructField("last_name", StringType()),
        StructField("method", StringType()),
        StructField("artist", StringType()),
        StructField("location", StringType()),
    ]
)
LOG_COLUMNS = tuple(LOG_SCHEMA.fieldNames())

# The pages whose visit counts are model features.
FEATURE_PAGES = (
    "About",
    "Add Friend",
    "Add to Playlist",
    "Downgrade",
    "Error",
    "Help",
    "Home",
    "Logout",
    "NextSong",
    "Roll Advert",
    "Save Settings",
    "Settings",
    "Submit Downgrade",
    "Submit Upgrade",
    "Thumbs Down",
    "Thumbs Up",
    "Upgrade",
)

# The two pages of the cancellation flow. Only the confirmation counts as a cancellation.
CANCEL_PAGE = "Cancel"
CONFIRMATION_PAGE = "Cancellation Confirmation"

KNOWN_PAGES = tuple(sorted((*FEATURE_PAGES, CANCEL_PAGE, CONFIRMATION_PAGE)))

# The HTTP status codes whose counts are model features.
KNOWN_STATUSES = (200, 307, 404)

# The paid subscription tier, and the placeholder for a missing categorical value.
PAID_LEVEL = "paid"
MISSING = "Missing"
