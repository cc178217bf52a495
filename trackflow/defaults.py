"""Default parameters of the connected-devices job."""

# Width of a micro-batch in seconds: readings are grouped on this clock.
BATCH_WIDTH_S = 5
# A device is new again after this many idle seconds (a gap of exactly this is not new).
DEVICE_TIMEOUT_S = 3600
# A protocol's running total restarts after this many seconds without a new device.
PROTOCOL_TIMEOUT_S = 3600
# Lifetime of a totals row.
TOTALS_TTL_S = 120
# Topic for protocols without a route of their own.
DEFAULT_TOPIC = "H02"
# Allowed lateness of a record behind what the stream has already seen.
ALLOWED_LATENESS = "24 hours"
