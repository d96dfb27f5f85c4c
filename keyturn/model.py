"""Domain constants and fixed settings for rollover monitoring."""

# Monitoring goals: publication on name servers, propagation to resolver caches, and validation of the zone.
PUBLICATION = "pubdelay"
PROPAGATION = "propdelay"
TRUST_CHAIN = "trustchain"
DELAY_GOALS = (PUBLICATION, PROPAGATION)
GOALS = (*DELAY_GOALS, TRUST_CHAIN)

# A goal used only by commands: it reads trust-chain results to find vantage points to exclude.
GROUND_TRUTH = "groundtruth"

RECORD_TYPES = ("dnskey", "ds")
TEST_NAMES = ("valid", "bogus")
IP_FAMILIES = ("4", "6")

# Display names of the key classes shown in reports. Revoked and non-standard keys are only counted.
KEY_ROLES = {"256": "ZSK", "257": "KSK", "DS": "DS"}

# DNSKEY flags of a key-signing key, before and after revocation.
KSK_FLAGS, REVOKED_KSK_FLAGS = 257, 385

REPORTED_STATES = ("secure", "insecure", "bogus")
STATES = (*REPORTED_STATES, "inconsistent")
UNRELIABLE_STATES = ("bogus", "inconsistent")

HOUR_S = 3600
DAY_S = 86400

# Defaults for unset zone settings.
DEFAULT_TTL_S = 3600
DEFAULT_PUB_INTERVAL_S = 300

# RFC 5011 hold-down time: resolvers trust a new key after seeing it this long, and should see a revoked key as long.
HOLD_DOWN_S = 30 * DAY_S

# Incremental fetches start this long before the latest stored result, to pick up late-arriving results.
OVERLAP_S = 300
# Lookback window for a reporting command without a start date, measured from when it was issued.
LOOK_BACK_S = 8400
# A measurement without a start date begins this long after it was requested.
START_LEAD_S = 60
# Probes spread their polls over the polling interval minus this margin.
SPREAD_MARGIN_S = 20
# The UDP payload size that probes advertise.
UDP_PAYLOAD_BYTES = 1232
# Requesting this many probes selects every probe on the platform.
ALL_PROBES = 10_000

# Join key between stored rows and the registry: a row belongs to a measurement only if all of these columns match.
MEASUREMENT_KEY = ["msm_id", "monitoring_goal", "query_type", "target"]
# Identifies the data for one report: a zone and goal, plus a record type for the delay goals.
ANALYSIS_KEY = ["zone_id", "analysis"]
# Identifies a key as observed in the DNS. Keys of the same class with colliding tags are indistinguishable.
DNS_KEY = ["zone_id", "key_class", "key_tag"]
