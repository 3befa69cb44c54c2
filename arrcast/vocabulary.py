"""Keys and labels shared by all tables. IDs are unique only within a company."""

COMPANY_KEY = ["company_id"]
COMPANY_MONTH_KEY = ["company_id", "month"]
CUSTOMER_KEY = ["company_id", "customer_id"]
CUSTOMER_MONTH_KEY = [*CUSTOMER_KEY, "month"]
PRODUCT_KEY = ["company_id", "product_id"]
LINE_ITEM_KEY = ["company_id", "contract_id", "customer_id", "product_id"]
DEAL_KEY = ["company_id", "opportunity_id"]
SNAPSHOT_KEY = [*DEAL_KEY, "snapshot_date"]
FEATURE_MONTH_KEY = ["company_id", "month", "customer_id", "feature_key"]
RENEWAL_KEY = [*CUSTOMER_KEY, "renewal_month"]

# A forecast has one row per segment, month and scenario; a time series tracks one segment and scenario across months.
SEGMENT_MONTH_KEY = ["company_id", "month", "segment"]
FORECAST_KEY = [*SEGMENT_MONTH_KEY, "scenario"]
SERIES_KEY = ["company_id", "segment", "scenario"]

SCENARIOS = ("base", "upside", "downside")
SEGMENTS = ("enterprise", "large", "medium", "smb")
ENTERPRISE_LARGE_SEGMENTS = ("enterprise", "large")
SEGMENT_GROUPS = ("enterprise_large", "mid_smb")
PRODUCT_FAMILIES = ("a", "b", "c", "d")
BILLING_FREQUENCIES = ("monthly", "annual")
STATUSES = ("active", "non_renewing", "cancelled")
DEAL_TYPES = ("new_biz", "expansion", "renewal")
FEATURES = ("feature_a", "feature_b", "feature_c")
SLOPE_BUCKETS = ("declining", "flat", "growing")

# Sales stages, in the order a deal passes through them.
OPEN_STAGES = ("prospecting", "discovery", "proposal", "negotiation")
CLOSED_STAGES = ("closed won", "closed lost")
STAGES = (*OPEN_STAGES, *CLOSED_STAGES)

# Label for rollup totals across segments or features. Staged labels are lowercase, so they cannot collide with it.
ALL = "All"

# The key columns with the highest cardinality.
ENTITY_ID_COLUMNS = ("customer_id", "opportunity_id", "entity_id")
