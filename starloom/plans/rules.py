"""Business rules of the sales warehouse: code lists, thresholds and bands."""

from __future__ import annotations

UNKNOWN = "n/a"

# Closed code lists, compared after trimming spaces and ignoring case.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Open list: country codes that get a standard name; other names pass through trimmed.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# ERP customer numbers may carry this prefix; location numbers carry a dash.
ERP_CUSTOMER_PREFIX = "NAS"
LOCATION_SEPARATOR = "-"

# Product keys: five-character category id, a dash, then the product number.
CATEGORY_ID_LENGTH = 5
PRODUCT_NUMBER_FROM = 7

# Plausibility bounds of the checks.
RAW_DATE_MIN = 19000101
RAW_DATE_MAX = 20500101
OLDEST_PLAUSIBLE_BIRTHDATE = "1924-01-01"

# Customer segments: lifespan in months and lifetime sales.
SEGMENT_MIN_MONTHS = 12
SEGMENT_SPEND = 5000

# Bands: (upper bound, label, inclusive); the first matching band wins and
# anything else, NULL included, takes the default label.
COST_BANDS = [(100, "Below 100", False), (500, "100-500", True), (1000, "500-1000", True)]
COST_BAND_DEFAULT = "Above 1000"
AGE_BANDS = [(20, "Under 20", False), (29, "20-29", True), (39, "30-39", True), (49, "40-49", True)]
AGE_BAND_DEFAULT = "Above 50"
# Product revenue segments, checked from the top: (lower bound, label, inclusive).
PRODUCT_SEGMENTS = [(50000, "High-Performer", False), (10000, "Mid-Range", True)]
PRODUCT_SEGMENT_DEFAULT = "Low-Performer"
