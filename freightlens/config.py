"""Business literals of the freight cost report, in one place.

Operators take these as default arguments, so a different organisation or a
different reporting scope can pass its own values without touching code.
"""

from __future__ import annotations

# Key of one stored charge: a delivery item, a transport leg and a charge name.
CHARGE_KEY = ("delivery_id", "item_nr", "product_id", "leg_type", "charge_name")

# Grain of the pivoted item rows.
ITEM_KEY = ("delivery_id", "item_nr", "product_id")

# Delivery item without product, the grain of the source-side checks.
DELIVERY_ITEM = ("delivery_id", "item_nr")

# Report scope: costed flag, directions, relative quarters and the
# non-freight delivery types that are left out.
COSTED = "Y"
DIRECTIONS = ("OB",)
QUARTERS = (-5, 0)
EXCLUDED_DELIVERY_TYPES = ("NL", "NLCC", "LR")

# Leg types and the three leg buckets the pivot fills; carriers of the line
# haul come from its first leg.
LEG_LINE_HAUL = ("LH1", "LH2", "LH3")
LEG_LINE_HAUL_PRIMARY = "LH1"
KNOWN_LEGS = ("SEG1", "LH1", "LH2", "LH3", "FL")
LEG_BUCKETS = {
    "sg": ("SEG1",),
    "lh": ("LH1", "LH2", "LH3"),
    "fl": ("FL",),
}

# The charge name a report in scope may contain.
BASE_CHARGE = "BASE FREIGHT"

# Soft-delete indicator, compared after trimming and upper-casing.
DELETED = "D"

# Product hierarchy: reporting scope type, owning team and group-name prefix.
HIERARCHY_SCOPE = "OPH"
HIERARCHY_OWNER = "Ops Finance"
HIERARCHY_PREFIX = "OPH"

# Previous hierarchy: hierarchy code and report category.
LEGACY_HIERARCHY = "OPH"
LEGACY_CATEGORY = "rpt_All"

# Product groups dropped from the report (compared case-sensitively by default).
EXCLUDED_GROUPS = ("OPH_Software_Other",)

# Channel detail codes (upper-cased, exact) and the sales channel of each.
CHANNELS = {
    "ONLINE:ONLINE": "ONLINE",
    "RETAIL:RETAIL": "RETAIL",
    "RETAIL RPLN:RETAIL REPLENISH": "RETAIL",
    "INTRCO:INTERCOMPANY": "RESELLER",
    "RSLR:RESELLER": "RESELLER",
    "EDU:EDUCATION": "EDUCATION",
}

# Ship-point type values.
RETAIL_STORE = "RETAIL STORE"
HUB_TYPES = ("RETAIL STORE", "HUB", "HUB-RETURN")
# A store code: R followed by one to four digits and nothing else.
STORE_CODE_PATTERN = r"^R[0-9]{1,4}\z"

# Origin given to unmapped store and hub ship points.
DC_OUTBOUND = "DC_OUTBOUND"

# Pickup category meaning "no pickup".
NO_PICKUP = "$NA"

# Final-leg carrier types that make an AMR shipment a parcel shipment.
PARCEL_CARRIER_TYPES = ("PARCEL", "POSTAL")

# Deployment-mix pattern of the flows restated under proxy destinations.
PROXY_PATTERN = "INTERNATIONAL_FD_BULK%"

# Value of the dataset tag column of the report.
DATASET_TAG = "V2"

# Tolerance of the leg-cost additivity check, in USD.
COST_TOLERANCE = "0.01"
