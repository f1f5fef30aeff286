"""Column names of the specimen data model.

The 21 categorical feature columns of a specimen record, in model order
(argument order of ``predict`` and feature numbering order).
"""

FEATURE_COLUMNS = (
    "cap_shape",
    "cap_surface",
    "cap_color",
    "bruises",
    "odor",
    "gill_attachment",
    "gill_spacing",
    "gill_size",
    "gill_color",
    "stalk_shape",
    "stalk_root",
    "stalk_surface_above_ring",
    "stalk_surface_below_ring",
    "stalk_color_above_ring",
    "stalk_color_below_ring",
    "veil_type",
    "veil_color",
    "ring_number",
    "ring_type",
    "population",
    "habitat",
)

# The four cap columns used by the small README-style model.
CAP_COLUMNS = FEATURE_COLUMNS[:4]

# Fields of an uploaded specimen CSV file, in their usual header order.
UPLOAD_FIELDS = ("specimen_id", "site_id", "observed_at", "class") + FEATURE_COLUMNS

# Columns compared when listing what a corrected resubmission changed.
CORRECTION_COLUMNS = ("site_id", "collector", "observed_at", "class") + FEATURE_COLUMNS + ("notes",)

POSITIVE_CLASS = "e"
NEGATIVE_CLASS = "p"
