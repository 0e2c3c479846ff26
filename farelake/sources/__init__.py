"""Readers for landed trip files, monthly files, the landing manifest and the lookup tables."""

from farelake.sources.feed import (
    LandedFeed,
    LayoutError,
    conform_layout,
    file_schema_check,
    read_landed_feed,
    read_manifest,
    read_trip_table,
    schema_differences,
    tag_source_month,
    validate_layout,
)
from farelake.sources.lookups import (
    PAYMENT_LABELS,
    payment_labels,
    read_payment_codes,
    read_quality_rules,
)
from farelake.sources.months import month_file_name, month_label, read_month_file, read_month_files

__all__ = [
    "LandedFeed",
    "LayoutError",
    "PAYMENT_LABELS",
    "conform_layout",
    "file_schema_check",
    "month_file_name",
    "month_label",
    "payment_labels",
    "read_landed_feed",
    "read_manifest",
    "read_month_file",
    "read_month_files",
    "read_payment_codes",
    "read_quality_rules",
    "read_trip_table",
    "schema_differences",
    "tag_source_month",
    "validate_layout",
]
