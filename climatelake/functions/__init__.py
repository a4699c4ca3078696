"""Column functions: ``Column -> Column`` expressions that stay inside the JVM."""

from climatelake.functions.codes import (
    BOROUGH_BY_LETTER,
    borough_from_code,
    clean_code,
    district_from_code,
    pad_tract_code,
)
from climatelake.functions.values import (
    audit_timestamp,
    band,
    computed_once,
    decimal_text,
    epoch_to_timestamp,
    exact_mean,
    json_object,
    json_records,
    mark_json_numbers,
    mask_suppressed,
    parse_rate,
    response_rate,
    score_bucket,
    score_text,
    shortest_decimal_text,
    unmark_json_numbers,
    utc_date,
    utc_hour,
)

__all__ = [
    "BOROUGH_BY_LETTER", "audit_timestamp", "band", "borough_from_code", "clean_code",
    "computed_once", "decimal_text", "district_from_code", "epoch_to_timestamp", "exact_mean", "json_object",
    "json_records", "mark_json_numbers", "mask_suppressed", "pad_tract_code", "parse_rate", "response_rate", "score_bucket", "score_text",
    "shortest_decimal_text", "unmark_json_numbers", "utc_date", "utc_hour",
]
