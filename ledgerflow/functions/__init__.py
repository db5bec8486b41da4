"""Column expressions: pure functions from Column to Column, all JVM-side."""

from ledgerflow.functions.columns import (
    AGE_BAND_EDGES,
    ALERT_TIME_FORMAT,
    age_band,
    age_years,
    date_from_millis,
    doc_id_from_key,
    event_time_from_millis,
    format_alert_time,
    hour_start,
    is_valid_key,
    signed_total,
    window_start,
    z_score,
)
