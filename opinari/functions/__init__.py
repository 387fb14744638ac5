"""Column expressions. Everything here builds JVM-side expressions; nothing runs Python per row."""

from opinari.functions.text import (
    clean_text, clean_text_adhoc, fold_accents, clean_text_folded, strip_text, split_words,
)
from opinari.functions.time import (
    parse_event_time, resolve_event_time, utc_date, day_string, iso_timestamp_string,
    day_range_filter,
)
from opinari.functions.hashing import seeded_unit, seeded_bucket

__all__ = [
    "clean_text", "clean_text_adhoc", "fold_accents", "clean_text_folded", "strip_text",
    "split_words", "parse_event_time", "resolve_event_time", "utc_date", "day_string",
    "iso_timestamp_string", "day_range_filter", "seeded_unit", "seeded_bucket",
]
