"""Column helpers: every function returns a Spark ``Column`` (JVM-side, codegen'd)."""

from tripcraft.functions.columns import (
    NULL_KEY_SENTINEL,
    calendar_date,
    epoch_micros,
    epoch_millis,
    fill_default,
    from_epoch_millis,
    from_epoch_seconds,
    hours_between,
    map_codes,
    minutes_between,
    month_start,
    parse_wall_clock,
    safe_cast,
    snake_case,
    surrogate_key,
    wall_clock_text,
)
