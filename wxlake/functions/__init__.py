"""Column -> Column building blocks shared by every job (all JVM-side, codegen friendly)."""

from wxlake.functions.aggregates import exact_mean, exact_sum
from wxlake.functions.alerts import (ALERT_LABELS, LITERAL_CONSISTENCY_RULES, ConsistencyRule,
                                     classify_alert)
from wxlake.functions.temperature import kelvin_to_fahrenheit, nan_to_null
from wxlake.functions.time import (day_epoch_bounds, epoch_to_timestamp, format_timestamp,
                                   hour_of, month_start, truncate_to_day, utc_date)
from wxlake.functions.keys import scd_hash, snapshot_key

__all__ = [
    "exact_mean", "exact_sum", "ALERT_LABELS", "LITERAL_CONSISTENCY_RULES", "ConsistencyRule",
    "classify_alert", "kelvin_to_fahrenheit", "nan_to_null",
    "day_epoch_bounds", "epoch_to_timestamp", "format_timestamp", "hour_of", "month_start",
    "truncate_to_day", "utc_date", "scd_hash", "snapshot_key",
]
