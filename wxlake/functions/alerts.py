"""Weather alert labels and the rules that check them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Labels in the order they are tried: the first rule that holds wins.
ALERT_LABELS = ("Hot Day", "Cold Day", "Breezy Day", "Normal")
HOT_ABOVE_F = 85.0
COLD_BELOW_F = 59.0
BREEZY_ABOVE_MS = 4.0


def classify_alert(temp_f: Column | str, wind_speed: Column | str, hot_above: float = HOT_ABOVE_F,
                   cold_below: float = COLD_BELOW_F, breezy_above: float = BREEZY_ABOVE_MS) -> Column:
    """``Hot Day`` if temp > 85 F, else ``Cold Day`` if temp < 59 F, else ``Breezy Day`` if wind
    > 4 m/s, else ``Normal``.

    Comparisons are strict; a NULL value fails its rules, so a NULL temperature falls through to
    the wind rule and then to ``Normal``.
    """
    t = F.col(temp_f) if isinstance(temp_f, str) else temp_f
    w = F.col(wind_speed) if isinstance(wind_speed, str) else wind_speed
    return (F.when(t > hot_above, F.lit(ALERT_LABELS[0]))
            .when(t < cold_below, F.lit(ALERT_LABELS[1]))
            .when(w > breezy_above, F.lit(ALERT_LABELS[2]))
            .otherwise(F.lit(ALERT_LABELS[3])))


@dataclass(frozen=True)
class ConsistencyRule:
    """A label and the bound its value must pass: a row labelled ``label`` violates the rule
    when ``column`` compared with ``bound`` by ``violates_when`` holds."""

    label: str
    column: str
    violates_when: str  # one of "<=", ">=", "<", ">"
    bound: float

    def violation(self) -> Column:
        value = F.col(self.column)
        cmp = {"<=": value <= self.bound, ">=": value >= self.bound,
               "<": value < self.bound, ">": value > self.bound}[self.violates_when]
        return (F.col("weather_alert") == F.lit(self.label)) & cmp


#: The literal consistency rules: Extreme Heat needs > 100 F, Extreme Cold < 32 F and High Winds
#: > 20 m/s.  The daily mart never emits these labels, so on untampered data nothing violates.
LITERAL_CONSISTENCY_RULES = (
    ConsistencyRule("Extreme Heat", "avg_temp_fahrenheit", "<=", 100.0),
    ConsistencyRule("Extreme Cold", "avg_temp_fahrenheit", ">=", 32.0),
    ConsistencyRule("High Winds", "avg_wind_speed", "<=", 20.0),
)

#: Rules matching the labels the daily mart does emit.
DAILY_LABEL_RULES = (
    ConsistencyRule("Hot Day", "avg_temp_fahrenheit", "<=", HOT_ABOVE_F),
    ConsistencyRule("Cold Day", "avg_temp_fahrenheit", ">=", COLD_BELOW_F),
    ConsistencyRule("Breezy Day", "avg_wind_speed", "<=", BREEZY_ABOVE_MS),
)
