"""wxlake: a PySpark weather warehouse.

City lists and landed weather-service responses are loaded into a star schema (a city
dimension plus hourly history and realtime fact tables), enriched with Fahrenheit
temperatures, rolled up into daily marts, checked against data-quality rules and kept as
type-2 history.  Every step is a DataFrame transformation, so the same code runs on a laptop
and on a cluster; I/O lives at the edges in ``sources``, ``storage`` and ``streaming``.
"""

__version__ = "0.1.0"
