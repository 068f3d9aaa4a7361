"""Schema of the long-format fact table that every job reads or writes.

A fact records the ``val`` that ``source`` reported for ``field`` on ``real_date``, for one
combination of dimension values. A stored row aggregates all facts with the same key, replacing
``val`` with ``val_count``, ``val_sum``, ``val_min`` and ``val_max``. In dimension columns, null
and the empty string both mean "missing".
"""

# Location hierarchy, top level first. Names aren't unique, so only the full path identifies one.
LOCATION_LEVELS = ("region", "state", "district", "municipality")
DIMENSIONS = (*LOCATION_LEVELS, "facility", "age_group", "sex")

FACT_KEY = ("real_date", "source", "field")
STORED_KEY = (*FACT_KEY, *DIMENSIONS)

# Partition column of a datasource: the first day of the fact's month.
MONTH_COLUMN = "month"
