"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from quarry.functions.arrays import longest_run
from quarry.functions.hashing import skewed_label, uniform
from quarry.functions.numeric import exact_mean, exact_ratio, money_sum, price_bin, whole_number
from quarry.functions.paths import delivery_date, delivery_region
from quarry.functions.text import artist_list, category_level, release_year, space_split, trimmed
from quarry.functions.time import event_time, hour_of_day, hour_start, raw_time_prefilter, utc_date

__all__ = [
    "artist_list", "category_level", "exact_mean", "exact_ratio", "delivery_date", "delivery_region", "event_time",
    "hour_of_day", "hour_start", "longest_run", "money_sum", "price_bin", "raw_time_prefilter",
    "release_year", "skewed_label", "space_split", "trimmed", "uniform", "utc_date",
    "whole_number",
]
