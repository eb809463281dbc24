"""Column expressions shared by the jobs; all built-in Spark functions."""

from bizlens.functions.dates import (make_month_date, month_start, parse_day_month_short_year,
                                     sunday_week, whole_minutes_between)
from bizlens.functions.numbers import money, pct, ratio, round_half_up_ratio
from bizlens.functions.text import (clean_text, is_placeholder, leading_decimal,
                                    leading_integer, parse_int_list)

__all__ = ["clean_text", "is_placeholder", "leading_decimal",
           "leading_integer", "make_month_date", "money", "month_start",
           "parse_day_month_short_year", "parse_int_list", "pct", "ratio",
           "round_half_up_ratio", "sunday_week", "whole_minutes_between"]
