"""DataFrame -> DataFrame building blocks shared by the jobs."""

from bizlens.operators.intervals import match_latest_interval
from bizlens.operators.lists import zip_lists
from bizlens.operators.percentiles import exact_percentiles
from bizlens.operators.ranking import keep_max, top_with_ties
from bizlens.operators.shares import with_share

__all__ = ["exact_percentiles", "keep_max", "match_latest_interval",
           "top_with_ties", "with_share", "zip_lists"]
