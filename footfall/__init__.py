"""Forecast head counts at each of an airport's Wi-Fi access points in ten-minute slots, using Apache Spark."""

from footfall.functions.times import FeedTimes
from footfall.periods import DaySelection, Horizon
from footfall.sources.inputs import Feeds

__all__ = ["DaySelection", "FeedTimes", "Feeds", "Horizon"]
