"""Clean exchange-rate feeds, build time-series features and predict the direction of the next rate move with Spark."""

from ratecast.session import build_session
from ratecast.spec import PROCESSED, QUOTES, FeatureSpec

__all__ = ["PROCESSED", "QUOTES", "FeatureSpec", "build_session"]
