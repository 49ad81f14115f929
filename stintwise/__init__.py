"""Basketball lineup analytics on Apache Spark."""

from stintwise.plans.league import League
from stintwise.session import build_session
from stintwise.sources.feeds import Feeds
from stintwise.sources.store import Store

__all__ = ["Feeds", "League", "Store", "build_session"]
