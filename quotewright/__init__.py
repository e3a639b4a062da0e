"""Quotewright: part history, costing and quote analytics for manufacturers, on Apache Spark."""

from quotewright.session import build_session
from quotewright.settings import Lookback, TrimRule
from quotewright.sources.erp import Erp

__all__ = ["Erp", "Lookback", "TrimRule", "build_session"]
