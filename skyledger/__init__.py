"""Weather-station analytics on Apache Spark: ingest, streaming outputs and batch analyses."""

from skyledger.rules import STANDARD_RULES, Rules
from skyledger.session import build_session

__all__ = ["STANDARD_RULES", "Rules", "build_session"]
