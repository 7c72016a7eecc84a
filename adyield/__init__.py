"""Advertising cost, ROI and budget analytics on Apache Spark."""

from adyield.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
__version__ = "0.1.0"
