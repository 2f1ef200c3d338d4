"""Point-in-time analytics over fermentation telemetry, built on PySpark."""

from cellarscope.session import build_session
from cellarscope.sources.catalog import Catalog

__all__ = ["Catalog", "build_session"]
