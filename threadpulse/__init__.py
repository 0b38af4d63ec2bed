"""PySpark jobs that build keyword and sentiment reports from crawled forum posts."""

from threadpulse.settings import Settings

__all__ = ["Settings"]
