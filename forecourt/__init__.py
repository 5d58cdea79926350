"""Point-in-time customer features for a fuel and convenience-store loyalty programme, on Spark.

Jobs live in ``plans``, ``audits``, ``insights``, ``models`` and ``streaming``. Each takes a session, a source
and optional ``Settings``, and returns a DataFrame.
"""

from forecourt.config import DEFAULTS, Settings
from forecourt.programme import Programme
from forecourt.runtime import build_session
from forecourt.sources import StoredTable

__all__ = ["DEFAULTS", "Programme", "Settings", "StoredTable", "build_session"]
