"""strata: layered data jobs on Spark.

Composable DataFrame operators (``strata.operators``), Column helpers
(``strata.functions``), sources and sinks, models, streaming jobs and the
end-to-end jobs built from them (``strata.plans``).
"""

from strata.session import build_session, table, work_dir

__all__ = ["build_session", "table", "work_dir"]
