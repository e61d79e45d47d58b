"""A Spark data warehouse for listening data: JSON ingestion, a star schema, and downstream jobs."""

from playmart.maintenance.delivery import apply_delivery, run_upkeep
from playmart.plans.refresh import refresh_warehouse
from playmart.reports.standard import standard_reports
from playmart.warehouse import Warehouse

__all__ = [
    "Warehouse",
    "apply_delivery",
    "refresh_warehouse",
    "run_upkeep",
    "standard_reports",
]
