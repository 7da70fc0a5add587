"""Validation, grading, booking and reporting for a security teaching lab, built on PySpark."""

from rangebook.database import Database, open_database
from rangebook.operators.deletes import delete, delete_blockers
from rangebook.operators.writes import WriteRejected, insert, update
from rangebook.plans.results.views import register_tables, register_views
from rangebook.session import build_session
from rangebook.sources.store import Store

__all__ = [
    "Database",
    "Store",
    "WriteRejected",
    "build_session",
    "delete",
    "delete_blockers",
    "insert",
    "open_database",
    "register_tables",
    "register_views",
    "update",
]
