"""Registries of predefined queries and job-managed store tables, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stintwise.audits import queries as audits
from stintwise.jobs import derived, imports, totals
from stintwise.jobs import queries as jobs
from stintwise.models import queries as models
from stintwise.plans import queries as plans
from stintwise.reports import queries as reports
from stintwise.sources import store
from stintwise.sources.table import TableSpec
from stintwise.streaming import actions, ingest, lineups, monitoring
from stintwise.streaming import queries as streaming
from stintwise.substitutions import queries as substitutions

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, substitutions, reports, audits, models, jobs, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for module in (
        store,
        derived,
        imports,
        totals,
        actions,
        ingest,
        lineups,
        monitoring,
    )
    for spec in vars(module).values()
    if isinstance(spec, TableSpec)
}
