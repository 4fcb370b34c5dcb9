"""Pairs each reference SQL statement kept beside the jobs with the job of
the same name."""

from __future__ import annotations

import importlib
import pkgutil

import citypulse.plans as plans
from citypulse.plans import sql

#: Result columns holding JSON text, compared parsed.
JSON_COLUMNS = {
    name: ("data",)
    for name in [
        "heatmap_frames",
        "mine_patterns",
        "itemset_documents",
        "rule_documents",
        "project_documents",
    ]
}


#: JSON arrays whose element order is free.
UNORDERED_COLUMNS = {name: ("data",) for name in ["mine_patterns", "itemset_documents", "rule_documents"]}


def jobs_with_sql():
    modules = [importlib.import_module(f"citypulse.plans.{m.name}") for m in pkgutil.iter_modules(plans.__path__)]
    found = {}
    for name in sql.available():
        for mod in modules:
            fn = getattr(mod, name, None)
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__:
                found[name] = fn
                break
    return found
