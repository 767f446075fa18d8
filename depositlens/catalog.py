"""Job discovery and loading of each job's reference SQL.

A job is a public function that takes `spark` and `data_dir` first and returns a DataFrame.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("depositlens.plans", "depositlens.streaming", "depositlens.models")


def discover_jobs() -> dict[str, Job]:
    """Return all jobs, keyed and sorted by name."""
    jobs = {}
    for package in map(import_module, _JOB_PACKAGES):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs.update(inspect.getmembers(import_module(module_info.name), _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    return (
        member.__module__.startswith(_JOB_PACKAGES)
        and list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation in (DataFrame, "DataFrame")
    )


def load_reference_sql(job: Job) -> str | None:
    """Return the job's DuckDB reference query for default parameters, or None if it has none.

    The query is stored in `sql/<job name>.sql` next to the job's module. It reads the input tables
    by name, may use the relations in `plans/sql/book.sql`, and may include another query from the
    same directory as `$name`. It favours clarity over performance, and the tests compare the job's
    output against it.
    """
    sql_dir = files(job.__module__.rpartition(".")[0]) / "sql"
    if not (sql_dir / f"{job.__name__}.sql").is_file():
        return None
    shared_sql = _render_sql(files("depositlens.plans") / "sql", "book")
    return f"{shared_sql}SELECT * FROM (\n{_render_sql(sql_dir, job.__name__)})"


def _render_sql(sql_dir: Traversable, name: str) -> str:
    template = Template((sql_dir / f"{name}.sql").read_text("utf-8"))
    return template.substitute(
        {key: _render_sql(sql_dir, key) for key in template.get_identifiers()}
    )
