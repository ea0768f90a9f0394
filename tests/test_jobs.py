"""Every query function of the library is a named job."""

import importlib
import inspect
import pkgutil

import reposcope.plans
import reposcope.streaming
from reposcope.__main__ import main
from reposcope.jobs import JOBS


def _query_functions():
    found = {}
    for package in (reposcope.plans, reposcope.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                params = list(inspect.signature(fn).parameters)
                if fn.__module__ == module.__name__ and params == ["spark", "root"] \
                        and not name.startswith("_"):
                    found[name] = fn
    return found


def test_registry_covers_every_query():
    queries = _query_functions()
    assert set(queries) - {"changes"} == set(JOBS)
    assert all(JOBS[name] is fn for name, fn in queries.items() if name in JOBS)


def test_list_and_usage(capsys):
    assert main(["--list"]) == 0
    assert "commit_log:" in capsys.readouterr().out
    assert main(["no_such_job", "in", "out"]) == 2
