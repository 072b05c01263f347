"""Test that code shipped to executors can be unpickled where this library is not importable."""

import inspect
import os
import pkgutil
import subprocess
import sys
from importlib import import_module

from pyspark import cloudpickle

import macrofeeds


def test_functions_and_classes_unpickle_without_library_installed(tmp_path):
    modules = pkgutil.walk_packages(macrofeeds.__path__, "macrofeeds.")
    members = [
        member
        for module in modules
        for member in vars(import_module(module.name)).values()
    ]
    callables = [
        member
        for member in members
        if inspect.isfunction(member) or inspect.isclass(member)
    ]
    library_callables = [
        member for member in callables if member.__module__.startswith("macrofeeds.")
    ]
    shipped = [
        member
        for member in library_callables
        if member.__module__.split(".")[1] not in ("catalog", "__main__")
    ]
    unpickle_cmd = [
        sys.executable,
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    pickled = cloudpickle.dumps(shipped)
    subprocess.run(
        unpickle_cmd, input=pickled, cwd=tmp_path, env=environment, check=True
    )
