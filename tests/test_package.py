"""The package imports on its own, and the command line lists its jobs."""

from __future__ import annotations

import os
import subprocess
import sys

IMPORT_ALL = """
import importlib, pkgutil, sys
import paystream
for module in pkgutil.walk_packages(paystream.__path__, "paystream."):
    importlib.import_module(module.name)
assert not any(n == "_checks" or n.startswith("_checks.") for n in sys.modules), "imports _checks"
assert "__spark_entry__" not in sys.modules, "imports the entry module"
"""


def test_every_module_imports_without_test_helpers():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run([sys.executable, "-c", IMPORT_ALL], cwd=root, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr


def test_command_line_lists_jobs(capsys):
    from paystream.__main__ import main

    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "merchant_metrics" in out and "stream_daily_summary" in out
