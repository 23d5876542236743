"""Every module of the package imports on its own, without a running Spark session."""

from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

import isp_analytics


def test_every_module_imports_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(isp_analytics.__path__, "isp_analytics.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    done = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr
    assert len(names) >= 20
    assert importlib.import_module("isp_analytics.plans.jobs")
