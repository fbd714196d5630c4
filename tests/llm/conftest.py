"""Lets Spark's Python workers import the library from the folder the tests run in."""

from __future__ import annotations

import os
from pathlib import Path

ROOT = str(Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])
