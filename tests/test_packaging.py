"""The package imports from the zip that is shipped to Python workers."""

from __future__ import annotations

import os
import shutil
import subprocess
import sys
import tempfile

import tidemark


def test_imports_from_zip():
    staging = tempfile.mkdtemp(prefix="tidemark-zip-")
    package_dir = os.path.dirname(os.path.abspath(tidemark.__file__))
    archive = shutil.make_archive(
        os.path.join(staging, "tidemark"), "zip", root_dir=os.path.dirname(package_dir), base_dir="tidemark"
    )
    code = (
        "import sys; sys.path.insert(0, sys.argv[1]);"
        "import tidemark.streaming.metrics, tidemark.plans.jobs, tidemark.operators.validate as v;"
        "assert 'parsed' in v.PARSED_FEED_SQL and tidemark.__file__.startswith(sys.argv[1])"
    )
    subprocess.run([sys.executable, "-c", code, archive], cwd=staging, check=True)
