"""Ship this package to Python workers.

Steps that run Python in tasks (Arrow-batched decoding) need ``alertlake`` on
the workers.  Clusters that install the package need nothing; otherwise the
package is zipped once per Spark context and added with ``addPyFile``, which
Spark distributes to every executor, including ones started later.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def _package_zip() -> str:
    root = os.path.dirname(os.path.abspath(__file__))
    base = os.path.dirname(root)
    out = os.path.join(tempfile.mkdtemp(prefix="alertlake-"), "alertlake.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    z.write(path, os.path.relpath(path, base))
    return out


def ship_package(spark: SparkSession) -> None:
    """Make ``alertlake`` importable in this session's Python workers (once)."""
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    sc.addPyFile(_package_zip())
    _SHIPPED.add(sc.applicationId)
