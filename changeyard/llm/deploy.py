"""Making this package importable for Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import changeyard

_shared_with: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send the package to the session's executors, once for each application.

    Needed where it is not installed on them, as ``spark-submit --py-files``
    would do.
    """
    context = spark.sparkContext
    if context.applicationId not in _shared_with:
        package = os.path.dirname(os.path.abspath(changeyard.__file__))
        archive = os.path.join(tempfile.mkdtemp(prefix="changeyard-code-"), "changeyard-package")
        context.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(package), os.path.basename(package)))
        _shared_with.add(context.applicationId)
