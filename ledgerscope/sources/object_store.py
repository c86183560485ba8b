"""Settings for paths on an S3-compatible object store."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def prepared(spark: SparkSession, path: str) -> str:
    """``path``, after the session has the settings that reading or writing it needs."""
    if path.startswith("s3a://"):
        configure_object_store(spark)
    return path


def configure_object_store(
    spark: SparkSession,
    endpoint: str | None = None,
    path_style_access: bool | None = None,
    encryption: bool | None = None,
) -> None:
    """Point the S3A connector at an S3-compatible store.

    ``endpoint`` defaults to the ``AWS_ENDPOINT_URL`` environment variable. Credentials are
    left to the connector's default provider chain. Path-style access and transport encryption
    (TLS) are on by default. A setting that the session already has stays, unless an argument
    asks for another.
    """
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stated_endpoint, endpoint = endpoint, os.environ.get("AWS_ENDPOINT_URL")
    settings = {
        "fs.s3a.endpoint": (stated_endpoint, endpoint),
        "fs.s3a.path.style.access": (path_style_access, "true"),
        "fs.s3a.connection.ssl.enabled": (encryption, "true"),
    }
    for key, (asked, default) in settings.items():
        if asked is not None:
            conf.set(key, str(asked).lower() if isinstance(asked, bool) else asked)
        elif default and all(s.endswith("-default.xml") for s in conf.getPropertySources(key) or ()):
            conf.set(key, default)
