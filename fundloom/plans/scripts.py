"""SQL statements and templates stored in external files, so they can be updated without changing the job."""

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from fundloom import storage
from fundloom.functions.text import decode_text, detect_encoding
from fundloom.placeholders import ENV_PLACEHOLDER, validate_environment


@dataclass(frozen=True)
class Script:
    """An ASCII, UTF-8 or UTF-16 text file that is read on every job run. The path may contain `[env]`."""

    path: str


def resolve_script_text(spark: SparkSession, script: str | Script, env: str) -> str:
    """Return the decoded file contents of a `Script`, or an inline string unchanged."""
    if isinstance(script, str):
        return script
    path = script.path.replace(ENV_PLACEHOLDER, validate_environment(env))
    content = lit(storage.read_bytes(spark, path))
    text = (
        spark.range(1).select(decode_text(content, detect_encoding(content))).first()[0]
    )
    if text is None:
        raise ValueError(f"The script {path} is neither ASCII, UTF-8 nor UTF-16")
    return text.removeprefix("﻿")
