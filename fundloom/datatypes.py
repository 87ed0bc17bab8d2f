"""Data type names used in file layouts and job definitions."""

from functools import cache

from pyspark.errors import PySparkException
from pyspark.sql.types import DataType

# Maps declared type names to Spark SQL types.
DECLARED_TYPES = {
    "String": "string",
    "integer": "int",
    "largeinteger": "bigint",
    "float": "float",
    "largefloat": "double",
    "category": "string",
    "datetime": "timestamp_ntz",
}


@cache
def spark_type(name: str) -> str:
    """Resolve a declared type name to a Spark SQL type. Spark type names such as `decimal(18,2)` are also accepted."""
    if name in DECLARED_TYPES:
        return DECLARED_TYPES[name]
    try:
        return DataType.fromDDL(f"array<{name}>").elementType.simpleString()
    except PySparkException:
        raise ValueError(
            f"Unknown type {name!r}; use one of {list(DECLARED_TYPES)} or a Spark type"
        ) from None
