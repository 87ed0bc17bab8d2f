"""Placeholder substitution for parameterizing queries and file names by environment and run time."""

import re

QUERY_ENV_PATTERN = re.compile(r"\[ENV\]|\{ENV\}")
ENV_PLACEHOLDER = "[env]"
DATETIME_PLACEHOLDER = "[datetime]"
FILE_PLACEHOLDER = "[file]"


def validate_environment(env: str) -> str:
    """Check that `env` contains only word characters, since it is interpolated into queries and paths."""
    if not re.fullmatch(r"\w+", env):
        raise ValueError(
            f"The environment name {env!r} may only hold letters, digits and underscores"
        )
    return env


def render_query(sql: str, env: str) -> str:
    """Substitute `[ENV]` and `{ENV}`, and strip a trailing semicolon."""
    return (
        QUERY_ENV_PATTERN.sub(validate_environment(env), sql).strip().removesuffix(";")
    )


def escape_braces(sql: str, *placeholders: str) -> str:
    """Escape braces so that `spark.sql` substitutes only the given placeholders."""
    escaped = sql.replace("{", "{{").replace("}", "}}")
    for name in placeholders:
        escaped = escaped.replace("{{" + name + "}}", "{" + name + "}")
    return escaped


def render_path(path: str, env: str, timestamp: str) -> str:
    """Substitute `[env]` and `[datetime]` in a path."""
    return path.replace(ENV_PLACEHOLDER, validate_environment(env)).replace(
        DATETIME_PLACEHOLDER, timestamp
    )


def split_on_placeholders(name_pattern: str) -> list[str]:
    """Split a file name pattern into the literal segments around `[env]` and `[datetime]`."""
    return name_pattern.replace(ENV_PLACEHOLDER, DATETIME_PLACEHOLDER).split(
        DATETIME_PLACEHOLDER
    )


def name_pattern_to_regex(name_pattern: str) -> str:
    """Convert a file name pattern to a regular expression, treating `[env]` and `[datetime]` as wildcards."""
    return ".*".join(map(re.escape, split_on_placeholders(name_pattern)))
