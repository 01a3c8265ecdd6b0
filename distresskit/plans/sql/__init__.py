"""Reference SQL (DuckDB dialect) stating what each exactly-defined job returns.

Each ``<job>.sql`` file here computes, from the input tables registered as
views under their own names, the rows the job of that name must return. The
tests run them in DuckDB and compare with the Spark jobs. Jobs whose result is
approximate, random or a fitted model have no file.
"""

from __future__ import annotations

from importlib import resources

# Streaming jobs converge to the batch job of the same content.
SAME_AS = {
}


def reference_queries() -> dict[str, str]:
    """Job name to DuckDB SQL text."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    for job, same in SAME_AS.items():
        if same in out:
            out[job] = out[same]
    return out
