"""DuckDB reference queries for cross-checking Spark job results against a second engine.

`<job>.sql` expects each input table to be registered as a view of the same name. A `${part}`
placeholder expands to the shared fragment `_<part>.sql` if it exists, otherwise to that job's query.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Return the expanded SQL statement for every job that has one, keyed by job name."""
    filenames = sorted(file.name for file in files(__name__).iterdir())
    jobs = [
        name.removesuffix(".sql")
        for name in filenames
        if re.fullmatch(r"[a-z]\w*\.sql", name)
    ]
    return {job: _expand_statement(job) for job in jobs}


def _expand_statement(name: str) -> str:
    fragment_path, job_path = (
        files(__name__).joinpath(f"{prefix}{name}.sql") for prefix in ("_", "")
    )
    template = (fragment_path if fragment_path.is_file() else job_path).read_text(
        encoding="utf-8"
    )
    return re.sub(r"\$\{(\w+)\}", lambda match: _expand_statement(match[1]), template)
