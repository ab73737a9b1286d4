"""Reference SQL for validating the results of Spark jobs against DuckDB.

Each statement is named after its job and stored in the ``sql`` folder of the job's package. Shared macros
live in ``sql/parts``: ``@part(argument, ...)`` expands to the contents of the file with that name, with the
arguments substituted for ``$1``, ``$2`` and so on.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_MACRO_PATTERN = re.compile(r"@(\w+)(?:\(([^()]*)\))?")


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL statements from this package and ``extra_dirs``, keyed by name and with macros expanded."""
    roots = (_PACKAGE_DIR, *extra_dirs)
    macros = {
        path.stem: path.read_text()
        for root in roots
        for path in root.glob("*/sql/**/*.sql")
    }

    def expand(match: re.Match) -> str:
        args = (match[2] or "").split(", ")
        body = re.sub(r"^--.*\n", "", macros[match[1]], flags=re.MULTILINE).strip()
        return _MACRO_PATTERN.sub(
            expand,
            re.sub(r"\$(\d)", lambda placeholder: args[int(placeholder[1]) - 1], body),
        )

    return {
        path.stem: _MACRO_PATTERN.sub(expand, path.read_text())
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }
