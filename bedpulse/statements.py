"""Reference SQL for validating query results in DuckDB on small datasets.

Each statement is stored as `<name>.sql` next to the code it validates. A `$other` placeholder
expands to the contents of `other.sql`.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def list_statement_names() -> set[str]:
    return {path.stem for path in _PACKAGE_DIR.rglob("*.sql")}


def load_statement(name: str) -> str:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            placeholder: load_statement(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
