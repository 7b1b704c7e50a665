"""DuckDB statements of what queries return, kept as ``.sql`` files beside their code.

Each ``<query>.sql`` holds one SELECT over views named as the tables (``tracking_log``,
``site_families``, ``product_catalog``). A first line ``-- with: part ...`` names shared
common table expressions from ``shoptrail/sql_parts`` (routing rules, routed events,
local time, line items, activity) that are put in front of it as one ``WITH`` clause.
They are independent statements of the queries' results, used to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources

#: Packages holding query ``.sql`` files.
SQL_PACKAGES = ("shoptrail.sources", "shoptrail.functions", "shoptrail.operators", "shoptrail.plans")
PARTS_PACKAGE = "shoptrail.sql_parts"


def compose(text: str, parts_package: str = PARTS_PACKAGE) -> str:
    """Put the shared parts named on a ``-- with:`` first line in front of the statement."""
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    names = first.removeprefix("-- with:").split()
    parts = [
        resources.files(parts_package).joinpath(f"{n}.sql").read_text(encoding="utf-8").strip()
        for n in names
    ]
    return "WITH " + ",\n".join(parts) + "\n" + rest


def sql_files(packages: tuple[str, ...] = SQL_PACKAGES) -> dict[str, str]:
    """Query name -> raw text of its ``.sql`` file."""
    found: dict[str, str] = {}
    for pkg in packages:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found


def oracle_queries() -> dict[str, str]:
    """Every query with a DuckDB statement, by name, ready to run."""
    return {name: compose(text) for name, text in sorted(sql_files().items())}


def oracle_sql(name: str) -> str:
    """The DuckDB SQL stating what query ``name`` returns."""
    return oracle_queries()[name]
