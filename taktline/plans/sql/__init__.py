"""Reference implementations of the jobs in plain DuckDB SQL, for the default settings.

The statements use brute force wherever the jobs use a scalable algorithm, so comparing the results
tests the algorithm. They expect the input tables as views. In a ``.sql`` file, ``{{name}}`` references
the result of the file with that name, and ``@macro(column)`` expands to one of the cell macros below.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_WHITESPACE_CHARS = r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _parse_date_sql(
    pattern: str, year_group: int, month_group: int, day_group: int, century: int = 0
) -> str:
    y, m, d = (
        f"try_cast(regexp_extract(CELL, '^{pattern}$', {group}) AS INT)"
        for group in (year_group, month_group, day_group)
    )
    return f"try(make_date(nullif({century} + {y}, 0), {m}, {d}))"


_CELL_MACROS = {
    "trimmed": f"regexp_replace(coalesce(CELL, ''), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')",
    "squeezed": "replace(@trimmed(CELL), ' ', '')",
    "folded": "upper(@squeezed(CELL))",
    "compacted": rf"upper(regexp_replace(coalesce(CELL, ''), '[{_WHITESPACE_CHARS}\x{{200b}}]', '', 'g'))",
    "comma_value": f"""nullif(nullif(try_cast(regexp_extract(replace(@trimmed(CELL), ',', '.'), '^{_NUMBER_PATTERN}$')
                       AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)""",
    "comma_number": "coalesce(@comma_value(CELL), 0)",
    "number": "if(contains(CELL, ','), 0, @comma_number(CELL))",
    "day_first": _parse_date_sql(r"(\d\d?)/(\d\d?)/(\d{4})", 3, 2, 1),
    "year_first": _parse_date_sql(r"(\d{4})-(\d\d?)-(\d\d?)", 1, 2, 3),
    "day_first_dashed": _parse_date_sql(r"(\d\d?)-(\d\d?)-(\d{4})", 3, 2, 1),
    "short_year": _parse_date_sql(r"(\d\d?)/(\d\d?)/(\d\d)", 3, 2, 1, century=2000),
    "month_first": _parse_date_sql(r"(\d\d?)/(\d\d?)/(\d{4})", 3, 1, 2),
    "hours": "if(CELL > 0, round_even(CELL / 3600 * 100, 0) / 100, 0)",
    "label": "day(CELL) || strftime(CELL, '/%m (') || ['L', 'M', 'X', 'J', 'V'][isodow(CELL)] || ')'",
    "monday": "date_trunc('week', CELL)::DATE",
}


def _load_sql_file(name: str, ctes: dict[str, str]) -> str:
    """Return a file's SQL with macros expanded, adding the files it references to ``ctes`` in dependency order."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    sql = path.read_text(encoding="utf-8")
    n_expanded = 1
    while n_expanded:
        sql, n_expanded = re.subn(
            r"@(\w+)\(([\w.]+)\)",
            lambda match: _CELL_MACROS[match[1]].replace("CELL", match[2]),
            sql,
        )
    for dependency in re.findall(r"{{(\w+)}}", sql):
        if dependency not in ctes:
            ctes[dependency] = _load_sql_file(dependency, ctes)
    return re.sub(r"{{(\w+)}}", r"\1", sql)


def build_statement(name: str) -> str:
    """Build a single, self-contained SQL statement for the named job."""
    ctes: dict[str, str] = {}
    ctes["result"] = _load_sql_file(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM result"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))
