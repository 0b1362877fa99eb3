"""DuckDB reference queries used to validate job outputs independently of Spark.

Each package stores its queries in a ``sql`` directory, one ``SELECT`` per file over views named
after the extracts. Two preprocessing features keep the files short. A ``-- uses: a, b as c``
directive includes other files as CTEs; the first definition of a name takes precedence. Macro calls
such as ``read_time(column)`` expand to the SQL expressions below.
"""

import re
from functools import cache
from pathlib import Path

_SQL_MACROS = {
    "read_time": (
        r"(CASE WHEN regexp_full_match(@, '\d{4}-\d\d-\d\d') THEN try_cast(@ AS TIMESTAMP)"
        r" WHEN regexp_full_match(@, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}[+-]\d\d[0-5]\d')"
        r" THEN try_strptime(@[1:23], '%Y-%m-%dT%H:%M:%S.%g')"
        r" - to_minutes((@[24] || '1')::INT * (@[25:26]::INT * 60 + @[27:28]::INT)) END)"
    ),
    "read_number": (
        r"(CASE WHEN regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        r" THEN try_cast(trim(@) AS DOUBLE) END)"
    ),
    "as_utc": "make_timestamp(epoch_us(@))",
    "place_name": (
        r"trim(regexp_replace(lower(strip_accents(translate(split_part(@, '/', -1), 'ºª', 'oa'))),"
        r" '[\s\pZ]+', ' ', 'g'))"
    ),
    "station_id_in": (
        r"coalesce(nullif(regexp_extract(@, '[\pL\pN_]{4}-[\pL\pN_]{3}-\p{Nd}{5}'), ''),"
        r" nullif(regexp_extract(@, 'ES\*[A-Z]{3}[\pL\pN_]\p{Nd}{5}(\*\p{Nd})?'), ''))"
    ),
    "bare_phone": "nullif(nullif(regexp_replace(@, '[ ()-]', '', 'g'), 'nan'), 'None')",
    "is_finished": "coalesce(@ IN ('FECHADO', 'RESOLVIDO', 'CANCELADO'), false)",
}
_MACRO_CALL_PATTERN = re.compile(rf"\b({'|'.join(_SQL_MACROS)})\(([\w.]+)\)")
_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement(name: str) -> str:
    """Load ``<name>.sql`` as a self-contained SQL statement."""
    return assemble_sql(_read_sql_file(name))


def assemble_sql(sql: str) -> str:
    """Prepend a query's dependencies as CTEs and expand its macros."""
    ctes: dict[str, str] = {}
    _collect_dependencies(sql, ctes)
    cte_sql = ",\n".join(f"{name} AS (\n{body})" for name, body in ctes.items())
    query = f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql
    return _MACRO_CALL_PATTERN.sub(
        lambda match: _SQL_MACROS[match[1]].replace("@", match[2]), query
    )


def _collect_dependencies(sql: str, ctes: dict[str, str]) -> None:
    """Recursively add the files a query uses to ``ctes``, in dependency order."""
    for directive in _USES_DIRECTIVE_PATTERN.findall(sql):
        for dependency in directive.split(", "):
            name, _, alias = dependency.partition(" as ")
            if (alias or name) not in ctes:
                _collect_dependencies(_read_sql_file(name), ctes)
                ctes[alias or name] = _read_sql_file(name)


@cache
def _read_sql_file(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
