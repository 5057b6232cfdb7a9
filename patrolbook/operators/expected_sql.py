"""SQL statements of the expected query results, in DuckDB's dialect.

Each query that has a closed-form SQL statement keeps it in a ``.sql`` file
beside this module, named for what it computes. The statements read the
cleaned records through the common table expression of
``cleaned_records.sql``; ``expected_sql(name)`` returns a complete
statement over the raw tables ``stop_records``, ``make_aliases``,
``color_aliases`` and ``filter_sets``. The tests run these statements in
DuckDB and compare the results with the Spark operators.
"""

from __future__ import annotations

import re
from pathlib import Path

from patrolbook.functions.text import WHITESPACE
from patrolbook.operators.cleaning import (NOT_APPLICABLE_FIELDS, STATE_CODES,
                                           TITLE_TEXT, UPPER_TEXT)
from patrolbook.schema import (CLEANED_COLUMNS, FLAG_COLUMNS, MISSING_TOKENS,
                               RECORD_COLUMNS)

HERE = Path(__file__).parent


def _ws() -> str:
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE) + ")"


def _tokens() -> str:
    return ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _upper(c: str) -> str:
    return f"nullif(upper(trim({c}, :ws)), '')"


def _title(c: str) -> str:
    return ("nullif(array_to_string(list_transform("
            f"regexp_extract_all(lower(trim({c}, :ws)), '\\p{{L}}+|\\P{{L}}+'), "
            "lambda w: CASE WHEN regexp_matches(w, '^\\p{L}') "
            "THEN upper(substring(w, 1, 1)) || substring(w, 2) ELSE w END), ''), '')")


def _flag(c: str) -> str:
    x = f"lower(trim({c}, :ws))"
    return (f"CASE WHEN {x} IN ('yes', 'y', 'true', '1') THEN TRUE "
            f"WHEN {x} IN ('no', 'n', 'false', '0') THEN FALSE END")


def _state(c: str) -> str:
    return f"CASE WHEN length(upper(trim({c}, :ws))) = 2 THEN upper(trim({c}, :ws)) END"


def _not_applicable(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR trim({c}, :ws) IN ('', 'nan') "
            f"THEN 'Not Applicable' ELSE trim({c}, :ws) END")


def _fields() -> dict[str, str]:
    from patrolbook.operators.profiling import REJECTABLE
    from patrolbook.operators.cleaning import cleaned_name
    return {
        "rejectable_present": ", ".join(f"count({r}) AS {cleaned_name(r)}" for r in REJECTABLE),
        "rejectable_kept": ", ".join(f"count({cleaned_name(r)}) AS {cleaned_name(r)}"
                                     for r in REJECTABLE),
        "record_columns": ", ".join(RECORD_COLUMNS),
        "null_counts": ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}"
                                 for c in CLEANED_COLUMNS if c != "id"),
    }


def cleaned_cte() -> str:
    """``WITH ... cleaned AS (...)`` over the raw tables (no trailing query)."""
    text = (HERE / "cleaned_records.sql").read_text()
    body = "\n".join(line for line in text.splitlines()
                     if not line.startswith("--"))
    fields = {
        **_fields(),
        "token_nulled": ",\n    ".join(
            f"CASE WHEN CAST({c} AS VARCHAR) IN ({_tokens()}) THEN NULL "
            f"ELSE CAST({c} AS VARCHAR) END AS {c}" for c in RECORD_COLUMNS),
        "flags_a": ",\n    ".join(f"{_flag(c)} AS {c}" for c in FLAG_COLUMNS[:11]),
        "flag_contributed_to_accident": _flag("contributed_to_accident"),
    }
    for c in UPPER_TEXT:
        fields[f"upper_{c}"] = _upper(c)
    for c in TITLE_TEXT:
        fields[f"title_{c}"] = _title(c)
    for c in STATE_CODES:
        fields[f"state_{c}"] = _state(c)
    for c in NOT_APPLICABLE_FIELDS:
        fields[f"na_{c}"] = _not_applicable(c)
    for key, value in fields.items():
        body = body.replace(f"<<{key}>>", value)
    body = body.replace(":ws", _ws())
    return "WITH " + body.strip() + "\n"


_CONTINUES = re.compile(r"^-- Continues the statement of (\w+)\.sql", re.M)


def expected_sql(name: str) -> str:
    """A complete DuckDB statement for the query ``name``.

    A file whose header says it continues another file's statement is
    appended to that statement (whose common table expressions it uses).
    """
    query = (HERE / f"{name}.sql").read_text()
    parent = _CONTINUES.search(query)
    if parent:
        body = "\n".join(line for line in query.splitlines() if not line.startswith("--"))
        return expected_sql(parent.group(1)).rstrip() + "\n" + body.strip() + "\n"
    for key, value in _fields().items():
        query = query.replace(f"<<{key}>>", value)
    query = query.replace(":ws", _ws())
    query = "\n".join(line for line in query.splitlines()
                      if not line.startswith("--"))
    query = query.strip()
    if query[:4].upper() == "WITH":
        # Continue the common table expression list of the cleaned records.
        rest, start = query[4:].lstrip(), cleaned_cte().rstrip()
        if rest.startswith("RECURSIVE"):
            rest, start = rest.removeprefix("RECURSIVE").lstrip(), start.replace("WITH", "WITH RECURSIVE", 1)
        return start + ",\n" + rest + "\n"
    return cleaned_cte() + query + "\n"


def available() -> list[str]:
    """Names of the queries that have an expected-result statement."""
    parts = {"cleaned_records", "filter_set_matches"}
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in parts)
