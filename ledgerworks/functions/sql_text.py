"""SQL text shared by the reference queries that check the operators.

The reference queries are written for DuckDB in the plain form of each report
(the literal joins, no pre-aggregation), so that they check the rewritten
Spark plans rather than repeat them.
"""

from __future__ import annotations


def exact_ratio_sql(num: str, den: str, scale: int) -> str:
    """``round(num / den, scale)`` half away from zero on integers, as a DOUBLE."""
    f = 10**scale
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(sign({n}) * sign({d}) AS DOUBLE) * "
        f"CAST((2 * {f} * abs({n}) + abs({d})) // (2 * abs({d})) AS DOUBLE) / {float(f)} + 0.0 END)"
    )


def growth_sql(x: str, p: str) -> str:
    """``round((x - p) * 100 / p, 2)``, NULL when p is NULL or 0."""
    return exact_ratio_sql(f"(({x}) - ({p})) * 100", p, 2)


# Landed CSV text in DuckDB: the same splitting, NULL spellings and typing rules
# as the Spark loaders, written as plain SQL expressions.


def csv_fields_sql(line: str, sep: str = ",") -> str:
    """The raw fields of a CSV line as a list (quotes still on quoted fields)."""
    return f"""regexp_extract_all('{sep}' || {line}, '{sep}("(?:[^"]|"")*"|[^{sep}]*)', 1)"""


def csv_field_sql(fields: str, i: int) -> str:
    """Field ``i`` (0-based): enclosing quotes removed, doubled quotes undone,
    ``NULL`` / ``null`` / empty as NULL."""
    raw = f"{fields}[{i + 1}]"
    text = (
        f"(CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
        f"THEN replace({raw}[2:-2], '\"\"', '\"') ELSE {raw} END)"
    )
    return f"(CASE WHEN {text} IN ('NULL', 'null', '') THEN NULL ELSE {text} END)"


def whole_number_sql(text: str) -> str:
    """Optional sign, digits, optional fraction rounded half away from zero, as BIGINT."""
    digits = f"regexp_extract({text}, '^[+-]?([0-9]+)', 1)"
    up = f"(CASE WHEN regexp_extract({text}, '\\.([0-9])', 1) >= '5' THEN 1 ELSE 0 END)"
    value = f"(TRY_CAST({digits} AS HUGEINT) + {up}) * (CASE WHEN starts_with({text}, '-') THEN -1 ELSE 1 END)"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+(\\.[0-9]+)?') "
        f"THEN TRY_CAST({value} AS BIGINT) END)"
    )


def typed_sql(text: str, dtype: str, max_length: int | None) -> str:
    if dtype == "bigint":
        return whole_number_sql(text)
    if dtype == "double":
        return (f"(CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)') "
                f"THEN TRY_CAST({text} AS DOUBLE) END)")
    if dtype == "date":
        return f"(CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END)"
    if max_length is None:
        return text
    return f"(CASE WHEN length({text}) <= {max_length} THEN {text} END)"


def conformed_lines_sql(table, source: str) -> str:
    """SELECT over ``source`` (file_path, line_no, line; data lines only) giving
    file_path, line_no, the typed columns of ``table`` and error_fields."""
    n = len(table.columns)
    texts = [csv_field_sql("_f", i) for i in range(n)]
    typed = [typed_sql(t, c.dtype, c.max_length) for t, c in zip(texts, table.columns)]
    failures = ", ".join(
        f"CASE WHEN {t} IS NOT NULL AND {v} IS NULL THEN '{c.name}' END"
        for t, v, c in zip(texts, typed, table.columns)
    )
    cols = ", ".join(f"CASE WHEN len(_f) = {n} THEN {v} END AS {c.name}" for v, c in zip(typed, table.columns))
    return (
        f"SELECT file_path, line_no, {cols}, "
        f"CASE WHEN len(_f) <> {n} THEN 'field_count' ELSE NULLIF(concat_ws(',', {failures}), '') END AS error_fields "
        f"FROM (SELECT file_path, line_no, line, {csv_fields_sql('line')} AS _f FROM {source})"
    )


def latest_lines_sql(prefix: str) -> str:
    """Data lines of the latest version of each file under ``prefix``."""
    return (
        f"(SELECT * FROM landing_lines l WHERE starts_with(file_path, '{prefix}') AND line_no >= 2 "
        f"AND arrived_at = (SELECT max(arrived_at) FROM landing_lines m WHERE m.file_path = l.file_path))"
    )


def first_lines_sql(prefix: str, before: str | None = None) -> str:
    """Data lines of the first version of each file under ``prefix`` (optionally
    only files and versions that arrived before ``before``)."""
    cut = f" AND arrived_at < TIMESTAMP '{before}'" if before else ""
    return (
        f"(SELECT * FROM landing_lines l WHERE starts_with(file_path, '{prefix}') AND line_no >= 2{cut} "
        f"AND arrived_at = (SELECT min(arrived_at) FROM landing_lines m WHERE m.file_path = l.file_path{cut}))"
    )


def load_counts_sql(tables, source) -> str:
    """Per table: good and bad data lines among ``source(prefix)`` lines."""
    return " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, "
        f"count(*) FILTER (WHERE error_fields IS NULL) AS loaded_rows, "
        f"count(*) FILTER (WHERE error_fields IS NOT NULL) AS quarantined_rows "
        f"FROM ({conformed_lines_sql(t, source(t.landing_prefix))})"
        for t in tables
    )
