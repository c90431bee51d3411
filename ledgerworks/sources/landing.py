"""Landed CSV text: choosing file versions, splitting lines, conforming to a schema.

The landing store is seen as a table of lines: ``file_path``, ``arrived_at``
(when that version of the file landed), ``line_no`` (1-based) and ``line``.
A path may land more than once; (file_path, arrived_at) is one version. Line 1
of every file is a header and is ignored: fields are taken by position.

Conforming never drops a line. Every data line comes out with its typed
columns and an ``error_fields`` column that names, in column order, each field
that did not fit the declared schema (or ``field_count`` when the line has the
wrong number of fields). Good lines have ``error_fields`` NULL; the loaders
send the others to a quarantine table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.schemas import BASE_TABLES, LANDING_PREFIXES, Table
from ledgerworks.sources.text_files import read_lines

LINE_COLUMNS = ["file_path", "arrived_at", "line_no", "line"]

# Field texts that mean NULL. "Null" (any other casing) is ordinary text.
NULL_SPELLINGS = ["NULL", "null", ""]

# Accepted shapes of typed fields.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"  # an optional fraction is rounded away
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Quoted text. A field with doubled quotes is a row of these, so removing them all leaves what is not quoted.
_QUOTED = r'"[^"]*"'

# Most fields that Spark's CSV parser takes from a line.
PARSER_FIELDS = 20480


# Versions


def latest_versions(lines: DataFrame) -> DataFrame:
    """Lines of the latest arrival of each path: the files as the store holds them now."""
    chosen = lines.groupBy("file_path").agg(F.max("arrived_at").alias("arrived_at"))
    return lines.join(chosen, ["file_path", "arrived_at"], "left_semi").select(*lines.columns)


def under_prefix(lines: DataFrame, prefix: str) -> DataFrame:
    return lines.where(F.col("file_path").startswith(prefix))


def under_landing(lines: DataFrame) -> DataFrame:
    """Lines of files under any of the eight landing prefixes."""
    cond = None
    for prefix in LANDING_PREFIXES:
        c = F.col("file_path").startswith(prefix)
        cond = c if cond is None else cond | c
    return lines.where(cond)


def table_of_path(path: Column) -> Column:
    """Base table fed by the landing prefix of a path, NULL for other paths."""
    expr = None
    for prefix, name in LANDING_PREFIXES.items():
        expr = F.when(path.startswith(prefix), F.lit(name)) if expr is None else expr.when(
            path.startswith(prefix), F.lit(name)
        )
    return expr


# Splitting


def null_if_spelled_null(field: Column) -> Column:
    return F.when(field.isin(*NULL_SPELLINGS), F.lit(None).cast("string")).otherwise(field)


def field_count(line: Column, sep: str = ",") -> Column:
    """Number of CSV fields on a line: separators outside quoted fields, plus one."""
    unquoted = F.regexp_replace(line, _QUOTED, "")
    return F.size(F.split(unquoted, _regex_escape(sep), -1))


def _first_fields(line: Column, n: int, sep: str) -> Column:
    """The first ``n`` fields of a line that has more fields than the CSV parser takes; other lines as they are.

    Quoted separators are blanked out to find where the n-th field ends. A malformed
    line may still have too many after that, and is cut at the parser's limit.
    """
    pieces = F.transform(
        F.split(line, '"', -1), lambda piece, i: F.when(i % 2 == 1, F.translate(piece, sep, " ")).otherwise(piece)
    )
    end = F.length(F.substring_index(F.array_join(pieces, '"'), sep, n))
    cut = F.substring_index(F.substring(line, F.lit(1), end), sep, PARSER_FIELDS)
    separators = F.length(line) - F.length(F.replace(line, F.lit(sep), F.lit("")))
    return F.when((F.length(line) >= PARSER_FIELDS) & (separators >= PARSER_FIELDS), cut).otherwise(line)


def _regex_escape(ch: str) -> str:
    return "\\" + ch if ch in r".^$|?*+()[]{}\\" else ch


def split_fields(lines: DataFrame, names: list[str], sep: str = ",") -> DataFrame:
    """Split data lines (``line_no >= 2``) into text fields named by position.

    Parses with Spark's CSV reader (``from_csv``) on an explicit all-text schema:
    double quotes enclose a field and a doubled quote stands for one. Missing
    trailing fields are NULL and extra ones are dropped; ``_fields`` keeps the
    real count. The three NULL spellings become NULL; nothing is trimmed.
    """
    schema = ", ".join(f"`{n}` STRING" for n in names)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "PERMISSIVE"}
    parsed = lines.where(F.col("line_no") >= 2).select(
        "file_path",
        "arrived_at",
        F.col("line_no").cast("bigint").alias("line_no"),
        "line",
        F.from_csv(_first_fields(F.col("line"), len(names), sep), schema, options).alias("_r"),
        field_count(F.col("line"), sep).alias("_fields"),
    )
    return parsed.select(
        "file_path",
        "arrived_at",
        "line_no",
        "line",
        "_fields",
        *[null_if_spelled_null(F.col(f"_r.`{n}`")).alias(n) for n in names],
    )


def landing_text(lines: DataFrame, table: Table) -> DataFrame:
    """Data lines of one table's files as text fields named after its columns."""
    return split_fields(lines, table.column_names)


# Conforming


def whole_number(text: Column) -> Column:
    """Text to bigint: optional sign, digits, optional fraction rounded half away from zero.

    NULL when the text has another shape or the value does not fit a bigint.
    Casting text to a decimal of scale 0 rounds half up (away from zero).
    """
    return F.when(text.rlike(WHOLE_NUMBER), _try_cast(_try_cast(text, "decimal(38,0)"), "bigint"))


def decimal_number(text: Column) -> Column:
    return F.when(text.rlike(DECIMAL_NUMBER), _try_cast(text, "double"))


def iso_date(text: Column) -> Column:
    return F.when(text.rlike(ISO_DATE), F.try_to_date(text, "yyyy-MM-dd"))


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def typed_field(text: Column, dtype: str, max_length: int | None) -> Column:
    """The value of one text field in its declared type, NULL when it does not fit."""
    if dtype == "bigint":
        return whole_number(text)
    if dtype == "double":
        return decimal_number(text)
    if dtype == "date":
        return iso_date(text)
    if max_length is None:
        return text
    return F.when(F.length(text) <= max_length, text)


def error_fields(table: Table, field: Callable[[int, str], Column] | None = None) -> Column:
    """``error_fields`` of a line of ``table``: failed column names in order,
    ``field_count`` for a wrong number of fields, NULL for a good line.

    ``field(i, name)`` gives the text of the i-th field (default: the column named
    like the table's column).
    """
    field = field or (lambda i, name: F.col(name))
    failures = []
    for i, c in enumerate(table.columns):
        text = field(i, c.name)
        failures.append(F.when(text.isNotNull() & typed_field(text, c.dtype, c.max_length).isNull(), F.lit(c.name)))
    return F.when(F.col("_fields") != len(table.columns), F.lit("field_count")).otherwise(
        F.nullif(F.concat_ws(",", *failures), F.lit(""))
    )


def conform(fields: DataFrame, table: Table, keep: list[str] | None = None) -> DataFrame:
    """Type the text fields of ``table`` and flag every field that fails.

    ``fields`` comes from :func:`split_fields`. Output: the ``keep`` columns
    (default ``file_path, line_no``), the typed columns, and ``error_fields``.
    A line with other than the declared number of fields has all typed columns
    NULL and ``error_fields = 'field_count'``.
    """
    keep = ["file_path", "line_no"] if keep is None else keep
    good_count = F.col("_fields") == len(table.columns)
    typed = [
        F.when(good_count, typed_field(F.col(c.name), c.dtype, c.max_length)).cast(c.dtype).alias(c.name)
        for c in table.columns
    ]
    return fields.select(*keep, *typed, error_fields(table).alias("error_fields"))


# One pass over all landed files

# Text fields kept per line when all tables are parsed together: the widest
# landing table has 14 columns; more fields only matter as a count.
GENERIC_WIDTH = max(len(t.columns) for t in BASE_TABLES.values())


def generic_field(i: int) -> str:
    return f"_f{i + 1}"


def split_landing(lines: DataFrame) -> DataFrame:
    """Data lines of all landing files with their target table and positional
    text fields ``_f1`` .. ``_f14``, parsed once whatever the table."""
    names = [generic_field(i) for i in range(GENERIC_WIDTH)]
    return split_fields(under_landing(lines), names).withColumn("table_name", table_of_path(F.col("file_path")))


def conform_split(split: DataFrame, table: Table, keep: list[str] | None = None) -> DataFrame:
    """Conform the lines of one table from :func:`split_landing` output."""
    keep = ["file_path", "line_no", "line"] if keep is None else keep
    fields = split.where(F.col("table_name") == table.name).select(
        *keep, "_fields", *[F.col(generic_field(i)).alias(c) for i, c in enumerate(table.column_names)]
    )
    return conform(fields, table, keep)


def landing_errors(split: DataFrame) -> Column:
    """``error_fields`` of any landed line, chosen by its target table, in one expression."""
    expr = None
    for name, table in BASE_TABLES.items():
        errors = error_fields(table, lambda i, _name: F.col(generic_field(i)))
        cond = F.col("table_name") == name
        expr = F.when(cond, errors) if expr is None else expr.when(cond, errors)
    return expr


def conform_lines(lines: DataFrame, table: Table, keep: list[str] | None = None) -> DataFrame:
    """Split and conform the data lines of ``table``'s files in one projection."""
    keep = ["file_path", "line_no"] if keep is None else keep
    return conform(split_fields(lines, table.column_names), table, keep)


def good_rows(conformed: DataFrame, table: Table, keep: list[str] | None = None) -> DataFrame:
    """Typed rows without errors, with the ``keep`` columns (none by default) after them."""
    return conformed.where(F.col("error_fields").isNull()).select(*table.column_names, *(keep or []))


def bad_lines(conformed: DataFrame, table_name: str) -> DataFrame:
    """Quarantine rows: table, path, line number, raw text and failed fields."""
    return conformed.where(F.col("error_fields").isNotNull()).select(
        F.lit(table_name).alias("table_name"), "file_path", "line_no", "line", "error_fields"
    )


# Real CSV files


def read_csv_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read landing-format CSV files and conform them, as landed lines are.

    Every data line keeps its file, line number and text, so a rejected one can be traced.
    """
    return conform_lines(read_lines(spark, path), table, ["file_path", "line_no", "line"])


def write_landing_csv(df: DataFrame, path: str) -> None:
    """Write rows in landing format: header, commas, ISO dates, empty field for NULL,
    double quotes (doubled inside) only where a value needs them, and values
    kept exactly (the writer would otherwise trim surrounding spaces)."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
