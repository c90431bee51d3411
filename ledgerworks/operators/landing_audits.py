"""Reports on the landing store: what is there, what fails, what came twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.sql_text import conformed_lines_sql, latest_lines_sql
from ledgerworks.schemas import BASE_TABLES
from ledgerworks.sources.landing import (
    landing_errors,
    latest_versions,
    split_landing,
    table_of_path,
    under_landing,
)


def landing_quarantine_report(lines: DataFrame) -> DataFrame:
    """Failing data lines per target table and failed field (``field_count`` for a wrong
    number of fields). A line failing two fields counts under both.

    One scan and one parse of the landed lines; each line's errors come from a
    single expression chosen by its target table.
    """
    split = split_landing(latest_versions(under_landing(lines)))
    # A good line has NULL errors, and exploding NULL yields no row, so no filter
    # is needed (a filter on this large expression also slows the optimizer).
    errors = split.select("table_name", landing_errors(split).alias("error_fields"))
    return (
        errors.select("table_name", F.explode(F.split("error_fields", ",")).alias("field"))
        .groupBy("table_name", "field")
        .agg(F.count(F.lit(1)).cast("bigint").alias("bad_lines"))
    )


def landing_rejects(lines: DataFrame) -> DataFrame:
    """Every failing data line as delivered, with its target table, file, number and failed fields.

    ``error_fields`` lists the failed columns in column order, or is ``field_count``.
    """
    split = split_landing(latest_versions(under_landing(lines)))
    # Exploding a list without NULLs keeps the failing lines; a filter would copy the large expression.
    errors = F.explode(F.array_compact(F.array(landing_errors(split))))
    return split.select("table_name", "file_path", "line_no", "line", errors.alias("error_fields"))


def landing_manifest(lines: DataFrame) -> DataFrame:
    """Every landed file as the store holds it now: table, arrival, data rows, bytes.

    Bytes count each line's UTF-8 length plus one line end. Versions are
    aggregated first, so picking the latest one per path works on one row per
    version rather than on lines.
    """
    per_version = under_landing(lines).groupBy("file_path", "arrived_at").agg(
        F.count_if(F.col("line_no") >= 2).alias("data_rows"),
        F.sum(F.octet_length("line") + 1).alias("text_bytes"),
    )
    latest = per_version.groupBy("file_path").agg(
        F.max(F.struct("arrived_at", "data_rows", "text_bytes")).alias("_v")
    )
    return latest.select(
        table_of_path(F.col("file_path")).alias("table_name"),
        "file_path",
        F.col("_v.arrived_at").alias("arrived_at"),
        F.col("_v.data_rows").cast("bigint").alias("data_rows"),
        F.col("_v.text_bytes").cast("bigint").alias("text_bytes"),
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """One row per version with a fingerprint of its ordered lines.

    Each line is hashed with its line number by two independent 64-bit hashes;
    the hashes are summed per version, so the fingerprint is a partial
    aggregate that never gathers a file's lines in one place. The line count
    and byte count are part of the fingerprint too.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.hash(F.col("line"), F.col("line_no"), F.lit("fingerprint")).cast("decimal(38,0)")
    return lines.groupBy("file_path", "arrived_at").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum(F.octet_length("line")).alias("_bytes"),
        F.sum(h1).alias("_h1"),
        F.sum(h2).alias("_h2"),
    ).select(
        "file_path",
        "arrived_at",
        F.concat_ws(":", "_lines", "_bytes", "_h1", "_h2").alias("fingerprint"),
        F.col("_lines").alias("line_count"),
    )


def _verified_content_groups(lines: DataFrame, prints: DataFrame) -> DataFrame:
    """Versions grouped by content, each checked line by line against its group's
    earliest version, so the grouping is exact and not only probable.

    Returns (file_path, arrived_at, content) where ``content`` names the group;
    a version that does not match its representative line for line gets a
    group of its own. Only groups of two or more versions are checked, so the
    line-level join touches redelivered files only.
    """
    first = prints.groupBy("fingerprint").agg(
        F.min(F.struct("arrived_at", "file_path")).alias("_rep"), F.count(F.lit(1)).alias("_size")
    )
    alone = prints.join(first.where(F.col("_size") == 1), "fingerprint", "left_semi").select(
        "file_path", "arrived_at", F.col("fingerprint").alias("content")
    )
    members = prints.join(first.where(F.col("_size") > 1), "fingerprint").select(
        "file_path", "arrived_at", "fingerprint", "line_count",
        F.col("_rep.file_path").alias("_rp"), F.col("_rep.arrived_at").alias("_rt"),
    )
    member_lines = lines.join(
        members.select(
            F.col("file_path").alias("_mp"), F.col("arrived_at").alias("_mt"), "fingerprint", "_rp", "_rt"
        ),
        (F.col("file_path") == F.col("_mp")) & (F.col("arrived_at") == F.col("_mt")),
    ).select("_mp", "_mt", "_rp", "_rt", "line_no", "line")
    rep_lines = lines.select(
        F.col("file_path").alias("_rp2"), F.col("arrived_at").alias("_rt2"),
        F.col("line_no").alias("_ln2"), F.col("line").alias("_l2"),
    )
    matched = (
        member_lines.join(
            rep_lines,
            (F.col("_rp") == F.col("_rp2")) & (F.col("_rt") == F.col("_rt2")) & (F.col("line_no") == F.col("_ln2")),
        )
        .where(F.col("line") == F.col("_l2"))
        .groupBy("_mp", "_mt")
        .agg(F.count(F.lit(1)).alias("_same"))
    )
    checked = members.join(
        matched, (F.col("file_path") == F.col("_mp")) & (F.col("arrived_at") == F.col("_mt")), "left"
    )
    same = F.coalesce(F.col("_same"), F.lit(0)) == F.col("line_count")
    content = F.when(same, F.col("fingerprint")).otherwise(
        F.concat_ws("|", F.col("fingerprint"), F.col("file_path"), F.col("arrived_at").cast("string"))
    )
    return checked.select("file_path", "arrived_at", content.alias("content")).unionByName(alone)


def redelivered_files_audit(lines: DataFrame) -> DataFrame:
    """Files rewritten under the same path, and versions re-sent under another path.

    *rewritten*: a path with two or more versions (first and last arrival, count).
    *resent*: a version whose content equals that of a version of another path
    that arrived strictly earlier; ``original_path`` is the earliest such path
    (ties by smaller path).

    Within a content group ordered by (arrival, path), the earliest version
    ``f1`` and the earliest version on a path other than f1's, ``f2``, answer
    every member: its original is f1 unless f1 is on its own path, then f2,
    and only if that one arrived strictly earlier. No pairs are formed.
    """
    prints = content_fingerprints(lines)
    groups = _verified_content_groups(lines, prints)
    rewritten = (
        prints.groupBy("file_path")
        .agg(
            F.min("arrived_at").alias("first_arrival"),
            F.max("arrived_at").alias("last_arrival"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "file_path",
            F.lit("rewritten").alias("kind"),
            F.lit(None).cast("string").alias("original_path"),
            "first_arrival",
            "last_arrival",
            F.col("versions").cast("bigint"),
        )
    )
    f1 = groups.groupBy("content").agg(F.min(F.struct("arrived_at", "file_path")).alias("_f1"))
    with_f1 = groups.join(f1, "content")
    f2 = (
        with_f1.where(F.col("file_path") != F.col("_f1.file_path"))
        .groupBy("content")
        .agg(F.min(F.struct("arrived_at", "file_path")).alias("_f2"))
    )
    ranked = with_f1.join(f2, "content", "left")
    original = (
        F.when(
            (F.col("_f1.file_path") != F.col("file_path")) & (F.col("_f1.arrived_at") < F.col("arrived_at")),
            F.col("_f1.file_path"),
        )
        .when(
            (F.col("_f1.file_path") == F.col("file_path")) & (F.col("_f2.arrived_at") < F.col("arrived_at")),
            F.col("_f2.file_path"),
        )
    )
    resent = (
        ranked.select("file_path", "arrived_at", original.alias("original_path"))
        .where(F.col("original_path").isNotNull())
        .select(
            "file_path",
            F.lit("resent").alias("kind"),
            "original_path",
            F.col("arrived_at").alias("first_arrival"),
            F.col("arrived_at").alias("last_arrival"),
            F.lit(1).cast("bigint").alias("versions"),
        )
    )
    return rewritten.unionByName(resent)


# Reference SQL (DuckDB, over landing_lines as a view).
LANDING_MANIFEST_SQL = """WITH v AS (
    SELECT file_path, arrived_at,
           count(*) FILTER (WHERE line_no >= 2) AS data_rows,
           sum(octet_length(encode(line)) + 1) AS text_bytes
    FROM landing_lines
    WHERE """ + " OR ".join(
    f"starts_with(file_path, '{p}')" for p in (t.landing_prefix for t in BASE_TABLES.values())
) + """
    GROUP BY 1, 2),
latest AS (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY arrived_at DESC) AS rn FROM v)
SELECT CASE """ + " ".join(
    f"WHEN starts_with(file_path, '{t.landing_prefix}') THEN '{t.name}'" for t in BASE_TABLES.values()
) + """ END AS table_name,
       file_path, arrived_at, data_rows, CAST(text_bytes AS BIGINT) AS text_bytes
FROM latest WHERE rn = 1"""

REDELIVERED_FILES_AUDIT_SQL = """WITH v AS (
    SELECT file_path, arrived_at, string_agg(line, chr(10) ORDER BY line_no) AS content
    FROM landing_lines GROUP BY 1, 2),
rewritten AS (
    SELECT file_path, 'rewritten' AS kind, CAST(NULL AS VARCHAR) AS original_path,
           min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival, count(*) AS versions
    FROM v GROUP BY 1 HAVING count(*) >= 2),
resent AS (
    SELECT a.file_path, 'resent' AS kind,
           arg_min(b.file_path, (b.arrived_at, b.file_path)) AS original_path,
           a.arrived_at AS first_arrival, a.arrived_at AS last_arrival, 1 AS versions
    FROM v a JOIN v b ON a.content = b.content AND b.file_path <> a.file_path AND b.arrived_at < a.arrived_at
    GROUP BY a.file_path, a.arrived_at)
SELECT * FROM rewritten UNION ALL SELECT * FROM resent"""

LANDING_QUARANTINE_REPORT_SQL = (
    "SELECT table_name, field, count(*) AS bad_lines FROM ("
    + " UNION ALL ".join(
        f"SELECT '{t.name}' AS table_name, unnest(string_split(error_fields, ',')) AS field "
        f"FROM ({conformed_lines_sql(t, latest_lines_sql(t.landing_prefix))}) WHERE error_fields IS NOT NULL"
        for t in BASE_TABLES.values()
    )
    + ") GROUP BY 1, 2"
)

LANDING_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT '{t.name}' AS table_name, file_path, line_no, line, error_fields "
    f"FROM ({conformed_lines_sql(t, latest_lines_sql(t.landing_prefix))}) "
    f"JOIN {latest_lines_sql(t.landing_prefix)} USING (file_path, line_no) WHERE error_fields IS NOT NULL"
    for t in BASE_TABLES.values()
)
