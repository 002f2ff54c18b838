"""Jobs over raw CSV export lines and stored coefficient vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudframe.functions.columns import FEATURES
from fraudframe.functions.parsing import NUMBER_PATTERN, QUOTED_DIGIT_PATTERN
from fraudframe.session import job_folder, materialize
from fraudframe.sources import exports, tables


def dataset_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per export file: lines, blank lines and the field-count range of the others."""
    return exports.line_shape(tables.export_lines(spark, data_dir))


def ingest_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of every data line; rejected lines go to a quarantine table.

    Both tables are written to a fresh run folder; the typed table is read
    back and returned.
    """
    typed, quarantine = exports.ingest_exports(tables.export_lines(spark, data_dir))
    out = job_folder(spark, "ingest_raw_exports")
    typed.write.parquet(f"{out}/typed")
    quarantine.write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed").select(*exports.TYPED_COLUMNS)


def scan_labeled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless numeric exports (plain and signed labels) with a fixed schema.

    Malformed lines never fail the job; their count is written to the run
    folder as the scan's report.
    """
    lines = tables.export_lines(spark, data_dir)
    typed, rejected = exports.scan_headerless(lines, (exports.HEADERLESS_EXPORT_PREFIX, exports.SIGNED_PREFIX))
    out = job_folder(spark, "scan_labeled_csv")
    rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("lines")).write.parquet(f"{out}/rejected_counts")
    return typed


def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports with a header line; columns picked by the header's names."""
    lines = tables.export_lines(spark, data_dir)
    return exports.scan_with_header(
        lines,
        (exports.QUOTED_EXPORT_PREFIX, exports.BARE_EXPORT_PREFIX),
        exclude=(exports.HEADERLESS_EXPORT_PREFIX,),
    )


def scan_csv_drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversampled exports without any line equal to the file's header."""
    return exports.scan_drop_repeated_headers(tables.export_lines(spark, data_dir), (exports.OVERSAMPLED_PREFIX,))


def scan_csv_quoted_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless exports whose label is a quoted digit."""
    return exports.scan_quoted_label(tables.export_lines(spark, data_dir), (exports.HEADERLESS_EXPORT_PREFIX,))


def read_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficient vectors stored as one-line text files, as (file, position, value)."""
    return exports.coefficient_lines(tables.export_lines(spark, data_dir))


def coefficient_lines(model_coef: DataFrame) -> DataFrame:
    """(model_id, n_values, line): coefficients in feature order joined by commas.

    Doubles are written by Spark's shortest round-trip text form, so parsing
    the tokens gives back exactly the stored values. Each model's group is
    its own coefficient vector, bounded by the model's dimension.
    """
    coefs = model_coef.select("model_id", "feature_idx", "coefficient").dropDuplicates(["model_id", "feature_idx"])
    per_model = coefs.groupBy("model_id").agg(
        F.array_sort(F.collect_list(F.struct("feature_idx", "coefficient"))).alias("_c")
    )
    return per_model.select(
        "model_id",
        F.size("_c").cast("int").alias("n_values"),
        F.array_join(F.transform("_c", lambda e: e["coefficient"].cast("string")), ",").alias("line"),
    )


def write_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """One comma-separated line per stored model, also written as one text file per model."""
    lines = materialize(coefficient_lines(tables.stored_models(spark, data_dir)))
    out = job_folder(spark, "write_coefficients")
    lines.repartition("model_id").select("model_id", "line").write.partitionBy("model_id").text(out)
    return lines


# DuckDB SQL stating the expected result of each job above (the tests compare against it).

_FEATURE_VALUES = ", ".join(f"v[{i + 1}] AS {f}" for i, f in enumerate(FEATURES))
_CLEAN = "trim(replace(x, ' ', ''), '\"')"
_PARSED = f"""
p AS (SELECT line_id, file_name, line_no, line, body, toks,
             list_transform(toks, lambda x: CASE WHEN regexp_matches({_CLEAN}, '{NUMBER_PATTERN}')
                                            THEN TRY_CAST({_CLEAN} AS DOUBLE) END) AS v
      FROM (SELECT *, string_split(body, ',') AS toks
            FROM (SELECT *, regexp_replace(line, '\\r$', '') AS body FROM raw_lines))),
q AS (SELECT *, len(toks) = 31
                AND list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))) AS ok
      FROM p)
"""
_BLANK = "trim(body) = ''"

DATASET_SHAPE_SQL = f"""
WITH {_PARSED}
SELECT file_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE {_BLANK})::BIGINT AS n_blank,
       min(CASE WHEN NOT {_BLANK} THEN length(body) - length(replace(body, ',', '')) + 1 END)::INTEGER AS min_fields,
       max(CASE WHEN NOT {_BLANK} THEN length(body) - length(replace(body, ',', '')) + 1 END)::INTEGER AS max_fields
FROM q GROUP BY file_name
"""

INGEST_RAW_EXPORTS_SQL = f"""
WITH {_PARSED}
SELECT line_id, {_FEATURE_VALUES}, v[31] AS label FROM q
WHERE NOT starts_with(file_name, 'beta_') AND NOT {_BLANK}
  AND trim(replace(split_part(body, ',', 1), ' ', ''), '"') <> 'Time' AND ok
"""

SCAN_LABELED_CSV_SQL = f"""
WITH {_PARSED}
SELECT line_id, {_FEATURE_VALUES}, v[31] AS label FROM q
WHERE (starts_with(file_name, 'cc_export_nohdr_') OR starts_with(file_name, 'signed_')) AND NOT {_BLANK} AND ok
"""

SCAN_CSV_DROP_HEADERS_SQL = f"""
WITH {_PARSED}, h AS (SELECT file_name, line AS first_line FROM raw_lines WHERE line_no = 1)
SELECT line_id, {_FEATURE_VALUES}, v[31] AS label FROM q LEFT JOIN h USING (file_name)
WHERE starts_with(file_name, 'balanced_') AND NOT {_BLANK} AND ok
  AND (h.first_line IS NULL OR line <> h.first_line)
"""

SCAN_CSV_QUOTED_LABEL_SQL = f"""
WITH {_PARSED},
r AS (SELECT *, list_transform(toks[1:30], lambda x: CASE WHEN regexp_matches(trim(x), '{NUMBER_PATTERN}')
                                                    THEN TRY_CAST(trim(x) AS DOUBLE) END) AS fv
      FROM q WHERE starts_with(file_name, 'cc_export_nohdr_') AND NOT {_BLANK})
SELECT line_id, {", ".join(f"fv[{i + 1}] AS {f}" for i, f in enumerate(FEATURES))},
       CAST(substr(toks[31], 2, 1) AS DOUBLE) AS label
FROM r
WHERE len(toks) = 31 AND list_bool_and(list_transform(fv, lambda x: x IS NOT NULL AND isfinite(x)))
  AND regexp_matches(toks[31], '{QUOTED_DIGIT_PATTERN}')
"""

READ_COEFFICIENTS_SQL = f"""
WITH t AS (SELECT file_name, list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                  lambda x: CASE WHEN regexp_matches(trim(x), '{NUMBER_PATTERN}') THEN TRY_CAST(trim(x) AS DOUBLE) END) AS v
           FROM raw_lines WHERE starts_with(file_name, 'beta_') AND trim(regexp_replace(line, '\\r$', '')) <> ''),
good AS (SELECT * FROM t WHERE file_name NOT IN
           (SELECT file_name FROM t WHERE NOT list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x)))))
SELECT file_name, (i - 1)::INTEGER AS feature_idx, v[i] AS coefficient
FROM good, range(1, len(v) + 1) r(i)
"""

_HEADER_NAMES = ["Time"] + [f"V{i}" for i in range(1, 29)] + ["Amount", "Class"]
_BY_NAME = ", ".join(
    f"v[list_position(hdr, '{n}')] AS {out}" for n, out in zip(_HEADER_NAMES, [*FEATURES, "label"])
)
SCAN_CSV_INFERRED_SQL = f"""
WITH {_PARSED},
h AS (SELECT file_name, list_transform(string_split(regexp_replace(line, '\\r$', ''), ','),
                                       lambda x: {_CLEAN}) AS hdr
      FROM raw_lines WHERE line_no = 1),
b AS (SELECT q.line_id, q.v, h.hdr FROM q JOIN h USING (file_name)
      WHERE ((starts_with(file_name, 'cc_export_') AND NOT starts_with(file_name, 'cc_export_nohdr_'))
             OR starts_with(file_name, 'cc_bare_'))
        AND line_no <> 1 AND NOT {_BLANK} AND ok),
n AS (SELECT line_id, {_BY_NAME} FROM b)
SELECT * FROM n WHERE {" AND ".join(f"{c} IS NOT NULL" for c in [*FEATURES, "label"])}
"""
