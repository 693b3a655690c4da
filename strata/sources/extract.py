"""Parse and judge the raw CSV text of a delivery.

A delivery arrives as lines of text (``file``, ``line_no``, ``line``). Each file
belongs to the source named by its stem (``cust_info_000.csv`` belongs to
``cust_info``). Line 1 of every file is a header. Fields split at every comma,
quotes are ordinary characters, an empty field is NULL, and fields bind by
position to the source's bronze schema.

A data line is rejected, with the first reason that applies, when

* ``field_count``: it has more or fewer fields than the schema has columns;
* ``type``: a non-empty field is not the plain decimal text of an in-range
  integer, a real ``yyyy-MM-dd`` date or a ``yyyy-MM-dd HH:mm:ss.SSS``
  timestamp, as its column needs;
* ``too_long``: a text field has more than 50 characters.

Everything is a column expression over the lines, so judging a delivery is one
map-only pass however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.config import BRONZE_SCHEMAS, MAX_TEXT_LENGTH, SOURCE_OF_STEM
from strata.session import checkpoint_dir, scratch_root

DATE_FORMAT = "yyyy-MM-dd"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"
# Whole-field patterns; \z (not $) so that a trailing line terminator cannot slip through.
_INTEGER_TEXT = r"^-?[0-9]+\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
# File name -> stem: drop folders, the extension and a numeric chunk suffix.
_STEM_PATTERN = r"([^/]+?)(_[0-9]+)?(\.[^./]*)?$"

REJECT_COLUMNS = ("file", "line_no", "source", "reason", "line")


def read_delivery_folder(spark, folder: str) -> DataFrame:
    """Delivery CSV files under ``folder`` as (file, line_no, line) rows.

    Large files are read in splits by several tasks. Lines are numbered within
    their split, then moved on by the lines of the file's earlier splits. The
    lines are checkpointed first, as a second read could split files elsewhere.
    ``file`` is the path relative to the folder's parent (``source_crm/cust_info_000.csv``);
    the empty text after a final newline is not a line.
    """
    checkpoint_dir(spark)
    lines = (spark.read.option("recursiveFileLookup", True).text(folder, lineSep="\n")
             .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")).checkpoint(eager=True))
    splits = lines.groupBy("_path", "_start").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    placed = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0))).drop("_lines")
    return lines.join(placed, ["_path", "_start"]).select(
        F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1).alias("file"),
        (F.col("_id") - F.col("_first") + F.col("_before") + 1).alias("line_no"), "line")


def source_stem(file: Column) -> Column:
    return F.regexp_extract(file, _STEM_PATTERN, 1)


def table_of_stem(stem: Column) -> Column:
    """Bronze table fed by a stem (compared ignoring case); NULL for unknown files."""
    pairs = []
    for key, table in SOURCE_OF_STEM.items():
        pairs += [F.lit(key.upper()), F.lit(table)]
    return F.try_element_at(F.create_map(*pairs), F.upper(stem))


def _without_trailing_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substr(line, 1, length(line) - 1)")).otherwise(line)


def _field(i: int) -> Column:
    """Field i (0-based) of the split line."""
    return F.try_element_at(F.col("_fields"), F.lit(i + 1))


def _valid(text: Column, dtype: T.DataType) -> Column:
    """True when non-empty text converts to the column type."""
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        target = "int" if isinstance(dtype, T.IntegerType) else "bigint"
        return text.rlike(_INTEGER_TEXT) & text.try_cast(target).isNotNull()
    if isinstance(dtype, T.DateType):
        return text.rlike(_DATE_TEXT) & F.try_to_date(text, DATE_FORMAT).isNotNull()
    if isinstance(dtype, T.TimestampNTZType):
        return text.rlike(_TIMESTAMP_TEXT) & F.try_to_timestamp(text, F.lit(TIMESTAMP_FORMAT)).isNotNull()
    return F.lit(True)


def _convert(text: Column, dtype: T.DataType) -> Column:
    """Typed value of a field already judged valid; empty text is NULL."""
    value = F.nullif(text, F.lit(""))
    if isinstance(dtype, T.IntegerType):
        return value.try_cast("int")
    if isinstance(dtype, T.LongType):
        return value.try_cast("bigint")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(value, DATE_FORMAT)
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(_valid(value, dtype), F.to_timestamp_ntz(value, F.lit(TIMESTAMP_FORMAT)))
    return value


def _by_table(exprs: dict[str, Column], default) -> Column:
    out = None
    for table, expr in exprs.items():
        cond = F.col("table_name") == table
        out = F.when(cond, expr) if out is None else out.when(cond, expr)
    return out.otherwise(default)


def _known_sources(lines: DataFrame) -> DataFrame:
    """The lines of files that feed a known source, with that source and its bronze table."""
    return (lines.withColumn("source", source_stem(F.col("file")))
            .withColumn("table_name", table_of_stem(F.col("source")))
            .filter(F.col("table_name").isNotNull()))


def judge_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its source, bronze table, fields and reject reason (NULL when it loads).

    Header lines and lines of files that feed no known source are dropped.
    """
    return _judged(lines.filter(F.col("line_no") != 1))


def _judged(lines: DataFrame) -> DataFrame:
    count_ok, type_bad, too_long = {}, {}, {}
    for table, schema in BRONZE_SCHEMAS.items():
        count_ok[table] = F.size("_fields") == len(schema.fields)
        bad_type = F.lit(False)
        long_text = F.lit(False)
        for i, field in enumerate(schema.fields):
            text = _field(i)
            if isinstance(field.dataType, T.StringType):
                long_text = long_text | (F.length(text) > MAX_TEXT_LENGTH)
            else:
                bad_type = bad_type | ((text != "") & ~_valid(text, field.dataType))
        type_bad[table] = bad_type
        too_long[table] = long_text
    reason = (
        F.when(~_by_table(count_ok, False), "field_count")
        .when(_by_table(type_bad, False), "type")
        .when(_by_table(too_long, False), "too_long")
    )
    return (
        _known_sources(lines)
        .withColumn("_fields", F.split(_without_trailing_cr(F.col("line")), ",", -1))
        .withColumn("reason", reason)
    )


def rejected_lines(judged: DataFrame) -> DataFrame:
    """The quarantine: one row per rejected data line."""
    return judged.filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def accepted_rows(judged: DataFrame, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed bronze rows of one table from its accepted lines, plus any ``keep`` columns."""
    schema = BRONZE_SCHEMAS[table]
    fields = [_convert(_field(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return (
        judged.filter((F.col("table_name") == table) & F.col("reason").isNull())
        .select(*fields, *keep)
    )


class StagedDelivery:
    """A delivery judged once and stored by table and outcome, so that each reader opens its own lines only."""

    def __init__(self, lines: DataFrame):
        outcome = F.when(F.col("line_no") == 1, "header").when(F.col("reason").isNull(), "accepted").otherwise("rejected")
        judged = _judged(lines).withColumn("outcome", outcome).withColumn("line", F.when(F.col("outcome") == "rejected", F.col("line")))
        path = scratch_root(lines.sparkSession, "delivery")
        judged.write.partitionBy("table_name", "outcome").parquet(path)
        self._rows = lines.sparkSession.read.schema(judged.schema).parquet(path)

    def accepted(self, table: str, keep: tuple[str, ...] = ()) -> DataFrame:
        """Typed bronze rows of one table, plus any ``keep`` columns."""
        return accepted_rows(self._rows.filter(F.col("outcome") == "accepted"), table, keep)

    def rejected(self) -> DataFrame:
        """The quarantine: one row per rejected data line."""
        return rejected_lines(self._rows.filter(F.col("outcome") == "rejected"))

    def counts(self) -> DataFrame:
        """Per source stem: its bronze table, data lines read and lines rejected; zeros if its files hold only headers."""
        return self._rows.groupBy("source", "table_name").agg(
            F.count_if(F.col("outcome") != "header").alias("rows_read"), F.count_if(F.col("outcome") == "rejected").alias("rows_rejected"))


def source_counts(lines: DataFrame, judged: DataFrame) -> DataFrame:
    """Per source stem: its bronze table, data lines read and lines rejected; zeros if its files hold only headers."""
    headers = _known_sources(lines.filter(F.col("line_no") == 1)).select("source", "table_name", F.lit(0).alias("data"), F.lit(0).alias("rejected"))
    data = judged.select("source", "table_name", F.lit(1).alias("data"), F.col("reason").isNotNull().cast("int").alias("rejected"))
    return data.unionByName(headers).groupBy("source", "table_name").agg(
        F.sum("data").alias("rows_read"),
        F.sum("rejected").alias("rows_rejected"),
    )


# -- the same judgement in DuckDB SQL --------------------------------------------
def _duck_valid(text: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.IntegerType):
        return f"(regexp_full_match({text}, '-?[0-9]+') AND TRY_CAST({text} AS INTEGER) IS NOT NULL)"
    if isinstance(dtype, T.LongType):
        return f"(regexp_full_match({text}, '-?[0-9]+') AND TRY_CAST({text} AS BIGINT) IS NOT NULL)"
    if isinstance(dtype, T.DateType):
        return f"(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({text}, '%Y-%m-%d') IS NOT NULL)"
    if isinstance(dtype, T.TimestampNTZType):
        return (f"(regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}[.][0-9]{{3}}') "
                f"AND try_strptime({text}, '%Y-%m-%d %H:%M:%S.%g') IS NOT NULL)")
    return "TRUE"


def _duck_judged_sql() -> str:
    stems = " ".join(f"WHEN '{k.upper()}' THEN '{v}'" for k, v in SOURCE_OF_STEM.items())
    count_cases, type_cases, long_cases = [], [], []
    for table, schema in BRONZE_SCHEMAS.items():
        count_cases.append(f"WHEN '{table}' THEN {len(schema.fields)}")
        types, longs = [], []
        for i, field in enumerate(schema.fields):
            text = f"f[{i + 1}]"
            if isinstance(field.dataType, T.StringType):
                longs.append(f"length({text}) > {MAX_TEXT_LENGTH}")
            else:
                types.append(f"({text} <> '' AND NOT {_duck_valid(text, field.dataType)})")
        type_cases.append(f"WHEN '{table}' THEN {' OR '.join(types) if types else 'FALSE'}")
        long_cases.append(f"WHEN '{table}' THEN {' OR '.join(longs) if longs else 'FALSE'}")
    return f"""
judged AS (
    SELECT file, line_no, line, source, table_name, f,
           CASE WHEN len(f) <> CASE table_name {' '.join(count_cases)} END THEN 'field_count'
                WHEN CASE table_name {' '.join(type_cases)} END THEN 'type'
                WHEN CASE table_name {' '.join(long_cases)} END THEN 'too_long' END AS reason
    FROM (
        SELECT file, line_no, line, source,
               CASE upper(source) {stems} END AS table_name,
               string_split(CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END, ',') AS f
        FROM (SELECT *, regexp_extract(file, '{_STEM_PATTERN}', 1) AS source FROM extract_lines WHERE line_no <> 1) s
    ) t
    WHERE table_name IS NOT NULL
)"""


JUDGED_LINES_CTE_SQL = _duck_judged_sql()

HEADER_SOURCES_SQL = f"""SELECT source FROM (SELECT regexp_extract(file, '{_STEM_PATTERN}', 1) AS source FROM extract_lines WHERE line_no = 1)
    WHERE upper(source) IN ({', '.join(f"'{stem.upper()}'" for stem in SOURCE_OF_STEM)})"""

BRONZE_REJECTS_SQL = f"WITH {JUDGED_LINES_CTE_SQL}\nSELECT file, line_no, source, reason, line FROM judged WHERE reason IS NOT NULL"


def _duck_convert(i: int, dtype: T.DataType) -> str:
    text = f"nullif(f[{i + 1}], '')"
    if isinstance(dtype, T.IntegerType):
        return f"TRY_CAST({text} AS INTEGER)"
    if isinstance(dtype, T.LongType):
        return f"TRY_CAST({text} AS BIGINT)"
    if isinstance(dtype, T.DateType):
        return f"CAST(try_strptime({text}, '%Y-%m-%d') AS DATE)"
    if isinstance(dtype, T.TimestampNTZType):
        return f"try_strptime({text}, '%Y-%m-%d %H:%M:%S.%g')"
    return text


def accepted_rows_sql(table: str) -> str:
    """DuckDB select of one table's typed rows from judged lines (needs the judged CTE)."""
    schema = BRONZE_SCHEMAS[table]
    cols = ", ".join(f"{_duck_convert(i, f.dataType)} AS {f.name}" for i, f in enumerate(schema.fields))
    return f"SELECT {cols}, file, line_no FROM judged WHERE table_name = '{table}' AND reason IS NULL"
