"""Parse session exports: CSV files with a header row and columns that vary between files.

Spark's CSV reader applies one header to all files and cannot report the location of a malformed record. Exports
are therefore loaded as a table of lines, `(file_name, line_no, line_text)`, and joined to their file's header.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.functions.sql import (
    array,
    case_when,
    without_whole_stage_codegen,
    literal,
    lookup,
    aliased_columns,
)
from holdfast.operators.ordering import with_running_totals
from holdfast.operators.skew import SkewAwareLookup
from holdfast.schemas import FLAG_COLUMNS, SESSION_COLUMNS
from holdfast.sources import files, tables

logger = logging.getLogger(__name__)

EXPORT_FOLDER = "session_exports"

# Field validation patterns. Casts alone would also accept spaces, exponents, infinities and partial dates.
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]"
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "double": "-?([0-9]{1,308}([.][0-9]*)?|[.][0-9]+)",
    "date": _DATE_PATTERN,
    "timestamp_ntz": f"{_DATE_PATTERN}[ T]{_HOUR_MINUTE_PATTERN}:[0-5][0-9](Z|[+-]{_HOUR_MINUTE_PATTERN})?",
}
_OPTIONAL_TIME = "optional time"
_BOOLEAN_LITERALS = {"1": 1, "True": 1, "0": 0, "False": 0}

# Most lines contain no quotes and use a plain split. A quoted field is one or more adjacent quoted segments.
_SPLIT_FIELDS_EXPR = """if(
    contains(line_text, '"'),
    transform(
        regexp_extract_all(line_text || ',', '((?:"[^"]*+")++|[^,]*+),', 1),
        field -> if(field LIKE '"%"', replace(substr(field, 2, length(field) - 2), '""', '"'), field)
    ),
    split(line_text, ',')
)"""


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export lines table in `data_dir`, falling back to the CSV files in `session_exports/`."""
    if files.exists(spark, tables.table_path(data_dir, tables.EXPORT_LINES_TABLE)):
        return tables.read_table(spark, data_dir, tables.EXPORT_LINES_TABLE)
    if files.exists(spark, f"{data_dir}/{EXPORT_FOLDER}"):
        return read_lines(spark, f"{data_dir}/{EXPORT_FOLDER}")
    raise FileNotFoundError(
        f"{data_dir} holds neither {tables.EXPORT_LINES_TABLE}.parquet nor {EXPORT_FOLDER}/"
    )


def read_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read a directory's text files with line numbers. Large files are read and numbered by input split."""
    lines_df = spark.read.text(directory).select(
        *aliased_columns(
            file_name="url_decode(replace(_metadata.file_name, '+', '%2B'))",
            split_start="_metadata.file_block_start",
            read_order="monotonically_increasing_id()",
            line_text="value",
        )
    )
    numbered_df = with_running_totals(
        lines_df, ["file_name"], ["read_order"], {"line_no": "1"}, block="split_start"
    )
    return numbered_df.select("file_name", "line_no", "line_text")


class SessionExports:
    """Parser for export lines, using the schema declared in `columns` (name to data type).

    `optional_times` lists additional timestamp or date columns. Unparseable values in these columns become null
    and never cause a record to be rejected.
    """

    def __init__(
        self,
        lines: DataFrame,
        columns: Mapping[str, str] = SESSION_COLUMNS,
        optional_times: Sequence[str] = (),
    ):
        self.lines = lines
        self.columns = {**columns, **dict.fromkeys(optional_times, _OPTIONAL_TIME)}
        self._names = array(map(literal, self.columns))
        self._headers = SkewAwareLookup(self._read_headers(), "file_name")

    def _read_headers(self) -> DataFrame:
        """Return each file's header line number, field count and declared column positions (0 if missing)."""
        headers_df = self.lines.groupBy("file_name").agg(
            expr("min(struct(line_no, line_text)) AS header")
        )
        return (
            headers_df.select("file_name", "header.*")
            .select(
                "file_name",
                *aliased_columns(header_line="line_no", names=_SPLIT_FIELDS_EXPR),
            )
            .select(
                "file_name",
                "header_line",
                *aliased_columns(
                    width="size(names)",
                    places=f"transform({self._names}, name -> int(array_position(names, name)))",
                ),
            )
        )

    def column_report(self) -> DataFrame:
        """Return one row per file and declared column, with its presence and position in the header."""
        positions_df = self._headers.table.selectExpr(
            "file_name", "posexplode(places) AS (column_no, place)"
        )
        return positions_df.select(
            "file_name",
            *aliased_columns(
                column_name=f"{self._names}[column_no]",
                present="place > 0",
                header_position="nullif(place, 0)",
            ),
        )

    def warn_of_absent_columns(self) -> None:
        """Log one warning per declared column that is missing from any file. Missing columns are read as null."""
        missing_by_column = (
            self.column_report().filter("NOT present").groupBy("column_name")
        )
        for row in missing_by_column.agg(
            *aliased_columns(files="count(*)", example="min(file_name)")
        ).collect():
            logger.warning("Column %s is absent from %d file(s), e.g. %s", *row)

    def records(self) -> DataFrame:
        """Parse non-empty data lines into typed records. Malformed records get a `problem` and keep their raw text."""
        data_lines_df = self._headers.join(self.lines).filter(
            "line_no > header_line AND line_text != ''"
        )
        raw_exprs = {
            f"{name}_text": f"nullif(nullif(get(fields, places[{index}] - 1), ''), 'NaN')"
            for index, name in enumerate(self.columns)
        }
        typed_exprs = {
            name: _parse_field_expr(name, dtype, f"{name}_text")
            for name, dtype in self.columns.items()
        }
        rejection_rules = {"size(fields) != width": "wrong field count"} | {
            f"{name}_text IS NOT NULL AND {name} IS NULL": f"unreadable {name}"
            for name, dtype in self.columns.items()
            if dtype not in ("string", _OPTIONAL_TIME)
        }
        parsed_df = (
            data_lines_df.select("*", *aliased_columns(fields=_SPLIT_FIELDS_EXPR))
            .select("*", *aliased_columns(**raw_exprs))
            .select("*", *aliased_columns(**typed_exprs))
            .select("*", *aliased_columns(problem=case_when(rejection_rules)))
        )
        output_exprs = [
            "file_name",
            "line_no",
            *self.columns,
            "problem",
            "nvl2(problem, line_text, NULL) AS line_text",
        ]
        # The generator blocks predicate pushdown. A pushed-down filter would split the line again for each field.
        return parsed_df.selectExpr(f"inline(array(struct({', '.join(output_exprs)})))")


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the successfully parsed session records with their file name and line number."""
    return records_df.filter("problem IS NULL").drop("problem", "line_text")


def get_rejected_records(records_df: DataFrame) -> DataFrame:
    """Return the file name, line number, rejection reason and raw text of each malformed record."""
    return records_df.filter("problem IS NOT NULL").select(
        "file_name", "line_no", "problem", "line_text"
    )


def _parse_field_expr(name: str, dtype: str, raw_col: str) -> str:
    """Build a SQL expression that parses a field as `dtype`, yielding null if its format is invalid."""
    if dtype == "string":
        return raw_col
    if dtype == _OPTIONAL_TIME:
        return f"coalesce({_parse_field_expr(name, 'timestamp_ntz', raw_col)}, CAST({_parse_field_expr(name, 'date', raw_col)} AS TIMESTAMP_NTZ))"
    if name in FLAG_COLUMNS:
        return lookup(raw_col, _BOOLEAN_LITERALS)
    cast_expr = (
        _utc_timestamp_expr(raw_col)
        if dtype == "timestamp_ntz"
        else f"try_cast({raw_col} AS {dtype})"
    )
    validated_expr = (
        f"if({raw_col} RLIKE r'\\A{_TYPE_PATTERNS[dtype]}\\z', {cast_expr}, NULL)"
    )
    return (
        without_whole_stage_codegen(validated_expr)
        if dtype == "double"
        else validated_expr
    )


def _utc_timestamp_expr(raw_col: str) -> str:
    """Build a SQL expression that converts a 19-character local time and optional signed HH:mm offset to UTC."""
    sign = f"if(substr({raw_col}, 20, 1) = '-', -1, 1)"
    minutes = f"60 * try_cast(substr({raw_col}, 21, 2) AS INT) + try_cast(substr({raw_col}, 24, 2) AS INT)"
    offset = (
        f"make_dt_interval(0, 0, if(length({raw_col}) > 20, {sign} * ({minutes}), 0))"
    )
    return f"try_cast(left({raw_col}, 19) AS TIMESTAMP_NTZ) - {offset}"
