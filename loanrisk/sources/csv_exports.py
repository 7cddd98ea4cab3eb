"""Read loan CSV exports in which each file has its own header.

Spark's CSV reader applies one column order to all files and parses malformed quoting leniently,
which silently shifts values into the wrong columns. Exports are therefore read as text lines, which
also keeps large files splittable across tasks, and each line is joined to the header of its own file.

Each record is one line. Fields are comma-separated and either contain no double quotes or are fully
quoted with inner quotes doubled. Blank lines are skipped, and the first non-blank line is the header.
If a header has duplicate column names, the first occurrence is used.

An export is a single file, or a ``file_name=<name>`` directory of numbered part files read as one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from loanrisk.feature_sets import REQUIRED_COLUMNS
from loanrisk.functions.values import is_finite, number, whole_number
from loanrisk.operators.joins import lookup_join
from loanrisk.runtime.workspace import materialize
from loanrisk.schema import LOAN_SCHEMA
from loanrisk.sources.store import Draft
from loanrisk.sources.tables import MAX_BATCH_BYTES

# Rejection reasons
REASON_BAD_QUOTING = "quoting"
REASON_BAD_ID = "id"

# Column types, ordered from narrowest to widest
INFERRED_TYPES = ("int", "bigint", "double", "string")

MAX_COLUMNS = 2000

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long fields.
_UNQUOTED_FIELD_PATTERN = r'[^",]*+'
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|{_UNQUOTED_FIELD_PATTERN})'
_VALID_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = (
    rf'\G"?+((?<="){_QUOTED_CONTENT_PATTERN}|{_UNQUOTED_FIELD_PATTERN})"?+,'
)
_SHORT_INTEGER_PATTERN = r"\A[0-9]{1,9}+\z"
_NUMBER_LIKE_PATTERN = r"\A[\x00-\x20]*+[-+.0-9][-+.0-9eE]*+[\x00-\x20]*+\z"

# Directory prefix of a multi-part export, and the placeholder Spark writes for an empty partition value
_PARTITION_PREFIX = "file_name="
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_CONVERSIONS = {
    LongType(): whole_number,
    DoubleType(): number,
    StringType(): lambda text: F.expr(f"CASE WHEN {text} != '' THEN {text} END"),
}


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file, or of all files under a directory."""
    return _with_file_metadata(spark.read.text(path, recursiveFileLookup=True))


def stream_lines(spark: SparkSession, folder: str, in_parts: bool = False) -> DataFrame:
    """Stream the lines of incoming exports. Each export must appear atomically, for example via a rename.

    A backlog is processed in size-limited micro-batches unless ``in_parts`` is set, because a limit could
    put an export's part files in a different batch from its header.
    """
    options = {} if in_parts else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    return _with_file_metadata(
        spark.readStream.options(**options).text(folder, recursiveFileLookup=True)
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.col("value").alias("line"),
    )


class CsvExports:
    """Parser for a set of CSV exports. The constructor scans the lines once to find the headers.

    Lines are never sorted or shuffled: lookup joins attach compact per-file metadata and then the matching
    header. With ``ignore_ids``, for anonymized exports, each record's id is a hash of its line.
    """

    def __init__(self, lines: DataFrame, ignore_ids: bool = False):
        self._ignore_ids = ignore_ids
        self._files = materialize(_extract_headers(lines))
        self._layouts = materialize(_layouts(self._files))
        file_layouts = self._files.select(_file_key(), "layout", "header_block")
        non_blank_lines = lines.where(_is_non_blank("line")).withColumn(
            "serial", F.monotonically_increasing_id()
        )
        lines_with_layout = lookup_join(
            non_blank_lines.select("*", _file_key()), file_layouts, "file_key"
        )
        if ignore_ids:
            loan_id = F.when(F.col("line") != F.col("header"), F.xxhash64("line"))
        else:
            loan_id = whole_number(f"get(fields, {_field_index_sql('id')})")
        # Header lines are included, but always have a rejection reason because they have no id.
        self._lines = (
            lookup_join(
                lines_with_layout.withColumn("fields", _fields(F.col("line"))),
                self._layouts,
                "layout",
            )
            .withColumn("id", loan_id)
            .withColumn(
                "reason",
                F.when(F.isnull("fields"), REASON_BAD_QUOTING).when(
                    F.isnull("id"), REASON_BAD_ID
                ),
            )
            .withColumn("file_name", _file_name())
        )

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, ignore_ids: bool = False
    ) -> CsvExports:
        return cls(read_lines(spark, path), ignore_ids)

    def require(self, columns: Sequence[str] = REQUIRED_COLUMNS) -> None:
        """Raise if any of ``columns`` is missing from every header. Also require ``id`` unless ids are ignored."""
        required = [*columns] if self._ignore_ids else ["id", *columns]
        present = self._layouts.select(
            F.explode(F.array_intersect("names", F.lit(required)))
        ).distinct()
        missing = set(required) - {name for (name,) in present.collect()}
        if missing:
            hint = (
                "; read exports without an id with ignore_ids (--ignore-ids)"
                if "id" in missing
                else ""
            )
            raise ValueError(
                f"no CSV header has the columns {', '.join(sorted(missing))}{hint}"
            )

    def parsed(self, columns: Sequence[str] = tuple(LOAN_SCHEMA.names)) -> DataFrame:
        """Parse each line into the given loan columns, which may include ``file_name``, plus a ``rejection`` struct.

        ``rejection`` is null for valid records. Empty fields, missing fields and unparseable numbers become null.
        Unknown columns are ignored. Write the result once, then derive both the loans and ``rejected_lines`` from it.
        """
        may_be_header = F.expr(
            "file_block_start <=> header_block AND line = header"
        ).alias("may_be_header")
        rejection = F.struct(
            "file_name", "reason", "line", "file_key", "file_block_start", may_be_header
        )
        return self._converted(columns).select(
            *columns, F.when(F.isnotnull("reason"), rejection).alias("rejection")
        )

    def numbered(self, columns: Sequence[str]) -> DataFrame:
        """Return each data ``line`` with ``file_name``, a 1-based ``record_no``, ``is_well_quoted`` and ``columns``.

        Serial numbers are consecutive within a block, so only an export's blocks need sorting, not its lines.
        """
        block = F.struct("file_path", "file_block_start")
        is_well_quoted = F.isnotnull("fields")
        lines = self._converted(columns).withColumns(
            {"block": block, "is_well_quoted": is_well_quoted}
        )
        lines = materialize(
            lines.select("block", "serial", "line", "is_well_quoted", *columns)
        )
        blocks = lines.groupBy("block").agg(
            F.min("serial").alias("first"), F.count("*").alias("n")
        )
        window = Window.partitionBy(_export_path()).orderBy(
            F.length("file_path"), "file_path", "file_block_start"
        )
        offset = F.sum("n").over(window) - F.col("n") - F.col("first")
        offsets = blocks.select("*", "block.*").select(
            "block", _file_name().alias("file_name"), offset.alias("shift")
        )
        numbered = lookup_join(lines, materialize(offsets), "block").withColumn(
            "record_no", F.expr("serial + shift")
        )
        return numbered.where("record_no > 0").drop("block", "serial", "shift")

    def _converted(self, columns: Sequence[str]) -> DataFrame:
        fields = [
            LOAN_SCHEMA[name] for name in columns if name not in ("id", "file_name")
        ]
        positions = F.expr(
            f"array({', '.join(_field_index_sql(field.name) for field in fields)})"
        )
        values = {
            field.name: _CONVERSIONS[field.dataType](f"texts[{index}]")
            for index, field in enumerate(fields)
        }
        raw_values = F.transform(
            positions, lambda position: _unescape_quotes(F.get("fields", position))
        )
        return self._lines.withColumn("texts", raw_values).withColumns(values)

    def loans(self, columns: Sequence[str] = tuple(LOAN_SCHEMA.names)) -> DataFrame:
        """Return only the valid records from ``parsed``."""
        return filter_valid_records(self.parsed(columns))

    def append_to(
        self, draft: Draft, columns: Sequence[str] = tuple(LOAN_SCHEMA.names)
    ) -> None:
        """Append valid records to ``loans`` and rejected lines to ``quarantine``, parsing each line only once."""
        rejected = draft.append_where(
            "loans", self.parsed(columns), columns, F.isnull("rejection")
        )
        draft.append("quarantine", rejected_lines(rejected))

    def typed_table(self) -> DataFrame:
        """Return all validly quoted records, with or without an id, casting each named column to its inferred type.

        Repeated headers are dropped. The first column is ``file_name``, prefixed with underscores on a name collision.
        """
        records = self._lines.where(
            F.isnotnull("fields") & ~F.col("fields").eqNullSafe(F.col("header_fields"))
        )
        named_columns = _infer_column_types(records).where(F.col("column_name") != "")
        types = dict(
            named_columns.select("column_name", "inferred_type").take(MAX_COLUMNS + 1)
        )
        if len(types) > MAX_COLUMNS:
            raise ValueError(
                f"the headers name more than {MAX_COLUMNS} columns; some files may lack theirs"
            )
        file_column = "file_name"
        while file_column in map(str.lower, types):
            file_column = f"_{file_column}"

        def cast_column(name: str) -> Column:
            field = F.get(
                "fields", (F.array_position("names", F.lit(name)) - 1).cast("int")
            )
            return (
                F.nullif(_unescape_quotes(field), F.lit(""))
                .cast(types[name])
                .alias(name)
            )

        return records.select(
            F.col("file_name").alias(file_column), *map(cast_column, sorted(types))
        )

    def audit(self) -> DataFrame:
        """Report each export's record counts by validation result and the required columns missing from its header."""
        is_accepted = F.isnull("reason")
        field_count_diff = F.array_size("fields") - F.array_size("names")
        conditions = {
            "n_accepted": is_accepted,
            REASON_BAD_QUOTING: F.col("reason") == REASON_BAD_QUOTING,
            REASON_BAD_ID: F.col("reason") == REASON_BAD_ID,
            "n_short": is_accepted & (field_count_diff < 0),
            "n_long": is_accepted & (field_count_diff > 0),
        }
        by_file = self._lines.groupBy("file_path").agg(
            *(F.count_if(cond).alias(n) for n, cond in conditions.items())
        )
        counts = by_file.groupBy(_export_path().alias("export")).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )
        exports = self._files.where("leads_export").join(self._layouts, "layout")
        exports = exports.join(counts, "export", "left").fillna(0, list(conditions))
        # Subtract the header line, which was counted as bad quoting if unparseable and as a bad id otherwise.
        bad_quoting = F.col(REASON_BAD_QUOTING) - (
            F.isnotnull("header_block") & F.isnull("names")
        ).cast("int")
        bad_id = F.col(REASON_BAD_ID) - F.isnotnull("names").cast("int")
        missing = F.array_except(
            F.lit(sorted(REQUIRED_COLUMNS)), F.coalesce("names", F.array())
        )
        return exports.select(
            _file_name().alias("file_name"),
            (F.col("n_accepted") + bad_quoting + bad_id).alias("n_records"),
            "n_accepted",
            bad_quoting.alias("n_bad_quoting"),
            bad_id.alias("n_bad_id"),
            "n_short",
            "n_long",
            F.array_join(missing, ",").alias("missing_columns"),
        )

    def infer_types(self) -> DataFrame:
        """Infer each column's narrowest type from the valid records, and count its non-numeric values."""
        return _infer_column_types(self._lines.where(F.isnull("reason")))


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Filter the output of ``CsvExports.parsed`` to valid records."""
    return parsed.where(F.isnull("rejection")).drop("rejection")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the ``CsvExports.parsed`` lines with malformed quoting or no valid id, with their file and ``reason``."""
    # Drop only one copy of the header, since repeated headers count as rejected records. Partitioning
    # by block bounds the window size, even if every line of a large file is rejected.
    block_window = Window.partitionBy("file_key", "file_block_start").orderBy(
        F.desc("may_be_header")
    )
    return (
        parsed.where(F.isnotnull("rejection"))
        .select("rejection.*")
        .withColumn(
            "is_header",
            F.col("may_be_header") & (F.row_number().over(block_window) == 1),
        )
        .where(~F.col("is_header"))
        .select("file_name", "reason", "line")
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``export``, that export's ``header``, and the header's hash as ``layout``.

    ``leads_export`` flags the one file per export that contains the header; ``header_block`` is its block's offset.
    """
    window = Window.partitionBy("export").orderBy(
        F.isnull("line"), F.length("file_path"), "file_path"
    )
    return (
        _get_first_lines(lines)
        .withColumn("export", _export_path())
        .withColumns(
            {
                "header": F.first("line").over(window),
                "leads_export": F.row_number().over(window) == 1,
            }
        )
        .withColumns(
            {
                "layout": F.xxhash64("header"),
                "header_block": F.expr("if(leads_export, first_block, NULL)"),
            }
        )
        .drop("line", "first_block")
    )


def _layouts(files: DataFrame) -> DataFrame:
    """Return each distinct ``header`` with its column ``names`` and the ``positions`` of the loan columns."""

    def index_of(name: Column) -> Column:
        return (F.array_position("spelled", name) - 1).cast("int")

    return (
        files.select("layout", "header")
        .distinct()
        .withColumn("header_fields", _fields(F.col("header")))
        .withColumn("spelled", F.transform("header_fields", _unescape_quotes))
        .withColumn(
            "names",
            F.transform(
                "spelled", lambda name, index: F.when(index_of(name) == index, name)
            ),
        )
        .withColumn("positions", F.transform(F.lit(LOAN_SCHEMA.names), index_of))
        .drop("spelled")
    )


def _get_first_lines(lines: DataFrame) -> DataFrame:
    """Return each file's first non-blank ``line`` and the start offset of its block."""
    # A task reads each file block sequentially, so the generated ids increase within a block.
    sort_key = F.when(
        _is_non_blank("line"),
        F.struct("file_block_start", F.monotonically_increasing_id()),
    )
    # A string aggregate alone makes Spark sort all lines. Adding collect_set switches it to hash aggregation.
    first_block = F.array_min(F.collect_set("place.file_block_start"))
    return (
        lines.withColumn("place", sort_key)
        .groupBy("file_path")
        .agg(F.min_by("line", "place").alias("line"), first_block.alias("first_block"))
    )


def _file_key() -> Column:
    return F.xxhash64("file_path").alias("file_key")


def _partition_folder_name() -> Column:
    """Return the file's partition directory name, or null if the file is not in a multi-part export."""
    folder = F.substring_index(F.substring_index("file_path", "/", -2), "/", 1)
    return F.when(folder.startswith(_PARTITION_PREFIX), folder)


def _export_path() -> Column:
    """Return the export's path: the partition directory for a part file, otherwise the file path."""
    return F.nvl2(
        _partition_folder_name(),
        F.regexp_replace("file_path", "/[^/]*$", ""),
        "file_path",
    )


def _file_name() -> Column:
    """Return the export's name. Partition values are escaped twice: in the directory name and again in the URI."""
    value = F.substr(_partition_folder_name(), F.lit(len(_PARTITION_PREFIX) + 1))
    multipart_name = F.when(value == _HIVE_DEFAULT_PARTITION, "").otherwise(
        _decode_path_element(value)
    )
    return _decode_path_element(
        F.coalesce(multipart_name, F.substring_index("file_path", "/", -1))
    )


def _field_index_sql(column: str) -> str:
    """Return SQL for a loan column's index in the line's header, which is -1 if the column is missing."""
    return f"positions[{LOAN_SCHEMA.names.index(column)}]"


def _is_non_blank(column: str) -> Column:
    return F.ltrim(column) != ""


def _decode_path_element(path_element: Column) -> Column:
    return F.url_decode(F.replace(path_element, F.lit("+"), F.lit("%2B")))


def _fields(line: Column) -> Column:
    """Split a line into fields and strip their outer quotes. Return null if the quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_VALID_LINE_PATTERN), quoted_fields
    )


def _unescape_quotes(field: Column) -> Column:
    return F.replace(field, F.lit('""'), F.lit('"'))


def _infer_column_types(records: DataFrame) -> DataFrame:
    value_types = (
        records.select("fields", F.posexplode("names").alias("position", "column_name"))
        .where(F.isnotnull("column_name"))
        .select("column_name", F.get("fields", F.col("position")).alias("text"))
        .select("column_name", _narrowest_type("text").alias("type"))
    )
    string_rank = INFERRED_TYPES.index("string")
    return value_types.groupBy("column_name").agg(
        F.get(
            F.lit(list(INFERRED_TYPES)), F.coalesce(F.max("type"), F.lit(string_rank))
        ).alias("inferred_type"),
        F.count("type").alias("n_values"),
        F.count_if(F.col("type") == string_rank).alias("n_text"),
    )


def _narrowest_type(column: str) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits the value, or null for an empty field."""
    int_rank, bigint_rank, double_rank, string_rank = range(len(INFERRED_TYPES))
    text = F.col(column)
    integer = whole_number(column)
    # The two regexes classify most values cheaply and avoid failed casts on non-numeric text.
    return (
        F.when(text.isNull() | (text == ""), None)
        .when(text.rlike(_SHORT_INTEGER_PATTERN), int_rank)
        .when(text.isin("NaN", "Infinity", "-Infinity"), double_rank)
        .when(~text.rlike(_NUMBER_LIKE_PATTERN), string_rank)
        .when(
            integer.isNotNull(),
            F.when(integer.between(-(2**31), 2**31 - 1), int_rank).otherwise(
                bigint_rank
            ),
        )
        .when(is_finite(f"try_cast({column} AS DOUBLE)"), double_rank)
        .otherwise(string_rank)
    )
