"""Line numbering, parsing and schema validation for landed transaction CSV files.

Spark's CSV reader silently repairs malformed quotes, accepts ``1,000`` as a number and does not
report which line failed or why. Quarantining needs strict validation and those details, so lines
are read as text and validated with regular expressions, without leaving the JVM.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, StringType

from riskloom.operators.skew import lookup_join
from riskloom.sources.schemas import (
    MAX_TEXT_LENGTHS,
    MONEY,
    SOURCE_COLUMN_NAMES,
    TRANSACTION,
    TRANSACTION_COLUMNS,
)
from riskloom.sources.workspace import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_ANY_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER_PATTERN = r" *+[+-]?[0-9]++ *+"
_DECIMAL_PATTERN = r" *+[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)? *+"
_FIELD_PATTERNS = {
    StringType(): _ANY_FIELD_PATTERN,
    IntegerType(): f'(?:{_INTEGER_PATTERN}|"{_INTEGER_PATTERN}"|""|)',
    MONEY: f'(?:{_DECIMAL_PATTERN}|"{_DECIMAL_PATTERN}"|""|)',
}
_VALID_QUOTING_PATTERN = rf"\A{_ANY_FIELD_PATTERN}(?:,{_ANY_FIELD_PATTERN})*+\z"
_FIELD_COUNT_PATTERN = r"\A" + ",".join(_ANY_FIELD_PATTERN for _ in TRANSACTION) + r"\z"
_VALID_SYNTAX_PATTERN = (
    r"\A" + ",".join(_FIELD_PATTERNS[field.dataType] for field in TRANSACTION) + r"\z"
)


def read_lines(spark: SparkSession, path: str, first_line_id: int = 1) -> DataFrame:
    """Read the files at ``path`` as rows of line_id, file_name, line_no and line_text.

    ``line_no`` starts at 1 in each file, and ``line_id`` is sequential across all files in name
    order. Large files are read as parallel splits; each split numbers its own lines, and
    computing the offsets takes only one row per split. A second scan might split the files
    differently, so the text is read once and materialized.
    """
    split_keys = ["file_name", "split_start"]
    raw_df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    lines_df = materialize(raw_df, "landed-lines")
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.min("position").alias("start"), F.count("*").alias("size")
    )

    def compute_offset(window: Window) -> Column:
        return F.sum("size").over(window) - F.col("size") - F.col("start")

    offsets_df = splits_df.select(
        *split_keys,
        (compute_offset(Window.orderBy(*split_keys)) + first_line_id).alias("id_shift"),
        (
            compute_offset(Window.partitionBy("file_name").orderBy("split_start")) + 1
        ).alias("line_shift"),
    )
    offsets_df = materialize(offsets_df, "landed-splits")
    return lookup_join(
        lines_df, offsets_df, offsets_df.count(), split_keys, "position"
    ).select(
        (F.col("position") + F.col("id_shift")).alias("line_id"),
        "file_name",
        (F.col("position") + F.col("line_shift")).alias("line_no"),
        "line_text",
    )


def read_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's header error (``refusal``), if any, ``width`` and column ``positions``.

    A header must contain each of the eleven required columns exactly once, in any order. Extra
    columns are allowed.
    """
    first_line = F.when(
        F.col("line_no") == 1, F.regexp_replace("line_text", "\\A\ufeff", "")
    )
    files_df = lines_df.groupBy("file_name").agg(F.max(first_line).alias("header"))
    names_df = files_df.withColumn(
        "names", F.transform(_split_fields(F.col("header")), _unquote_field)
    )
    required_names = F.lit(list(SOURCE_COLUMN_NAMES.values()))

    def build_error(
        prefix: str, is_invalid_count: Callable[[Column], Column]
    ) -> Column:
        def count_occurrences(name: Column) -> Column:
            return F.size("names") - F.size(F.array_remove("names", name))

        invalid_names = F.filter(
            required_names, lambda name: is_invalid_count(count_occurrences(name))
        )
        return F.when(
            F.size(invalid_names) > 0, F.concat_ws(" ", F.lit(prefix), invalid_names)
        )

    header_error = F.coalesce(
        F.when(F.isnull("header"), "no header"),
        F.when(
            ~F.col("header").rlike(_VALID_QUOTING_PATTERN),
            "misplaced quote in the header",
        ),
        build_error("missing:", lambda count: count == 0),
        build_error("repeated:", lambda count: count > 1),
    )
    headers_df = names_df.select(
        "file_name",
        header_error.alias("refusal"),
        F.size("names").alias("width"),
        F.transform(
            required_names, lambda name: F.array_position("names", name) - 1
        ).alias("positions"),
    )
    return materialize(headers_df, "landed-headers")


def parse_by_header(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Parse like ``parse_lines``, but match columns by name using the ``read_headers`` output.

    Every line of a file with an invalid header is rejected with the reason 'header'.
    """
    text = F.col("line_text")
    has_header_error = F.isnotnull("refusal")
    is_ordered = F.col("positions") == F.sort_array("positions")
    is_standard_layout = is_ordered & (F.col("width") == len(TRANSACTION))
    joined_df = lookup_join(
        lines_df, headers_df, headers_df.count(), ["file_name"], "line_id"
    )
    cells = F.when(
        ~is_standard_layout & text.rlike(_VALID_QUOTING_PATTERN), _split_fields(text)
    )
    cells_df = joined_df.withColumn("cells", cells)
    reordered = F.array_join(
        F.transform("positions", lambda index: F.get("cells", index)), ","
    )
    ordered_line = F.when(is_standard_layout, text).when(
        F.size("cells") == F.col("width"), reordered
    )
    parsed_df = parse_lines(
        cells_df.withColumn("in_order", F.when(~has_header_error, ordered_line)),
        "in_order",
    )
    reason = F.when(has_header_error, "header").otherwise(F.col("reject_reason"))
    return parsed_df.select(
        *lines_df.columns, reason.alias("reject_reason"), *TRANSACTION_COLUMNS
    )


def parse_lines(lines_df: DataFrame, text_col: str = "line_text") -> DataFrame:
    """Parse ``text_col`` by position into the eleven typed columns and add ``reject_reason``.

    Header lines and blank lines are skipped. The reason is 'shape' (misplaced quote or wrong
    field count), 'number', 'length' or null. The typed columns are null for rejected lines.
    """
    records_df = lines_df.where((F.col("line_no") != 1) & (F.trim("line_text") != ""))
    raw_fields = {
        name: F.get("_fields", index) for index, name in enumerate(TRANSACTION_COLUMNS)
    }
    typed_df = records_df.withColumn("_fields", _fields(F.col(text_col))).withColumns(
        {
            field.name: _cast_field(raw_fields[field.name], field.dataType)
            for field in TRANSACTION
        }
    )
    is_valid = F.col("reject_reason").isNull()
    return typed_df.withColumn(
        "reject_reason", _reject_reason(F.col(text_col), raw_fields)
    ).select(
        *lines_df.columns,
        "reject_reason",
        *[F.when(is_valid, F.col(name)).alias(name) for name in TRANSACTION_COLUMNS],
    )


def _fields(text: Column) -> Column:
    """Return the line's unquoted fields, or null unless each matches the syntax of its type."""
    unquoted = F.transform(_split_fields(text), _unquote_field)
    fields = F.when(text.contains('"'), unquoted).otherwise(F.split(text, ","))
    return F.when(text.rlike(_VALID_SYNTAX_PATTERN), fields)


def _split_fields(text: Column) -> Column:
    """Split a correctly quoted line into fields, preserving the quotes."""
    return F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_ANY_FIELD_PATTERN}),"), 1
    )


def _unquote_field(field: Column) -> Column:
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _cast_field(text: Column, data_type: DataType) -> Column:
    """Cast a field to ``data_type``, returning null if it is empty or out of range."""
    if data_type == StringType():
        return F.nullif(text, F.lit(""))
    if data_type != MONEY:
        return text.try_cast(data_type)
    # Check the magnitude as a double first so extreme exponents never reach decimal arithmetic.
    magnitude = F.abs(text.try_cast("double"))
    return (
        F.when(magnitude < 0.001, "0").when(magnitude < 1e14, text).try_cast(data_type)
    )


def _reject_reason(line: Column, raw_fields: Mapping[str, Column]) -> Column:
    overflow_checks = [
        (text != "") & F.col(name).isNull()
        for name, text in raw_fields.items()
        if name not in MAX_TEXT_LENGTHS
    ]
    length_checks = [
        F.length(name) > max_length for name, max_length in MAX_TEXT_LENGTHS.items()
    ]
    syntax_error = F.when(line.rlike(_FIELD_COUNT_PATTERN), "number").otherwise("shape")
    return (
        F.when(F.col("_fields").isNull(), syntax_error)
        .when(reduce(or_, overflow_checks), "number")
        .when(reduce(or_, length_checks), "length")
    )
