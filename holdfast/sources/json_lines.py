"""Read and validate raw JSON Lines activity files, which may contain malformed lines."""

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    base64,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    get,
    inline,
    lit,
    ltrim,
    map_entries,
    map_keys,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    sort_array,
    substr,
    substring,
    translate,
    unbase64,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from holdfast.filesystem import hadoop_path
from holdfast.schema import LOG_COLUMNS, LOG_SCHEMA

# Line validation statuses. A blank line contains only spaces and tabs; a good line is a standard
# JSON object whose log fields match the schema; any other line is bad. Leading byte-order marks
# are ignored on every line, not just the first, so concatenating files does not change a status.
BLANK, GOOD, BAD = "blank", "good", "bad"
LINE_STATUSES = (BLANK, GOOD, BAD)

# A source file is stored either whole or as part files under nested partition directories
# (`pieces_of_0=~<part>/pieces_of_1=~<part>/...`) whose parts concatenate to its base64url name.
_SOURCE_FILE_PARTITION = "pieces_of"
_PART_LENGTH = 200

TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
}
_SENTINEL_FIELD = "_seal"

_STRING_COLUMNS = [field.name for field in LOG_SCHEMA if field.dataType == StringType()]
_STRING_BODY_PATTERN = r'(?:[^"\\]++|\\.)*+'

# Matches values, other than `length`, that the parser may reformat: a number with a fraction or
# an exponent, a negative zero, or an array or object that could contain one.
_NEEDS_REPARSE_PATTERN = r'"(?<!"length")\s*+:\s*+(?:[\[{]|-?\d++[.eE]|-0)'


def json_field_name(column: str) -> str:
    """Convert a log column name to its camelCase JSON field name."""
    first, *rest = column.split("_")
    return first + "".join(word.capitalize() for word in rest)


def read_activity(spark: SparkSession, path: str) -> DataFrame:
    """Read the activity log from a JSON Lines file or directory, skipping blank and bad lines."""
    return select_valid_rows(parse_and_validate_lines(read_lines(spark, path)))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read all lines under `path` as `file_name` and `line_text`."""
    return with_file_name(spark.read.options(**TEXT_OPTIONS).text(path), path)


def with_file_name(lines: DataFrame, path: str) -> DataFrame:
    """Return `line_text` and `file_name` (relative to `path`) for a batch or streaming source."""
    file_uri = col("_metadata.file_path")
    parts = regexp_extract(
        file_uri, rf"((?:/{_SOURCE_FILE_PARTITION}_\d+=~[\w-]*)+)/[^/]+$", 1
    )
    encoded = translate(regexp_replace(parts, "/[^~]*~", ""), "-_", "+/")
    prefix_pattern = rf"^[^/]*(?://[^/]*+)?+/(?:[^/]++/){{0,{_folder_depth(lines.sparkSession, path)}}}"
    # Spark reports paths as URIs, where "+" is literal. Escape it so it isn't decoded as a space.
    relative = replace(
        regexp_replace(file_uri, prefix_pattern, ""), lit("+"), lit("%2B")
    )
    name = when(parts == "", url_decode(relative)).otherwise(
        unbase64(encoded).cast("string")
    )
    return lines.select(name.alias("file_name"), col("value").alias("line_text"))


def write_lines(lines: DataFrame, output_dir: str) -> None:
    """Write `line_text` to a new directory so that `read_lines` can recover any `file_name`.

    Each task writes its own part of every file, avoiding a shuffle and a single-task bottleneck
    on large files.
    """
    if "file_name" not in lines.columns:
        lines.select("line_text").write.text(output_dir)
        return
    encoded = translate(base64(col("file_name").cast("binary")), "+/=\r\n", "-_")
    max_name_bytes = lines.agg(F.max(octet_length("file_name"))).first()[0] or 1
    parts = {
        f"{_SOURCE_FILE_PARTITION}_{level}": concat(
            lit("~"), substring(encoded, start + 1, _PART_LENGTH)
        )
        for level, start in enumerate(
            range(0, 4 * math.ceil(max_name_bytes / 3), _PART_LENGTH)
        )
    }
    lines.withColumns(parts).select("line_text", *parts).write.partitionBy(*parts).text(
        output_dir
    )


def parse_and_validate_lines(lines: DataFrame) -> DataFrame:
    """Add the validation status (`verdict`) and log columns, which are null unless a line is good.

    Non-string values in string columns are read as compact JSON, preserving the original
    formatting of numbers.
    """
    fields = [
        StructField(json_field_name(field.name), field.dataType) for field in LOG_SCHEMA
    ]
    schema = StructType([*fields, StructField(_SENTINEL_FIELD, StringType())])
    status = (
        when(col("object").isNotNull(), GOOD)
        .when(btrim(_line_without_bom(), lit(" \t")) == "", BLANK)
        .otherwise(BAD)
    )
    parsed = _with_raw_literals(_with_parsed_object(lines, _line_without_bom(), schema))
    return parsed.select(
        *lines.columns, status.alias("verdict"), *map(_parsed_column_value, LOG_COLUMNS)
    )


def select_valid_rows(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("verdict") == GOOD).select(*LOG_COLUMNS)


def bad_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("verdict") == BAD).select("file_name", "line_text")


def infer_fields(lines: DataFrame) -> DataFrame:
    """Return one row per top-level field of the JSON object lines, with its inferred type (`kind`).

    `objects` counts the objects that have the field and `nulls` those in which it is null.
    A mix of integers and other numbers widens to number; any other mix falls back to string.
    """
    # Values are parsed as strings, which makes "7" and 7 indistinguishable. Tag each JSON string,
    # including field names, with an apostrophe after its opening quote before parsing.
    tagged = regexp_replace(
        _line_without_bom(), f'"({_STRING_BODY_PATTERN}"?)', "\"'$1"
    )
    objects = _with_parsed_object(
        lines.select("line_text"), tagged, MapType(StringType(), StringType())
    )
    names = map_keys("object")
    entries = map_entries("object")
    unique_entries = when(
        size(array_distinct(names)) == size(names), entries
    ).otherwise(
        F.filter(
            entries,
            lambda entry, index: array_position(names, entry["key"]) == index + 1,
        )
    )
    values = objects.select(inline(unique_entries)).withColumn(
        "sort", _infer_json_type(col("value"))
    )
    observed_types = sort_array(collect_set("sort"))
    inferred_type = (
        when(size(observed_types) == 1, get(observed_types, 0))
        .when(observed_types == lit(["integer", "number"]), "number")
        .otherwise("string")
    )
    return (
        values.groupBy("key", "sort")
        .count()
        .groupBy(substr("key", lit(2)).alias("field_name"))
        .agg(
            inferred_type.alias("kind"),
            F.sum("count").alias("objects"),
            F.sum(when(col("sort").isNull(), col("count")).otherwise(0)).alias("nulls"),
        )
    )


def _folder_depth(spark: SparkSession, path: str) -> int:
    """Return the directory depth of `path`, up to its first glob wildcard."""
    file_system, location = hadoop_path(spark, path)
    absolute_path = file_system.makeQualified(location).toUri().getPath().rstrip("/")
    return re.sub(r"/[^/]*[*?\[{].*", "", absolute_path).count("/")


def _line_without_bom() -> Column:
    line = col("line_text")
    bom = lit("\N{BYTE ORDER MARK}")
    return when(line.startswith(bom), ltrim(line, bom)).otherwise(line)


def _with_raw_literals(parsed: DataFrame) -> DataFrame:
    """Add `spelled`: the string columns, reparsed to preserve their original numeric literals.

    Only the few good lines that need it are reparsed. Each number is quoted and tagged with a
    trailing apostrophe, while each original string, including field names, gets a leading one.
    """
    quoted = regexp_replace(
        _line_without_bom(),
        rf'"({_STRING_BODY_PATTERN})"|(-?\d[\d.eE+-]*+)',
        '"$2\'$1"',
    )
    schema = StructType(
        [
            StructField(f"'{json_field_name(name)}", StringType())
            for name in _STRING_COLUMNS
        ]
    )
    needs_reparse = col("object").isNotNull() & col("line_text").rlike(
        _NEEDS_REPARSE_PATTERN
    )
    reparsed = when(needs_reparse, from_json(quoted, schema, _STRICT_JSON_OPTIONS))
    return parsed.withColumn("spelled", explode(array(reparsed)))


def _parsed_column_value(column: str) -> Column:
    value = col("object")[json_field_name(column)]
    if column not in _STRING_COLUMNS:
        return value.alias(column)
    tagged = col("spelled")[f"'{json_field_name(column)}"]
    tag_pattern = rf""""?([\d.eE+-]++)'"?|(")'({_STRING_BODY_PATTERN}")"""
    raw_literal = regexp_replace(tagged, tag_pattern, "$1$2$3")
    return when(~tagged.startswith("'"), raw_literal).otherwise(value).alias(column)


def _infer_json_type(text: Column) -> Column:
    """Infer the JSON type of `text`, assuming strings are tagged with a leading apostrophe."""
    return (
        when(text.startswith("'"), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"^-?\d+$"), "integer")
        .when(text.isNotNull(), "number")
    )


def _with_parsed_object(lines: DataFrame, text: Column, schema: DataType) -> DataFrame:
    """Add `object`: `text` parsed with `schema`, or null unless it is exactly one matching object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array and followed by a sentinel containing the line's hash. The sentinel is
    parsed as the second element only if the text was a single complete value.
    """
    line_hash = xxhash64("line_text").cast("string")
    wrapped = concat(
        lit('{"items":['),
        text,
        lit(f',{{"{_SENTINEL_FIELD}":"'),
        line_hash,
        lit('"}]}'),
    )
    envelope_schema = StructType(
        [
            StructField("items", ArrayType(schema)),
            StructField("unreadable", StringType()),
        ]
    )
    # Use a generator so that Spark does not duplicate the parse in each downstream filter.
    parsed = lines.select(
        "*", inline(array(from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS)))
    )
    is_valid = col("unreadable").isNull() & (
        get("items", 1)[_SENTINEL_FIELD] == line_hash
    )
    return parsed.select(
        *lines.columns, when(is_valid, get("items", 0)).alias("object")
    )
