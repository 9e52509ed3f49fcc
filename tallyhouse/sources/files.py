"""Readers for file extracts. A missing input is reported and raises FileNotFoundError."""

import logging
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    get,
    lit,
    map_contains_key,
    map_values,
    substr,
    substring_index,
    trim,
    url_decode,
    when,
)

from tallyhouse.filesystem import require_path
from tallyhouse.functions.parsing import csv_fields
from tallyhouse.functions.text import replace
from tallyhouse.reporting import report
from tallyhouse.schemas import Schema, to_ddl

_FILE_NAME_PARTITION_PREFIX = "file_name="


def object_path(location: str, name: str) -> str:
    """Return the path of an object in a storage location, such as `s3a://bucket` or a directory."""
    return f"{location.rstrip('/')}/{name.lstrip('/')}"


def read_csv_text(
    spark: SparkSession, path: str, delimiter: str = ",", multi_line: bool | None = None
) -> DataFrame:
    """Read CSV files as string columns named by the header, skipping # comment lines.

    Large files are split across tasks unless quoted fields contain line breaks, in which case each file
    is read by a single task. If `multi_line` is None, a parallel scan first detects which case applies.
    That scan also reports records with too few or too many fields, which Spark pads or truncates.
    """
    return read_validated_csv(spark, path, {}, delimiter, multi_line)[0]


def read_validated_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    delimiter: str = ",",
    multi_line: bool | None = None,
) -> tuple[DataFrame, dict[str, int]]:
    """Return the `read_csv_text` result and its type mismatch counts (see `misfits`).

    The scan that validates the lines also counts the mismatches.
    """

    def read_raw(is_multi_line: bool) -> DataFrame:
        reader = spark.read.options(
            sep=delimiter, comment="#", escape='"', multiLine=is_multi_line
        )
        return reader.csv(require_path(spark, path), header=True, enforceSchema=False)

    if multi_line is None and len(delimiter) == 1:
        raw_df = read_raw(is_multi_line=False)
        typed = _get_non_string_columns(raw_df, schema)
        unclosed_quotes, malformed_count, *counts = _count_csv_errors(
            spark, path, delimiter, raw_df.columns, typed
        )
        if not unclosed_quotes:
            if malformed_count:
                report(
                    "broken_records",
                    logging.WARNING,
                    path=path,
                    records=malformed_count,
                )
            return raw_df, {name: count for name, count in zip(typed, counts) if count}
    raw_df = read_raw(is_multi_line=multi_line is not False)
    return raw_df, misfits(raw_df, schema)


def _count_csv_errors(
    spark: SparkSession, path: str, delimiter: str, header: list[str], typed: Schema
) -> Row:
    """Count lines with unclosed quotes, lines with the wrong field count, and type mismatches per column."""
    line, fields = col("value"), col("fields")
    lines_df = spark.read.text(path).filter((trim(line) != "") & ~line.startswith("#"))
    records_df = lines_df.select(
        "_metadata.file_path", csv_fields(line, delimiter).alias("fields")
    )
    counts = [count_if(fields.isNull()), count_if(array_size(fields) != len(header))]
    for name, dtype in typed.items():
        header_mismatch = _is_type_mismatch(lit(name), dtype).cast("int")
        counts.append(
            count_if(_is_type_mismatch(get(fields, header.index(name)), dtype))
            - header_mismatch
        )
    count_exprs = {f"count_{index}": count for index, count in enumerate(counts)}
    per_file_df = records_df.groupBy("file_path").agg(
        *[count.alias(name) for name, count in count_exprs.items()]
    )
    return per_file_df.agg(*map(F.sum, count_exprs)).first()


def _get_non_string_columns(raw_df: DataFrame, schema: Schema) -> Schema:
    return {
        name: dtype
        for name, dtype in schema.items()
        if dtype != "string" and name in raw_df.columns
    }


def _is_type_mismatch(text: Column, kind: str) -> Column:
    return (text != "") & text.try_cast(kind).isNull()


def misfits(raw_df: DataFrame, schema: Schema) -> dict[str, int]:
    """Count the values per column that cannot be cast to the declared type, omitting zero counts."""
    typed = _get_non_string_columns(raw_df, schema)
    counts = [
        count_if(_is_type_mismatch(col(name), dtype)).alias(name)
        for name, dtype in typed.items()
    ]
    mismatch_counts = raw_df.agg(*counts).first().asDict() if counts else {}
    return {name: count for name, count in mismatch_counts.items() if count}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    delimiter: str = ",",
    multi_line: bool | None = None,
) -> DataFrame:
    """Read the schema's columns from CSV files, matched by header name; see `read_csv_text`.

    Values that cannot be cast are counted, reported and set to null.
    """
    return _cast_to_schema(
        *read_validated_csv(spark, path, schema, delimiter, multi_line), schema, path
    )


def _cast_to_schema(
    raw_df: DataFrame, malformed: dict[str, int], schema: Schema, path: str
) -> DataFrame:
    if missing := [name for name in schema if name not in raw_df.columns]:
        raise ValueError(f"the header of {path} lacks the columns {missing}")
    if malformed:
        report("malformed_values", logging.WARNING, path=path, columns=malformed)
    return raw_df.select(
        [col(name).try_cast(dtype).alias(name) for name, dtype in schema.items()]
    )


def read_parquet(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read partitioned or unpartitioned Parquet files. Filters on the result are pushed down."""
    return spark.read.schema(to_ddl(schema)).parquet(require_path(spark, path))


def _load_documents(spark: SparkSession, path: str, collection: str) -> DataFrame:
    json_schema = to_ddl({collection: "map<string,map<string,string>>"})
    json_df = spark.read.json(
        require_path(spark, path), schema=json_schema, multiLine=True, mode="FAILFAST"
    )
    return json_df.select(explode(map_values(col(f"`{collection}`"))).alias("document"))


def read_documents(
    spark: SparkSession, path: str, schema: Schema, collection: str = "_default"
) -> DataFrame:
    """Read documents from JSON files structured as `{collection: {document ID: document}}`.

    Values are read as strings and then cast, because document stores may also encode numbers as strings.
    Values that cannot be cast are counted, reported and set to null.
    """
    fields = [col("document")[name].alias(name) for name in schema]
    raw_df = _load_documents(spark, path, collection).select(fields)
    return _cast_to_schema(raw_df, misfits(raw_df, schema), schema, path)


def read_document_text(
    spark: SparkSession, path: str, fields: Iterable[str], collection: str = "_default"
) -> DataFrame:
    """Read the requested fields found in any document as strings. An empty collection keeps all fields."""
    documents_df = _load_documents(spark, path, collection)
    document = col("document")
    presence_df = documents_df.agg(
        *[bool_or(map_contains_key(document, name)).alias(name) for name in fields]
    )
    present_fields = [
        name
        for name, exists in presence_df.first().asDict().items()
        if exists is not False
    ]
    return documents_df.select([document[name].alias(name) for name in present_fields])


def source_file_name() -> Column:
    """Return an expression for the original name of each row's source file.

    A large file may be delivered as part files in a directory named `file_name=<name>`.
    """
    parent_dir = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    )
    # Paths are URIs and Spark also escapes partition values, so those must be decoded twice.
    partition_value = _percent_decode(
        substr(parent_dir, lit(len(_FILE_NAME_PARTITION_PREFIX) + 1))
    )
    multipart_name = when(
        parent_dir.startswith(_FILE_NAME_PARTITION_PREFIX), partition_value
    )
    return _percent_decode(coalesce(multipart_name, "_metadata.file_name"))


def _percent_decode(text: Column) -> Column:
    return url_decode(replace(text, "+", "%2B"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as (file_name, line) rows, splitting on line feeds only."""
    lines_df = spark.read.text(
        require_path(spark, path), lineSep="\n", recursiveFileLookup=True
    )
    return lines_df.select(
        source_file_name().alias("file_name"), col("value").alias("line")
    )
