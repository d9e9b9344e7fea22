"""Reading and parsing of raw CSV snapshots, represented as one row per line.

A lines DataFrame has the schema ``LINE_COLUMNS``. Line 1 of a file is its header. Multiline records
are not supported, so a large file can be parsed in parallel with one task per block.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    arrays_zip,
    col,
    count,
    create_map,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    split,
    when,
)

from snapstrata.entity import Entity
from snapstrata.errors import DeclarationError
from snapstrata.functions import csv_text
from snapstrata.functions.columns import any_null, quoted, string_literal
from snapstrata.names import LOAD_TS, NULL_KEY, REASON, ROW_ID
from snapstrata.operators.dedup import first_row_per_group
from snapstrata.operators.joins import broadcast_if_small, lookup_join
from snapstrata.operators.ordered import running_total
from snapstrata.session import materialize
from snapstrata.sources.snapshots import Delivery, read_table

LINE_COLUMNS = {
    ROW_ID: "bigint",
    LOAD_TS: "timestamp_ntz",
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
}
FILE_KEY = [LOAD_TS, "file_name"]
MAX_NEW_COLUMNS = 1000

# The parse status of a line. Any status other than the three below is a rejection reason.
PARSE_STATUS = "_verdict"
ACCEPTED = "accepted"
HEADER = "header"
EMPTY = "empty"


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> Delivery:
    """Read all loads of one feed from the ``csv_lines`` table, which holds the lines of several feeds."""
    return Delivery.of(select_feed(read_table(spark, data_dir, "csv_lines"), feed))


def select_feed(all_feeds_df: DataFrame, feed: str) -> DataFrame:
    """Return the lines whose ``entity`` column equals ``feed``."""
    return all_feeds_df.filter(col("entity") == feed).select(*LINE_COLUMNS)


def read_csv_files(spark: SparkSession, path: str, load: datetime) -> Delivery:
    """Read the CSV files at ``path`` (a file, directory or glob) as the lines of one load."""
    return Delivery.at(number_lines(with_file_position(spark.read.text(path))), load)


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the source file path and block offset to each row of a batch or streaming text source."""
    position_columns = {
        "file_name": col("_metadata.file_path"),
        "_block": col("_metadata.file_block_start"),
    }
    return text_df.withColumns(position_columns).withColumnRenamed("value", "line_text")


def number_lines(positioned: DataFrame) -> DataFrame:
    """Assign each line a per-file ``line_no`` and a ``row_id`` that is sequential across files in name order.

    A task reads a block in order, so numbering only requires the line count of the preceding
    blocks. Those counts are aggregated per block, which avoids shuffling the lines themselves.
    """
    lines_df = materialize(
        positioned.withColumn("_read_order", monotonically_increasing_id()), "lines"
    )
    block_key = ["file_name", "_block"]
    block_sizes_df = lines_df.groupBy(*block_key).agg(
        count("*").alias("_lines"), F.max("_read_order").alias("_last_read")
    )
    file_start = F.min(col("_last_row_id") - col("_lines")).over(
        Window.partitionBy("file_name")
    )
    offsets_df = running_total(
        block_sizes_df, block_key, col("_lines"), "_last_row_id"
    ).withColumn("_file_start", file_start)
    row_id = col("_last_row_id") - (col("_last_read") - col("_read_order"))
    return lookup_join(lines_df, offsets_df, block_key, "inner").select(
        row_id.alias(ROW_ID),
        (row_id - col("_file_start")).alias("line_no"),
        *(name for name in positioned.columns if name != "_block"),
    )


def find_undeclared_columns(lines_df: DataFrame, entity: Entity) -> dict[str, str]:
    """Return undeclared header names, keyed by normalized name. Headers missing a key column are ignored as unreliable."""
    has_key = (
        array_min(array(*(_header_position(entity, column) for column in entity.key)))
        > 0
    )
    names_df = (
        _parse_headers(lines_df)
        .filter(has_key)
        .select(inline(arrays_zip("_names", "_normalized")))
    )
    declared_names = [
        alias for column in entity.columns for alias in entity.spellings(column)
    ]
    undeclared_df = (
        names_df.filter(~col("_normalized").isin(declared_names))
        .groupBy("_normalized")
        .agg(F.min("_names"))
    )
    if len(new_columns := undeclared_df.take(MAX_NEW_COLUMNS + 1)) > MAX_NEW_COLUMNS:
        raise DeclarationError(
            f"the files of {entity.name} have more than {MAX_NEW_COLUMNS} undeclared columns"
        )
    return dict(sorted(new_columns))


def parse_lines(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Parse each line into the entity's typed columns and a ``PARSE_STATUS``. Only rejected lines keep their raw text.

    Each file is parsed using its own header, so columns may be reordered, missing or extra.
    Empty fields and missing columns are null. The rejection reason is the first of
    ``no_header``, ``quoting``, ``field_count``, ``bad_value`` and ``null_key`` that applies.
    """
    positions = array(*(_header_position(entity, column) for column in entity.columns))
    layouts_df = _parse_headers(lines_df).select(
        *FILE_KEY, size("_names").alias("_width"), positions.alias("_positions")
    )
    fields = expr(csv_text.split_fields("line_text"))
    split_df = lookup_join(
        lines_df, broadcast_if_small(layouts_df), FILE_KEY
    ).withColumn("_fields", fields)

    text_exprs = []
    value_exprs = []
    parse_error_exprs = ["false"]
    for index, (column, data_type) in enumerate(entity.columns.items()):
        text_column = f"_text_{index}"
        text_exprs.append(
            f"{csv_text.field_text(f'get(_fields, _positions[{index}] - 1)', data_type)} AS {text_column}"
        )
        value_exprs.append(
            f"{csv_text.parse_value(text_column, data_type)} AS {quoted(column)}"
        )
        if data_type != "string":
            parse_error_exprs.append(
                f"({text_column} <> '' AND {quoted(column)} IS NULL)"
            )
    status = (
        when(col("line_no") == 1, HEADER)
        .when(col("line_text") == "", EMPTY)
        .when(col("_width").isNull(), "no_header")
        .when(col("_fields").isNull(), "quoting")
        .when(size("_fields") != col("_width"), "field_count")
        .when(expr(" OR ".join(parse_error_exprs)), "bad_value")
        .when(any_null(entity.key), NULL_KEY)
        .otherwise(ACCEPTED)
    )
    typed_df = split_df.selectExpr("*", *text_exprs).selectExpr("*", *value_exprs)
    parsed_df = typed_df.select(
        *LINE_COLUMNS, *entity.columns, status.alias(PARSE_STATUS)
    )
    return parsed_df.withColumn("line_text", when(is_rejected(), col("line_text")))


def is_rejected() -> Column:
    """Return a predicate matching records that were rejected during parsing."""
    return ~col(PARSE_STATUS).isin(ACCEPTED, HEADER, EMPTY)


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines with their raw text and rejection ``reason``."""
    return parsed_df.filter(is_rejected()).select(
        *LINE_COLUMNS, col(PARSE_STATUS).alias(REASON)
    )


def compare_headers(
    all_feeds_df: DataFrame, declared_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Report schema drift: one row per file and column (declared or in the header), with both positions.

    Names are compared exactly. Only a missing column is ``breaking``; added and moved columns still load.
    """
    headers_df = all_feeds_df.filter(
        (col("line_no") == 1) & col("entity").isin(*declared_columns)
    )
    columns_by_feed = create_map(
        *(
            lit(item)
            for feed, names in declared_columns.items()
            for item in (feed, list(names))
        )
    )
    names_df = first_row_per_group(headers_df, ["file_name"], LOAD_TS, ROW_ID).select(
        "entity",
        "file_name",
        columns_by_feed[col("entity")].alias("declared"),
        split("line_text", ",").alias("found"),
    )
    positions_df = names_df.withColumn(
        "column_name", explode(array_union("declared", "found"))
    ).selectExpr(
        "entity",
        "file_name",
        "column_name",
        "nullif(int(array_position(declared, column_name)), 0) AS declared_position",
        "nullif(int(array_position(found, column_name)), 0) AS found_position",
    )
    status = (
        when(col("found_position").isNull(), "missing")
        .when(col("declared_position").isNull(), "added")
        .when(col("found_position") != col("declared_position"), "moved")
        .otherwise("ok")
    )
    return positions_df.withColumns(
        {"status": status, "breaking": col("found_position").isNull()}
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file that has a header, with its ``_names`` and their ``_normalized`` forms.

    Duplicate names get a numeric suffix: the second ``Note`` becomes ``Note#2``.
    """
    fields_sql = (
        f"coalesce({csv_text.split_fields('line_text')}, split(line_text, ','))"
    )
    normalized_names = expr("transform(_names, name -> lower(replace(name, '_', '')))")
    occurrence_sql = "size(filter(slice(_normalized, 1, place + 1), other -> other = _normalized[place]))"
    unique_names = expr(
        f"transform(_names, (name, place) -> concat_ws('#', name, nullif({occurrence_sql}, 1)))"
    )
    return (
        first_row_per_group(lines_df.filter("line_no = 1"), FILE_KEY, ROW_ID)
        .selectExpr(
            *FILE_KEY,
            f"transform({fields_sql}, field -> {csv_text.unquote_field('field')}) AS _names",
        )
        .withColumn("_normalized", normalized_names)
        .withColumn("_names", unique_names)
        .withColumn("_normalized", normalized_names)
    )


def _header_position(entity: Entity, column: str) -> Column:
    """Return the 1-based position of the first match for ``column`` in a header, or 0 if it is missing."""
    position_exprs = (
        f"nullifzero(array_position(_normalized, {string_literal(name)}))"
        for name in entity.spellings(column)
    )
    return expr(f"int(coalesce({', '.join(position_exprs)}, 0))")
