"""Split CSV files of any size into records, with support for multiline quoted fields.

A line break belongs to a field only if the field's quote closes properly, before a comma or the end of
a line. An unmatched quote therefore corrupts only its own record, not the rest of the file.

Text is processed in *chunks* of complete records. A small, uncompressed file is one chunk. Other files are read
in blocks, in parallel if they are splittable, and the blocks are then realigned to record boundaries.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.functions.csv_text import QUOTED_CONTENT_PATTERN, parse_header, strip_bom
from reelhouse.operators.joins import lookup_join
from reelhouse.storage import Location, stage

CSV_FILES = "*.csv"
CHUNK_SETTING = "spark.reelhouse.csv.chunkBytes"
DEFAULT_CHUNK_BYTES = 16 << 20

# File extensions that Spark decompresses. For these, file size does not indicate the uncompressed size.
_COMPRESSED = r"(?i)\.(?:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z"

_OPENING_QUOTE = r'(?<![^,\n])"'
_CLOSING_QUOTE = r'"(?:(?=,)|\r?(?=\n|\z))'
_QUOTED_FIELD = f"{_OPENING_QUOTE}{QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE}"
_OPEN_FIELD = rf"{_OPENING_QUOTE}{QUOTED_CONTENT_PATTERN}\z"
_PLAIN_TEXT = r'(?>[^"\n]+)'

# For text starting at a record boundary: match the next record, and detect whether the text ends inside quotes.
_NEXT_RECORD_PATTERN = rf'\G(?!\z)((?:{_PLAIN_TEXT}|{_QUOTED_FIELD}|")*+)(?:\n|\z)'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:(?>[^"]+)|{_QUOTED_FIELD}|(?!{_OPEN_FIELD})")*+"'

# For text starting inside a quoted field: detect whether it stays open or closes, and match the rest of the record.
_STAYS_IN_QUOTES_PATTERN = rf"\A{QUOTED_CONTENT_PATTERN}\z"
_CLOSES_QUOTES_PATTERN = rf"\A{QUOTED_CONTENT_PATTERN}{_CLOSING_QUOTE}"
_RECORD_REMAINDER_PATTERN = rf'\A{QUOTED_CONTENT_PATTERN}(?:{_CLOSING_QUOTE}(?:{_PLAIN_TEXT}|{_QUOTED_FIELD}|{_OPEN_FIELD}|")*+\n?)?'


def _scan_files(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str,
    file_format: str = "text",
    **options: object,
) -> DataFrame:
    """Read matching files as ``file_format``, with file metadata. Raise ``FileNotFoundError`` if none match."""
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for path in paths
        if Location(spark, path).exists()
    ]
    reader = spark.read.format(file_format).options(
        recursiveFileLookup=True, pathGlobFilter=pattern, **options
    )
    if not escaped_paths or not _has_files(files_df := reader.load(escaped_paths)):
        raise FileNotFoundError(f"No CSV file in {', '.join(paths)}")
    return files_df.selectExpr(
        *(["value AS text"] if file_format == "text" else []),
        "_metadata.file_path AS path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_size AS bytes",
        "_metadata.file_block_start AS split",
    )


def list_files(
    spark: SparkSession, paths: Sequence[str], pattern: str = CSV_FILES
) -> DataFrame:
    """List ``path``, ``modified_at`` and ``bytes`` for files :func:`read_chunks` would read, without opening them."""
    return _scan_files(spark, paths, pattern, "binaryFile").drop("split")


def read_chunks(
    spark: SparkSession,
    paths: Sequence[str],
    file_columns: Mapping[str, Column],
    where: Column | None = None,
    pattern: str = CSV_FILES,
) -> DataFrame:
    """Read files under ``paths`` whose names match ``pattern`` as chunks. Raise ``FileNotFoundError`` if none match.

    The result has ``header`` (the file's column names), ``first_line`` (1-based), ``has_header`` and ``lines``.
    ``lines`` has one element per line: the record starting on that line, or null. If a file's header ends in
    CRLF, the whole file is assumed to use CRLF.

    ``where`` filters files by ``path`` and ``modified_at`` before they are opened. ``file_columns`` adds
    columns derived from those two.
    """
    files_df = _scan_files(spark, paths, pattern, wholetext=True)
    file_filter = F.lit(True) if where is None else where
    chunk_bytes = int(spark.conf.get(CHUNK_SETTING, str(DEFAULT_CHUNK_BYTES)))
    is_large = (F.col("bytes") > chunk_bytes) | F.col("path").rlike(_COMPRESSED)
    chunks_df = _chunk_small_files(files_df.filter(file_filter & ~is_large))
    if _has_files(files_df.filter(file_filter & is_large)):
        lines_df = _scan_files(spark, paths, pattern, lineSep="\n").filter(
            file_filter & is_large
        )
        chunks_df = chunks_df.unionByName(_chunk_large_files(lines_df, chunk_bytes))
    return _split_into_records(chunks_df, file_columns)


def _has_files(scan_df: DataFrame) -> bool:
    """Check whether a scan would read any files, using the file listing without triggering a Spark job."""
    return scan_df.select().rdd.getNumPartitions() > 0


def _count_line_breaks(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))


def _split_into_records(
    chunks_df: DataFrame, file_columns: Mapping[str, Column]
) -> DataFrame:
    # Avoid chunk-level columns in these helpers: Spark could inline and re-evaluate them for every record.
    def strip_trailing_cr(record: Column) -> Column:
        return F.when(
            record.endswith("\r"), F.left(record, F.length(record) - 1)
        ).otherwise(record)

    def pad_to_line_count(record: Column) -> Column:
        return F.concat(
            F.array(record), F.array_repeat(F.lit(None), _count_line_breaks(record))
        )

    header_text = F.col("header_text")
    records = F.regexp_extract_all("text", F.lit(_NEXT_RECORD_PATTERN), 1)
    records = F.when(
        header_text.endswith("\r"), F.transform(records, strip_trailing_cr)
    ).otherwise(records)
    return chunks_df.withColumns(
        {
            **file_columns,
            "header": parse_header(strip_trailing_cr(header_text)),
            "has_header": F.col("first_line") == 1,
            "lines": F.flatten(F.transform(records, pad_to_line_count)),
        }
    ).select(*file_columns, "header", "first_line", "has_header", "lines")


def _chunk_small_files(files_df: DataFrame) -> DataFrame:
    chunks_df = files_df.select(
        "path", "modified_at", strip_bom(F.col("text")).alias("text")
    )
    return chunks_df.withColumns(
        {
            "first_line": F.expr("1L"),
            "header_text": F.regexp_extract("text", _NEXT_RECORD_PATTERN, 1),
        }
    )


def _chunk_large_files(lines_df: DataFrame, block_bytes: int) -> DataFrame:
    """Build chunks from blocks of lines, moving each leading partial record to the block where that record starts.

    Only these record remainders and one small row per block are shuffled; the bulk of the text is not.
    """
    blocks_df = stage(
        _with_quote_transitions(_group_lines_into_blocks(lines_df, block_bytes)),
        "csv-blocks",
        huge_rows=True,
    )
    resolved_df = blocks_df.join(
        stage(_resolve_block_boundaries(blocks_df), "csv-borders"), "block"
    )
    resolved_df = resolved_df.withColumn(
        "handed_back", F.expr("left(text, IF(starts_inside, rest_length, 0))")
    )
    remainders_df = (
        resolved_df.filter("starts_inside")
        .groupBy(F.col("receiver").alias("block"))
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(first_line, handed_back))).handed_back, '') AS ending"
            )
        )
    )
    chunks_df = resolved_df.join(
        stage(remainders_df, "csv-endings"), "block", "left"
    ).withColumns(
        {
            "first_line": F.col("first_line")
            + _count_line_breaks(F.col("handed_back")),
            "text": F.expr(
                "concat(substr(text, length(handed_back) + 1), coalesce(ending, ''))"
            ),
        }
    )
    headers_df = chunks_df.filter("split = 0 AND first_line = 1").select(
        "path", F.regexp_extract("text", _NEXT_RECORD_PATTERN, 1).alias("header_text")
    )
    return lookup_join(
        chunks_df.select("path", "modified_at", "first_line", "text"),
        stage(headers_df, "csv-headers"),
        ["path"],
    )


def _group_lines_into_blocks(lines_df: DataFrame, block_bytes: int) -> DataFrame:
    """Concatenate each file split's lines into blocks of about ``block_bytes``, within the task that reads them.

    A Spark aggregation would shuffle all the text. ``block`` IDs are unique and increase within a split.
    """
    split_keys = ["path", "modified_at", "split"]

    def concat_lines(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        ordered_groups = pa.Table.from_batches(batches).group_by(
            split_keys, use_threads=False
        )
        aggregated = ordered_groups.aggregate(
            [("position", "min"), ("position", "count"), ("line", "list")]
        )
        text = pc.binary_join(
            aggregated["line_list"], pa.scalar(b"", batches[0]["line"].type)
        )
        columns = aggregated.select(
            [*split_keys, "position_min", "position_count"]
        ).columns
        return pa.table(
            [*columns, text], [*split_keys, "block", "lines", "text"]
        ).to_batches()

    def generate_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if (
                sum(buffered_batch["line"].nbytes for buffered_batch in buffer)
                >= block_bytes
            ):
                yield from concat_lines(buffer)
                buffer = []
        if buffer:
            yield from concat_lines(buffer)

    numbered_df = lines_df.selectExpr(
        *split_keys,
        "monotonically_increasing_id() AS position",
        r"binary(text || '\n') AS line",
    )
    schema = "path string, modified_at timestamp, split bigint, block bigint, lines bigint, text binary"
    return numbered_df.mapInArrow(generate_blocks, schema).withColumn(
        "text", F.col("text").cast("string")
    )


def _with_quote_transitions(blocks_df: DataFrame) -> DataFrame:
    """Add each block's ending quote state for a start inside and outside quotes, as the start state is not yet known.

    ``closes`` indicates whether an already open field would close properly here, and is null if it would stay open.
    """
    text = F.col("text")
    transitions_df = blocks_df.withColumns(
        {
            "open_from_outside": text.rlike(_ENDS_IN_QUOTES_PATTERN),
            "closes": F.when(
                ~text.rlike(_STAYS_IN_QUOTES_PATTERN),
                text.rlike(_CLOSES_QUOTES_PATTERN),
            ),
            "rest_length": F.length(
                F.regexp_extract(text, _RECORD_REMAINDER_PATTERN, 0)
            ),
        }
    )
    open_from_inside = (
        F.when(F.isnull("closes"), True)
        .when(
            F.col("closes"), F.concat(F.lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
        )
        .otherwise(F.col("open_from_outside"))
    )
    is_remainder_only = F.col("rest_length") == F.length(text)
    return transitions_df.withColumns(
        {"open_from_inside": open_from_inside, "only_rest": is_remainder_only}
    )


def _resolve_block_boundaries(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's ``first_line``, whether it ``starts_inside`` a record, and that record's starting block.

    A block with the same end state for both start states resets the quote state. Other blocks preserve or toggle
    it, so the state after a block is the parity of the toggles since the last reset.
    """
    file_window = Window.partitionBy("path").orderBy("split", "block")
    cumulative_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    toggle = F.col("open_from_outside").cast("int")
    toggles_at_reset = F.when(
        F.expr("open_from_outside = open_from_inside"), F.col("flips") - toggle
    )
    ends_open = (
        F.col("flips") - F.zeroifnull(F.max(toggles_at_reset).over(cumulative_window))
    ) % 2 == 1
    has_closing_quote = F.coalesce(
        "closes", F.expr("lead(closes) IGNORE NULLS").over(file_window), F.lit(False)
    )
    record_start_block = F.expr("IF(starts_inside AND only_rest, NULL, block)")
    return (
        blocks_df.withColumn("flips", F.sum(toggle).over(cumulative_window))
        .withColumn("ends_open", ends_open)
        .withColumn(
            "starts_inside",
            F.lag("ends_open", 1, False).over(file_window) & has_closing_quote,
        )
        .select(
            "block",
            "starts_inside",
            (F.sum("lines").over(cumulative_window) - F.col("lines") + 1).alias(
                "first_line"
            ),
            F.last(record_start_block, ignorenulls=True)
            .over(preceding_window)
            .alias("receiver"),
        )
    )
