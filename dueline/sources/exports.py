"""Read and parse raw JSON exports from the issue tracker.

A *delivery* is one version of one export file. Its body has one of three layouts, detected from
the content: an ``envelope`` (``{"issues": [...]}``), an ``array``, or ``lines`` (JSON Lines). In
the last case, any line that is not a single JSON value causes the whole delivery to be rejected.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dueline.functions.json_values import (
    NUMBER_KINDS,
    variant_to_text_sql,
    flatten_fields,
    is_single_json_value,
    may_contain_double_sql,
    parse_wrapped_json,
    parse_large_array,
    parse_value,
)
from dueline.operators.rows import (
    broadcast_if_small,
    compute_once,
    explode_computed,
    latest_per_key,
    union_all,
)
from dueline.sources import landing
from dueline.sources.pieces import list_pieces
from dueline.sources.raw_files import list_files, with_text
from dueline.sources.schemas import (
    DELIVERY,
    EXPORT_FILES,
    ISSUE_FIELDS,
    SCORED_RECORD,
    to_ddl,
)
from dueline.sources.tables import write_table
from dueline.workspace import checkpoint, checkpoint_and_measure, scratch_folder

# Ordering columns: the delivery with the higher values supersedes others of the same file.
DELIVERY_VERSION = ("exported_at", "file_id")
ENVELOPE_KEY = "issues"
# A variant is limited to 128 MiB and can be several times the size of its JSON text.
LARGE_BODY_BYTES = 8 * 2**20

_BLANK_LINE = r"^[ \t]*\r?\z"


def list_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """List delivery metadata for the files at or under ``path``, using the URI as the file name."""
    return list_files(spark, path).selectExpr(
        "xxhash64(uri, modified_at) AS file_id",
        "uri AS file_name",
        "modified_at AS exported_at",
        "uri",
        "byte_count",
    )


def read_export_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at or under ``path`` as deliveries. Each body is loaded whole by one task."""
    return with_text(list_export_folder(spark, path), "body").select(*EXPORT_FILES)


def read_landed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a landing folder the same way :func:`parse_records_with_status` parses deliveries.

    Multipart exports are parsed in chunks regardless of layout, so they can be any size. A single
    error rejects the whole export, so the chunks are first validated in a separate pass.
    """
    parts_df = landing.list_parts(spark, folder)
    is_multipart = F.size("ranges") > 1
    files_df, metrics = checkpoint_and_measure(
        landing.whole_files(parts_df), large=F.bool_or(is_multipart)
    )
    if not metrics["large"]:
        return _parse_files(files_df)

    pieces = _validate_chunks(checkpoint(list_pieces(parts_df)))
    records = _explode_chunk_records(pieces.filter("bad_line_count = 0")).selectExpr(
        *DELIVERY,
        "bad_line_count",
        "records_before + record_pos AS record_pos",
        "record",
    )
    rejected_df = pieces.filter("bad_line_count > 0 AND piece = 0").select(
        *DELIVERY, "bad_line_count"
    )
    # An unsplittable file is parsed by one task, so repartition to parallelize downstream work.
    unsplit_df = _parse_files(
        files_df.filter(is_multipart).join(pieces, "file_id", "left_anti")
    )
    unsplit_df = unsplit_df.repartition("file_id", "record_pos")
    return union_all(
        _parse_files(files_df.filter(~is_multipart)), unsplit_df, records, rejected_df
    )


def _parse_files(files_df: DataFrame) -> DataFrame:
    return parse_records_with_status(with_text(files_df, "body")).selectExpr(
        *DELIVERY, "bad_line_count", "bigint(record_pos) AS record_pos", "record"
    )


def _validate_chunks(pieces: DataFrame) -> DataFrame:
    """Return chunks of correctly split files, with ``records_before`` and ``bad_line_count``."""
    document_counts_df = _parse_chunks(pieces.filter("NOT is_lines")).selectExpr(
        *pieces.columns,
        "is_sound",
        "size(records) AS record_count",
        "size(bad_lines) AS faults",
    )
    jsonl_df = pieces.filter("is_lines")
    join_keys = ["file_id", "piece"]
    is_malformed = ~is_single_json_value(F.col("line"))
    aggregates = (
        F.count("*").alias("record_count"),
        F.count_if(is_malformed).alias("faults"),
    )
    line_counts_df = jsonl_df.join(
        _explode_non_blank_lines(jsonl_df).groupBy(*join_keys).agg(*aggregates),
        join_keys,
        "left",
    )
    counts_df = union_all(document_counts_df, line_counts_df).fillna(
        {"is_sound": True, "record_count": 0, "faults": 0}
    )
    file_window = Window.partitionBy("file_id")
    cumulative_count = F.sum("record_count").over(file_window.orderBy("piece"))
    validated_df = counts_df.withColumns(
        {
            "is_sound": F.bool_and("is_sound").over(file_window),
            "records_before": cumulative_count - F.col("record_count"),
            "bad_line_count": F.least(
                F.sum("faults").over(file_window), F.lit(2**31 - 1)
            ).cast("int"),
        }
    )
    return checkpoint(validated_df.filter("is_sound"))


def _explode_chunk_records(pieces: DataFrame) -> DataFrame:
    """Explode valid chunks into one row per ``record``, with its ``record_pos`` in the chunk."""
    documents_df = _parse_chunks(pieces.filter("NOT is_lines"))
    lines_df = _explode_non_blank_lines(pieces.filter("is_lines"))
    return union_all(
        explode_computed(documents_df, "records", "record_pos", "record"),
        lines_df.withColumn("record", F.parse_json("line")),
    )


def _explode_non_blank_lines(pieces: DataFrame) -> DataFrame:
    """Return one row per non-blank ``line``, so that a task holds one parsed record at a time."""
    lines = F.split("body", "\n")
    non_blank_lines = F.filter(
        lines, lambda line: line.startswith("{") | ~line.rlike(_BLANK_LINE)
    )
    line_arrays_df = with_text(pieces, "body").withColumn("body", non_blank_lines)
    return explode_computed(line_arrays_df, "body", "record_pos", "line")


def _parse_chunks(pieces: DataFrame) -> DataFrame:
    """Parse each chunk, adding ``records``, ``bad_lines`` and the validity flag ``is_sound``.

    A chunk of a JSON document is turned into a complete export by adding a sentinel record and
    brackets at each split boundary. The sentinels parse as the first and last records only if the
    chunk is valid and was split between records, so a bad split can never affect the result.
    """
    sentinel = uuid.uuid4().hex
    has_previous = F.expr("piece > 0")
    has_next = F.expr("piece < last_piece")
    is_array = F.col("opener") == "["
    prefix = F.when(is_array, f'["{sentinel}"').otherwise(
        f'{{"{ENVELOPE_KEY}":["{sentinel}"'
    )
    suffix = F.when(is_array, f',"{sentinel}"]').otherwise(f',"{sentinel}"]}}')
    document = F.concat_ws(
        "", F.when(has_previous, prefix), "body", F.when(has_next, suffix)
    )
    parsed_df = parse_deliveries(with_text(pieces, "body").withColumn("body", document))

    def is_sentinel(index: int) -> Column:
        record = F.try_element_at("records", F.lit(index))
        return F.try_variant_get(record, "$", "string").eqNullSafe(sentinel)

    data_record_count = (
        F.size("records") - has_previous.cast("int") - has_next.cast("int")
    )
    data_records = F.slice(
        "records", has_previous.cast("int") + 1, F.greatest(data_record_count, F.lit(0))
    )
    is_valid = (~has_previous | is_sentinel(1)) & (~has_next | is_sentinel(-1))
    return parsed_df.withColumns({"is_sound": is_valid, "records": data_records})


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Read files known to be JSON Lines, with output like :func:`parse_records_with_status`.

    The files are read in place, without a copy. Each split is parsed independently, and record
    positions are offset by the row counts of the preceding splits. Like every Spark reader, this
    skips names that start with a dot or an underscore.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.filter(~F.col("value").rlike(_BLANK_LINE)).select(
        F.xxhash64("_metadata.file_path", "_metadata.file_modification_time").alias(
            "file_id"
        ),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("exported_at"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        parse_value(F.col("value")).alias("record"),
    )
    lines_df = write_table(lines_df, scratch_folder(spark, "lines"))

    file_window = Window.partitionBy("file_id")
    line_count = F.count("*")
    parsed_count = F.count("record")
    splits_df = lines_df.groupBy(*DELIVERY, "split").agg(
        (F.sum(line_count).over(file_window.orderBy("split")) - F.max("serial")).alias(
            "shift"
        ),
        F.sum(line_count - parsed_count)
        .over(file_window)
        .cast("int")
        .alias("bad_line_count"),
    )
    splits_df = checkpoint(splits_df)
    accepted_df = splits_df.filter("bad_line_count = 0").drop(
        "file_name", "exported_at"
    )
    records = lines_df.join(
        broadcast_if_small(accepted_df), ["file_id", "split"]
    ).selectExpr(*DELIVERY, "bad_line_count", "serial + shift AS record_pos", "record")
    rejected_df = (
        splits_df.filter("bad_line_count > 0")
        .select(*DELIVERY, "bad_line_count")
        .distinct()
    )
    return union_all(records, rejected_df)


def current_versions(deliveries: DataFrame) -> DataFrame:
    """Return the name, ID and timestamp of each file's latest delivery, without reading bodies."""
    return latest_per_key(deliveries.select(*DELIVERY), ["file_name"], DELIVERY_VERSION)


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery of each file, even if it is empty or malformed."""
    latest_ids_df = broadcast_if_small(current_versions(deliveries).select("file_id"))
    current_df = deliveries.join(latest_ids_df, "file_id", "left_semi")
    parallelism = deliveries.sparkSession.sparkContext.defaultParallelism
    needs_repartition = deliveries.rdd.getNumPartitions() < parallelism
    return (
        current_df.repartition(parallelism, "file_id")
        if needs_repartition
        else current_df
    )


def parse_deliveries(deliveries: DataFrame) -> DataFrame:
    """Replace each ``body`` with its ``layout``, ``bad_lines`` and parsed ``records`` (variants).

    A delivery with malformed lines has no records. Parsing is expensive: explode or materialize the
    result before filtering on these columns, or the bodies are parsed again. If an ``is_lines``
    column is present and true, the body is parsed as JSON Lines regardless of its content.
    """
    body = F.col("body")
    first_char = F.col("_opener")
    items = F.col("_items")
    is_lines = F.col("is_lines") if "is_lines" in deliveries.columns else F.lit(False)
    layout = (
        F.when((first_char == "") & ~is_lines, "empty")
        .when(items.isNull(), "lines")
        .when(first_char == "[", "array")
        .otherwise("envelope")
    )
    lines = F.when(F.col("layout") == "lines", _parse_json_lines(body)).otherwise(
        F.array()
    )
    return (
        deliveries.fillna({"body": ""})
        .withColumn("_opener", F.regexp_extract(body, r"[^ \t\r\n]", 0))
        .withColumn("_items", F.when(~is_lines, _parse_json_document(body, first_char)))
        .withColumn("layout", layout)
        .withColumn("_lines", lines)
        .withColumn(
            "bad_lines", F.expr("filter(_lines, line -> line.record IS NULL).source")
        )
        .selectExpr(
            "* EXCEPT (body, _opener, _items, _lines)",
            "if(size(bad_lines) = 0, coalesce(_items, _lines.record), array()) AS records",
        )
    )


def _parse_json_document(body: Column, first_char: Column) -> Column:
    """Parse the records of a single JSON array or object. Return null for any other body."""

    def extract_records(wrapped: Column) -> Column:
        array_records = F.try_variant_get(wrapped, "$[0]", "array<variant>")
        envelope_records = F.try_variant_get(
            wrapped, f"$[0].{ENVELOPE_KEY}", "array<variant>"
        )
        is_envelope = wrapped.isNotNull() & (first_char == "{")
        return F.when(is_envelope, F.coalesce(envelope_records, F.array())).otherwise(
            array_records
        )

    parsed_whole = F.transform(F.array(parse_wrapped_json(body)), extract_records)[0]
    parsed_per_element = F.when(first_char == "[", parse_large_array(body)).when(
        first_char == "{", parse_large_array(body, ENVELOPE_KEY)
    )
    return F.coalesce(
        F.when(F.octet_length(body) > LARGE_BODY_BYTES, parsed_per_element),
        parsed_whole,
    )


def _parse_json_lines(body: Column) -> Column:
    """Return each non-blank line's number, text and parsed value (null if malformed)."""

    def add_line_number(text: Column, index: Column) -> Column:
        return F.struct((index + 1).alias("line_no"), text.alias("line_text"))

    def parse_line(line: Column) -> Column:
        return F.struct(
            line.alias("source"), parse_value(line["line_text"]).alias("record")
        )

    normalized_body = F.replace(F.concat(body, F.lit("\n")), F.lit("\r\n"), F.lit("\n"))
    lines = F.transform(F.split(normalized_body, "\n"), add_line_number)
    non_blank_lines = F.filter(
        lines, lambda line: F.btrim(line["line_text"], F.lit(" \t")) != ""
    )
    return F.transform(non_blank_lines, parse_line)


def parse_raw_records(deliveries: DataFrame) -> DataFrame:
    """Return one row per ``record`` (a variant) in accepted deliveries, with its ``record_pos``."""
    parsed_df = parse_deliveries(deliveries).drop("layout", "bad_lines")
    return explode_computed(parsed_df, "records", "record_pos", "record")


def parse_records_with_status(deliveries: DataFrame) -> DataFrame:
    """Parse records like :func:`parse_raw_records`, adding ``bad_line_count``.

    A delivery without records yields one row with a null ``record_pos``, so a single pass returns
    both the records and the rejected deliveries.
    """
    parsed_df = parse_deliveries(deliveries).selectExpr(
        "* EXCEPT (layout, bad_lines)", "size(bad_lines) AS bad_line_count"
    )
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (records)", "posexplode_outer(records) AS (record_pos, record)"
    )
    return exploded_df.withColumn("record_pos", F.expr("record_pos + 1"))


def with_issue_fields(records: DataFrame) -> DataFrame:
    """Add the typed fields needed for scoring, keeping valid values despite type mismatches.

    Non-string values in string fields are serialized as JSON. Non-array values in array fields, and
    elements that are not objects, become null without affecting their siblings.
    """
    variant_schema = {
        **dict.fromkeys(ISSUE_FIELDS, "variant"),
        "assignee": SCORED_RECORD["assignee"].replace("string", "variant"),
        "timestamps": SCORED_RECORD["timestamps"],
    }
    issue_fields_sql = ", ".join(
        f"{variant_to_text_sql(f'raw.{name}')} AS {name}" for name in ISSUE_FIELDS
    )
    assignee_fields_sql = ", ".join(
        f"{variant_to_text_sql(f'one.{name}')} AS {name}"
        for name in ("id", "name", "email")
    )
    assignees_sql = f"transform(raw.assignee, one -> if(one IS NULL, NULL, struct({assignee_fields_sql})))"
    reformatted_sql = f"""transform(
        array(try_variant_get(record, '$', 'struct<{to_ddl(variant_schema)}>')),
        raw -> struct({issue_fields_sql}, {assignees_sql} AS assignee, raw.timestamps AS timestamps))[0]"""
    # A single cast yields the same strings, unless one contains a number that needs reformatting.
    field_names = [*ISSUE_FIELDS, "assignee.id", "assignee.name", "assignee.email"]
    concatenated_sql = (
        f"concat_ws(' ', {', '.join(f'_typed.{name}' for name in field_names)})"
    )
    typed_record = F.try_variant_get("record", "$", f"struct<{to_ddl(SCORED_RECORD)}>")
    issue = F.expr(
        f"if({may_contain_double_sql(concatenated_sql)}, {reformatted_sql}, _typed)"
    )
    issues_df = compute_once(records.withColumn("_typed", typed_record), _issue=issue)
    return issues_df.selectExpr("* EXCEPT (_typed, _issue)", "_issue.*")


def with_flat_fields(records: DataFrame) -> DataFrame:
    """Add ``fields``: the record's values flattened to dotted paths, with arrays left intact."""
    return records.withColumn("fields", flatten_fields("record"))


def field_values(records: DataFrame) -> DataFrame:
    """Explode ``fields`` into one row per field, with its path, JSON type and typed value.

    A record without fields keeps one row with a null path. ``is_first`` marks one row per record.
    """
    kind = F.col("field.kind")

    def cast_value(data_type: str, *kinds: str) -> Column:
        return F.when(
            kind.isin(*kinds), F.try_variant_get("field.value", "$", data_type)
        )

    other_columns = [name for name in records.columns if name != "fields"]
    return records.select(
        *other_columns, F.posexplode_outer("fields").alias("pos", "field")
    ).select(
        *other_columns,
        F.expr("coalesce(pos, 0) = 0 AS is_first"),
        "field.path",
        F.when(kind.isin(*NUMBER_KINDS), "number").otherwise(kind).alias("value_type"),
        cast_value("string", "string", "boolean").alias("text_value"),
        cast_value("double", *NUMBER_KINDS).alias("number_value"),
        F.array_size(cast_value("array<variant>", "list")).alias("list_length"),
    )
