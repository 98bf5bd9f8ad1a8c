"""Data profiling for feed deliveries: fields, timestamp formats, column statistics and per-file audits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    get,
    hll_sketch_estimate,
    inline,
    isnull,
    lag,
    lit,
    md5,
    reverse,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    try_parse_json,
    unhex,
)

from tillhouse.functions.json_text import infer_field_types
from tillhouse.functions.sketches import distinct_sketch
from tillhouse.functions.times import (
    truncate_to_day,
    parse_event_time,
    classify_time_format,
)
from tillhouse.operators.documents import extract_lenient
from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import latest_per_key, top_per_group
from tillhouse.schemas import LINEAGE, TEXT, record


def count_current_rows_by_file(keyed_df: DataFrame) -> DataFrame:
    """Count a feed's rows per load and file, and how many are still the latest version of their `key`."""
    file_keys = ["_loaded_at", "_file_name"]
    delivered_df = keyed_df.selectExpr(*file_keys, "key IS NULL AS lacks_key")
    latest_df = latest_per_key(keyed_df, ["key"]).selectExpr(
        *file_keys, "true AS survives"
    )
    return (
        union_all([delivered_df, latest_df])
        .groupBy(*file_keys)
        .agg(
            count("lacks_key").alias("row_count"),
            count_if("lacks_key").alias("null_key_rows"),
            count("survives").alias("surviving_rows"),
        )
        .selectExpr("*", "row_count - surviving_rows AS superseded_rows")
    )


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Find loaded files where at least half of the records (`repeated_rows`) duplicate those in earlier files.

    Deduplication keeps the last version of a key to arrive, so reloading old records reverts any corrections
    made in between. Records are compared by hash to avoid shuffling full documents.
    """
    file_keys = ["_loaded_at", "_file_name"]
    row_json = to_json(
        struct(*(name for name in raw.columns if name not in LINEAGE.names))
    )
    hash_counts = raw.groupBy(unhex(md5(row_json)).alias("digest"), *file_keys).agg(
        count("*").alias("new_rows")
    )
    first_occurrences = top_per_group(hash_counts, ["digest"], file_keys, 1, "place")
    file_stats = union_all(
        [first_occurrences, raw.selectExpr(*file_keys, "true AS delivered")]
    ).groupBy(*file_keys)
    file_stats = file_stats.agg(
        count("delivered").alias("row_count"),
        expr("count(delivered) - coalesce(sum(new_rows), 0) AS repeated_rows"),
    )
    return file_stats.filter("2 * repeated_rows >= row_count")


def load_cadence(raw: DataFrame, lookback_loads: int = 28) -> DataFrame:
    """Compare each load's row count and arrival interval with the medians of the previous `lookback_loads` loads.

    `is_late` flags an interval over 1.5 times the median, and `is_thin` flags a row count under a quarter of
    the median. Either can indicate a missing delivery. Loads in the same minute are merged, so window size is
    bounded by the time range rather than the data volume.
    """
    minute = expr(
        "(_loaded_at - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL 1 MINUTE AS minute"
    )
    loads = raw.groupBy(minute).agg(
        F.min("_loaded_at").alias("_loaded_at"), count("*").alias("row_count")
    )
    load_window = Window.orderBy("_loaded_at")
    lookback_window = load_window.rowsBetween(-lookback_loads, -1)

    def rolling_median(name: str) -> Column:
        lower_median_index = floor((count(name).over(lookback_window) - 1) / 2).cast(
            "int"
        )
        return get(
            sort_array(collect_list(name).over(lookback_window)), lower_median_index
        ).alias(f"usual_{name}")

    return (
        loads.withColumn("previous", lag("_loaded_at").over(load_window))
        .selectExpr(
            "_loaded_at",
            "row_count",
            "(_loaded_at - previous) DIV INTERVAL 1 MINUTE AS wait_minutes",
        )
        .select("*", rolling_median("row_count"), rolling_median("wait_minutes"))
        .withColumn(
            "is_late", expr("(2 * wait_minutes > 3 * usual_wait_minutes) IS TRUE")
        )
        .withColumn("is_thin", expr("(4 * row_count < usual_row_count) IS TRUE"))
    )


def field_profile(documents: DataFrame) -> DataFrame:
    """Return the document count and first and last load time for each top-level field and JSON type.

    A combination that starts or stops appearing indicates schema drift. Payloads that are not JSON objects
    are counted under a null field name.
    """
    # Most documents share a few schemas, so only one sample per schema is inspected. A document whose schema
    # Spark cannot infer, such as one with duplicate keys, is grouped by its full payload.
    schema_key = coalesce(
        schema_of_variant(try_parse_json("payload")), concat(lit("?"), "payload")
    )
    schemas = documents.select(
        schema_key.alias("shape"), "payload", "_loaded_at"
    ).groupBy("shape")
    schemas = schemas.agg(
        any_value("payload").alias("example"),
        count("*").alias("documents"),
        F.min("_loaded_at").alias("first"),
        F.max("_loaded_at").alias("last"),
    )
    non_object = expr(
        "array(named_struct('field_name', string(NULL), 'json_type', 'not_an_object'))"
    )
    schemas = schemas.withColumn(
        "members", reverse(coalesce(infer_field_types(col("example")), non_object))
    )
    fields = schemas.selectExpr(
        "*", "posexplode(members) AS (position, member)"
    ).select("*", "member.*")
    # Keep the last value of a duplicate JSON key, consistent with field extraction.
    fields = fields.filter(
        "field_name IS NULL OR array_position(members.field_name, field_name) = position + 1"
    )
    return fields.groupBy("field_name", "json_type").agg(
        F.sum("documents").alias("documents"),
        F.min("first").alias("first_loaded_at"),
        F.max("last").alias("last_loaded_at"),
    )


def timestamp_format_profile(partner_documents: DataFrame) -> DataFrame:
    """Return the document count and timestamp range per partner, `event_ts` format and day."""
    extracted_df = extract_lenient(
        partner_documents, record(partner=TEXT, event_ts=TEXT)
    )
    parsed_df = extracted_df.withColumn("time", parse_event_time(col("event_ts")))
    time_format = classify_time_format(col("event_ts"), col("time"))
    return parsed_df.groupBy(
        "partner", time_format.alias("form"), truncate_to_day("time").alias("day")
    ).agg(
        count("*").alias("row_count"),
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact row, null and empty-string counts and an approximate distinct count for each column.

    Runs in a single pass. Each task emits a fixed-size sketch per column instead of shuffling the values.
    """
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(field.name)).alias("null_count"),
            count_if(
                col(field.name) == "" if field.dataType == TEXT else lit(False)
            ).alias("empty_count"),
            hll_sketch_estimate(distinct_sketch(field.name)).alias("distinct_est"),
        )
        for field in df.schema
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
