"""Planning, profiling and checksum reports over a catalog export.

Every report takes ``(spark, export)`` where ``export`` is a ``WarehouseExport`` or
the directory holding one, and returns a lazy DataFrame. Reports over lines make
one pass over ``text_lines``: the small catalog (one row per table, holding its
delimiter and ordered column types) is broadcast after a size check, and each value
is typed by dispatching on its column's type text. Aggregations are partial per task
before their shuffle, so a table or a row that holds a large share of all lines does
not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablehop.functions.hive_types import ColumnDef, is_nested, spark_type_col
from tablehop.functions.murmur import murmur31
from tablehop.functions.text import (
    DEFAULT_FIELD_DELIM,
    NULL_MARKER,
    count_nulls,
    normalize_null_fields,
    raw_row_string,
    split_by_delimiter,
    split_literal,
    split_regex_by_delimiter,
)
from tablehop.functions.values import by_type, canonical_text, is_missing, parse_text
from tablehop.operators.checksum import hash_sum, row_string, xxh64_row_hash
from tablehop.operators.typing import (
    apply_table_schema,
    first_extra_field,
    key_texts,
    too_many_fields,
    typed_texts,
)
from tablehop.plans.naming import strip_one_slash, target_location, tidy_name
from tablehop.sources.export import WarehouseExport


def _export(spark: SparkSession, export) -> WarehouseExport:
    return WarehouseExport.of(spark, export)


def with_layout(exp: WarehouseExport, lines: DataFrame) -> DataFrame:
    """Attach table metadata and the split fields to each line."""
    lay = exp.layout.select(
        "table_id", "db_name", "table_name", "delimiter", "data_names", "data_types",
        "key_names", "key_types", "n_columns", "n_keys", "has_nested", "kind",
    )
    joined = lines.join(lay, "table_id")
    return joined.withColumn("fields", split_by_delimiter(F.col("line"), F.col("delimiter"), exp.delimiters()))


def _zero(c: str) -> Column:
    """A count column with NULL (no rows) read as 0."""
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _names(exp: WarehouseExport) -> DataFrame:
    return exp.layout.select("table_id", "db_name", "table_name")


# ---------------------------------------------------------------- line-level operators

def murmur31_hash(spark: SparkSession, export) -> DataFrame:
    """The legacy 31-bit hash ``h`` of every raw line, by ``line_id``."""
    exp = _export(spark, export)
    return exp.lines.select("line_id", murmur31(F.col("line")).alias("h"))


def _line_delims(exp: WarehouseExport) -> DataFrame:
    t = exp.tables.select("table_id", F.coalesce("field_delim", F.lit(DEFAULT_FIELD_DELIM)).alias("delim"))
    return exp.lines.join(t, "table_id")


def _all_delims(exp: WarehouseExport) -> list[str]:
    return sorted(set(exp.delimiters()) | {DEFAULT_FIELD_DELIM})


def split_fields(spark: SparkSession, export) -> DataFrame:
    """Every line cut on its table's literal delimiter: ``line_id, fields, n_fields``."""
    exp = _export(spark, export)
    fields = split_by_delimiter(F.col("line"), F.col("delim"), _all_delims(exp))
    return _line_delims(exp).select("line_id", fields.alias("fields")).select(
        "line_id", "fields", F.size("fields").alias("n_fields")
    )


def split_fields_regex(spark: SparkSession, export) -> DataFrame:
    """Lines split with the delimiter read as a regular expression, trailing empties dropped (the legacy file job's split)."""
    exp = _export(spark, export)
    fields = split_regex_by_delimiter(F.col("line"), F.col("delim"), _all_delims(exp))
    return _line_delims(exp).select("line_id", fields.alias("fields")).select(
        "line_id", "fields", F.size("fields").alias("n_fields")
    )


def normalize_nulls(spark: SparkSession, export) -> DataFrame:
    """Fields with ``''`` and ``\\N`` replaced by NULL, and how many there are per line."""
    s = split_fields(spark, export)
    return s.select("line_id", normalize_null_fields(F.col("fields")).alias("fields")).select(
        "line_id", "fields", count_nulls(F.col("fields")).alias("n_null")
    )


# ---------------------------------------------------------------- catalog planning

def map_column_types(spark: SparkSession, export) -> DataFrame:
    """Each declared column of a text table with its Spark type and file-job support."""
    exp = _export(spark, export)
    text_tables = exp.tables.where("is_text").select("table_id")
    st = spark_type_col(F.col("data_type"))
    return exp.columns.join(text_tables, "table_id", "left_semi").select(
        "table_id", "position", "col_name", F.col("data_type").alias("hive_type"), st.alias("spark_type"),
        (~st.rlike(r"^(array|map|struct)<")).alias("file_job_ok"),
    )


def _file_line_counts(exp: WarehouseExport) -> DataFrame:
    return exp.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n_lines"))


def source_table_inventory(spark: SparkSession, export) -> DataFrame:
    """Per catalog table: format, delimiter, keys, bucketing, readable files, bytes and lines."""
    exp = _export(spark, export)
    files = exp.file_job_files().join(_file_line_counts(exp), "file_id", "left")
    per_table = files.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.sum("size_bytes").alias("bytes"),
        F.sum(F.coalesce("n_lines", F.lit(0))).alias("n_lines"),
    )
    lay = exp.layout
    return lay.join(per_table, "table_id", "left").select(
        "db_name", "table_name", "kind",
        F.when(F.col("kind") != "parquet", F.col("delimiter")).alias("delimiter"),
        F.col("n_columns").cast("int").alias("n_columns"),
        F.coalesce("key_names", F.array().cast("array<string>")).alias("partition_keys"),
        (F.size("bucket_cols") > 0).alias("bucketed"),
        F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
    )


def detect_target_collisions(spark: SparkSession, export, dest: str = "/warehouse/parquet") -> DataFrame:
    """Text tables whose targets under ``dest`` collide, or whose target table already exists."""
    exp = _export(spark, export)
    text = exp.tables.where("is_text").select(
        "db_name", "table_name", F.concat_ws(".", "db_name", "table_name").alias("src"),
        target_location(F.lit(dest), F.col("table_name")).alias("location"),
    )
    shared = text.groupBy("location").agg(
        F.count(F.lit(1)).cast("int").alias("n_sources"), F.sort_array(F.collect_list("src")).alias("sources")
    ).where(F.col("n_sources") >= 2)
    existing = exp.tables.select(F.concat_ws(".", "db_name", "table_name").alias("existing"))
    taken = text.join(
        existing,
        F.concat(F.col("src"), F.lit("_snappy")) == F.col("existing"),
        "left_semi",
    ).select(F.lit(None).cast("string").alias("location"), F.lit(1).alias("n_sources"), F.array("src").alias("sources"))
    return shared.unionByName(taken)


def _distinct_requests(exp: WarehouseExport) -> DataFrame:
    r = exp.requests
    counts = r.groupBy("request_id").agg(F.count(F.lit(1)).alias("deliveries"))
    return r.dropDuplicates(["request_id"]).join(counts, "request_id")


def plan_target_locations(spark: SparkSession, export) -> DataFrame:
    """Each request's tidied names, target table and location, and whether targets collide."""
    exp = _export(spark, export)
    req = _distinct_requests(exp).select(
        "request_id", "dest", tidy_name(F.col("db_name")).alias("db"), tidy_name(F.col("table_name")).alias("table"),
    )
    known_tables = exp.tables.select(F.col("db_name").alias("db"), F.col("table_name").alias("table"), F.lit(True).alias("known"))
    req = req.join(known_tables, ["db", "table"], "left").select(
        "request_id", "db", "table", F.coalesce("known", F.lit(False)).alias("known"), "dest",
    )
    req = req.select(
        "*",
        F.when(F.col("known"), F.concat(F.col("db"), F.lit("."), F.col("table"), F.lit("_snappy"))).alias("target"),
        F.when(F.col("known"), target_location(F.col("dest"), F.col("table"))).alias("location"),
    )
    per_loc = req.where("known").groupBy("location").agg(
        F.count_distinct("db", "table").alias("n_tables")
    )
    return req.join(per_loc, "location", "left").select(
        "request_id", "db", "table", "known", "target", "location",
        F.coalesce(F.col("n_tables") > 1, F.lit(False)).alias("collides"),
    )


def validate_migration_requests(spark: SparkSession, export) -> DataFrame:
    """Problem codes for each request, before anything runs."""
    exp = _export(spark, export)
    req = _distinct_requests(exp).select(
        "*", tidy_name(F.col("db_name")).alias("db"), tidy_name(F.col("table_name")).alias("table")
    )
    tables = exp.tables.select(F.col("db_name").alias("db"), F.col("table_name").alias("table"),
                          "location", "field_delim", F.lit(True).alias("known"))
    req = req.join(tables, ["db", "table"], "left")
    earlier = Window.partitionBy("db", "table").orderBy("requested_at", "request_id")
    req = req.withColumn("seq", F.row_number().over(earlier))
    known = F.coalesce(F.col("known"), F.lit(False))
    files_job = (F.col("job") == "files") & known
    codes = [
        F.when(F.col("deliveries") > 1, F.lit("redelivered")),
        F.when((F.col("db") != F.col("db_name")) | (F.col("table") != F.col("table_name")), F.lit("untidy_name")),
        F.when(~known, F.lit("unknown_table")),
        F.when(F.col("seq") > 1, F.lit("repeat")),
        F.when(files_job & ~F.coalesce(strip_one_slash(F.col("input_path")) == F.col("location"), F.lit(False)),
               F.lit("path_mismatch")),
        F.when(files_job & (F.coalesce("delimiter", F.lit(",")) != F.coalesce("field_delim", F.lit(DEFAULT_FIELD_DELIM))),
               F.lit("delimiter_mismatch")),
        F.when((F.col("job") == "table") & F.col("input_path").isNotNull(), F.lit("input_path_given")),
    ]
    return req.select("request_id", F.sort_array(F.filter(F.array(*codes), lambda c: c.isNotNull())).alias("problems"))


def files_changed_after_request(spark: SparkSession, export) -> DataFrame:
    """Tables whose readable data files changed after their latest migration request."""
    exp = _export(spark, export)
    req = _distinct_requests(exp).select(
        tidy_name(F.col("db_name")).alias("db_name"), tidy_name(F.col("table_name")).alias("table_name"), "requested_at"
    )
    last = req.groupBy("db_name", "table_name").agg(F.max("requested_at").alias("last_request"))
    last = last.join(_names(exp), ["db_name", "table_name"])
    files = exp.file_job_files().join(last, "table_id")
    changed = files.where(F.col("modified_at") > F.col("last_request"))
    return changed.groupBy("db_name", "table_name", "last_request").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("modified_at").alias("last_modified")
    )


# ---------------------------------------------------------------- file and partition reports

def input_file_report(spark: SparkSession, export) -> DataFrame:
    """Per LZO table: files and lines the file job reads, and those it skips."""
    exp = _export(spark, export)
    lzo = exp.layout.where(F.col("kind") == "lzo").select("table_id", "db_name", "table_name")
    read_ids = exp.file_job_files().select("file_id", F.lit(True).alias("read"))
    files = exp.files.join(lzo.select("table_id"), "table_id", "left_semi")
    files = files.join(read_ids, "file_id", "left").join(_file_line_counts(exp), "file_id", "left")
    read = F.coalesce(F.col("read"), F.lit(False))
    n = F.coalesce(F.col("n_lines"), F.lit(0))
    per = files.groupBy("table_id").agg(
        F.count_if(read).alias("files_read"),
        F.count_if(read & (F.col("size_bytes") == 0)).alias("zero_byte"),
        F.sum(F.when(read, n).otherwise(0)).alias("lines_read"),
        F.count_if(~read).alias("files_skipped"),
        F.sum(F.when(~read, n).otherwise(0)).alias("lines_skipped"),
    )
    out = lzo.join(per, "table_id", "left")
    return out.select(
        "db_name", "table_name", _zero("files_read").alias("files_read"), _zero("zero_byte").alias("zero_byte"), _zero("lines_read").alias("lines_read"),
        _zero("files_skipped").alias("files_skipped"), _zero("lines_skipped").alias("lines_skipped"), (F.coalesce("files_read", F.lit(0)) > 0).alias("readable"),
    )


def read_partition_values(spark: SparkSession, export) -> DataFrame:
    """Partition values of each LZO file in a key directory chain, and whether they are registered."""
    exp = _export(spark, export)
    files = exp.file_job_files(("lzo", "text")).join(
        exp.layout.where("is_text AND n_keys > 0").select("table_id"), "table_id", "left_semi"
    )
    reg = exp.partitions.select("table_id", F.col("location").alias("part_dir"), F.lit(True).alias("reg")).distinct()
    return files.join(reg, ["table_id", "part_dir"], "left").select(
        "file_id", "table_id", "part_values", F.coalesce("reg", F.lit(False)).alias("registered")
    )


def partition_row_counts(spark: SparkSession, export) -> DataFrame:
    """Files and lines per partition directory of each partitioned table, registered or not."""
    exp = _export(spark, export)
    files = exp.file_job_files().join(
        exp.layout.where("n_keys > 0").select("table_id", "db_name", "table_name"), "table_id"
    )
    reg = exp.partitions.select("table_id", F.col("location").alias("part_dir"), F.lit(True).alias("reg")).distinct()
    files = files.join(reg, ["table_id", "part_dir"], "left").join(_file_line_counts(exp), "file_id", "left")
    return files.groupBy("db_name", "table_name", "part_dir").agg(
        F.first("part_values").alias("part_values"),
        F.coalesce(F.first("reg", ignorenulls=True), F.lit(False)).alias("registered"),
        F.count(F.lit(1)).alias("n_files"),
        F.sum(F.coalesce("n_lines", F.lit(0))).cast("bigint").alias("n_lines"),
    ).drop("part_dir")


def partition_registry_drift(spark: SparkSession, export) -> DataFrame:
    """Partition directories with data the catalog lacks, and registered partitions without data."""
    exp = _export(spark, export)
    parted = exp.layout.where("is_text AND n_keys > 0").select("table_id")
    dirs = exp.file_job_files().join(parted, "table_id", "left_semi").select("table_id", F.col("part_dir").alias("location")).distinct()
    reg = exp.partitions.join(parted, "table_id", "left_semi").select("table_id", "location").distinct()
    unregistered = dirs.join(reg, ["table_id", "location"], "left_anti").select("table_id", "location", F.lit("unregistered").alias("kind"))
    empty = reg.join(dirs, ["table_id", "location"], "left_anti").select("table_id", "location", F.lit("empty").alias("kind"))
    return unregistered.unionByName(empty)


# ---------------------------------------------------------------- value profiles

def _file_job_rows(exp: WarehouseExport) -> DataFrame:
    return with_layout(exp, exp.file_job_lines())


def field_count_profile(spark: SparkSession, export) -> DataFrame:
    """Lines per field count of every LZO table, against its declared column count."""
    exp = _export(spark, export)
    rows = _file_job_rows(exp)
    return rows.groupBy("db_name", "table_name", F.size("fields").alias("n_fields"), "n_columns").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(too_many_fields(F.col("fields"), F.col("n_columns"))).alias("n_lines_extra_nonnull"),
    ).select("db_name", "table_name", F.col("n_fields").cast("int"), F.col("n_columns").cast("int"), "n_lines", "n_lines_extra_nonnull")


def _lzo_columns(exp: WarehouseExport, with_nested: bool = True) -> DataFrame:
    lay = exp.layout.where(F.col("kind") == "lzo")
    if not with_nested:
        lay = lay.where(~F.col("has_nested"))
    return lay.select(
        "table_id", "db_name", "table_name",
        F.posexplode(F.arrays_zip("data_names", "data_types")).alias("pos", "col"),
    ).select("table_id", "db_name", "table_name", "pos", F.col("col.data_names").alias("col_name"),
             F.col("col.data_types").alias("data_type"))


def _per_value(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per declared data column of each line: ``pos``, its type ``t`` and ``field``.

    Exploding first lets the per-type rules run as plain generated code (a CASE over
    the catalog's types) instead of inside a lambda; the rows feed straight into a
    partial aggregation or a filter in the same stage.
    """
    vals = rows.select(*keep, "fields", F.posexplode("data_types").alias("pos", "t"))
    return vals.select(*keep, "pos", "t", F.get(F.col("fields"), F.col("pos")).alias("field"))


def null_marker_profile(spark: SparkSession, export) -> DataFrame:
    """How each column's missing values are written: ``\\N``, empty field, or absent field."""
    exp = _export(spark, export)
    rows = _file_job_rows(exp)
    values = _per_value(rows, "table_id")
    field = F.col("field")
    counts = values.groupBy("table_id", "pos").agg(
        F.count_if(field == F.lit(NULL_MARKER)).alias("n_backslash_n"),
        F.count_if(field == F.lit("")).alias("n_empty"),
        F.count_if(field.isNull()).alias("n_absent"),
    )
    cols = _lzo_columns(exp)
    out = cols.join(counts, ["table_id", "pos"], "left")
    text_col = F.col("data_type").rlike(r"^(string|varchar\(\d+\)|char\(\d+\))$")
    return out.select(
        "db_name", "table_name", "col_name", _zero("n_backslash_n").alias("n_backslash_n"), _zero("n_empty").alias("n_empty"),
        _zero("n_absent").alias("n_absent"), F.when(text_col, _zero("n_empty")).otherwise(F.lit(0)).cast("bigint").alias("empty_kept_by_table_job"),
    )


def parse_error_summary(spark: SparkSession, export) -> DataFrame:
    """Per column: missing, malformed, and valid-but-non-canonical values under strict typing."""
    exp = _export(spark, export)
    types = [t for t in exp.column_types() if not is_nested(t)]
    rows = _file_job_rows(exp)
    values = _per_value(rows, "table_id")
    field = F.col("field")
    canonical = by_type(F.col("t"), types, lambda tt: canonical_text(tt, field, "lenient"))
    per_value = values.select("table_id", "pos", is_missing(field).alias("missing"),
                              canonical.alias("canonical"), field.alias("raw"))
    # every line gives one row per column, so each column's count is the table's number of lines
    counts = per_value.groupBy("table_id", "pos").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("missing").alias("n_null"),
        F.count_if(~F.col("missing") & F.col("canonical").isNull()).alias("n_malformed"),
        F.count_if(~F.col("missing") & F.col("canonical").isNotNull() & (F.col("canonical") != F.col("raw"))).alias("n_noncanonical"),
    )
    cols = _lzo_columns(exp).where(~F.col("data_type").rlike(r"^(array|map|struct)<"))
    out = cols.join(counts, ["table_id", "pos"], "left")
    return out.select("db_name", "table_name", "col_name", _zero("n_lines").alias("n_lines"), _zero("n_null").alias("n_null"), _zero("n_malformed").alias("n_malformed"), _zero("n_noncanonical").alias("n_noncanonical"))


def quarantine_malformed_lines(spark: SparkSession, export) -> DataFrame:
    """Every value strict typing rejects, and every line with non-empty extra fields."""
    exp = _export(spark, export)
    types = [t for t in exp.column_types() if not is_nested(t)]
    rows = _file_job_rows(exp)
    # one place per column and one more, of no type, for what lies beyond the last column
    places = rows.select("line_id", "table_id", "data_names", "fields", "n_columns",
                         F.posexplode(F.concat("data_types", F.array(F.lit("")))).alias("pos", "t"))
    beyond, field = F.col("t") == F.lit(""), F.get(F.col("fields"), F.col("pos"))
    malformed = ~is_missing(field) & by_type(F.col("t"), types, lambda tt: parse_text(tt, field, "lenient").isNull())
    bad = F.when(beyond, too_many_fields(F.col("fields"), F.col("n_columns"))).otherwise(F.coalesce(malformed, F.lit(False)))
    return places.where(bad).select(
        "line_id", "table_id", F.get(F.col("data_names"), F.col("pos")).alias("col_name"),
        F.when(beyond, "too_many_fields").otherwise("malformed_value").alias("reason"),
        F.when(beyond, first_extra_field(F.col("fields"), F.col("n_columns"))).otherwise(field).alias("bad_value"),
    )


def row_digest(texts: Column) -> Column:
    """32 bytes (SHA-256) for a row's texts. Each text stands behind its length, so NULL differs from ``''`` and ``a, b`` from ``ab``."""
    return F.unhex(F.sha2(F.array_join(F.transform(texts, lambda t: F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-"))), ""), 256))


def duplicate_row_report(spark: SparkSession, export) -> DataFrame:
    """Per LZO table: rows, distinct rows, extra copies, and the largest number of copies.

    Rows are counted by a digest, so that the counts take little memory however wide the tables are.
    """
    exp = _export(spark, export)
    types = exp.column_types()
    rows = _file_job_rows(exp).where(~F.col("has_nested"))
    vals = typed_texts(F.col("fields"), F.col("data_types"), types, "lenient")
    keys = key_texts(F.col("part_values"), F.col("key_types"), types)
    copies = rows.select("table_id", row_digest(F.concat(vals, keys)).alias("row")).groupBy("table_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    per = copies.groupBy("table_id").agg(
        F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"), F.max("copies").alias("max_copies")
    )
    tables = exp.layout.where((F.col("kind") == "lzo") & ~F.col("has_nested")).select("table_id", "db_name", "table_name")
    out = tables.join(per, "table_id", "left")
    return out.select("db_name", "table_name", _zero("n_rows").alias("n_rows"), _zero("n_distinct").alias("n_distinct"),
                      (_zero("n_rows") - _zero("n_distinct")).alias("n_extra"), _zero("max_copies").alias("max_copies"))


# ---------------------------------------------------------------- checksums

def raw_text_checksum(spark: SparkSession, export) -> DataFrame:
    """The file job's untyped checksum per LZO table that has at least one ``.lzo`` file."""
    exp = _export(spark, export)
    rows = _file_job_rows(exp).select("table_id", murmur31(raw_row_string(F.col("fields"))).alias("h"))
    per = rows.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("line_count"), hash_sum(F.col("h"), "murmur31").alias("hash_sum"),
    )
    with_files = exp.file_job_files().select("table_id").distinct()
    out = _names(exp).join(with_files, "table_id", "left_semi").join(per, "table_id", "left")
    return out.select("db_name", "table_name", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
                      F.coalesce("hash_sum", F.lit(0)).cast("bigint").alias("hash_sum"))


def raw_checksum_per_file(spark: SparkSession, export) -> DataFrame:
    """Line count and raw checksum of every file the file job reads."""
    exp = _export(spark, export)
    rows = _file_job_rows(exp).select("file_id", murmur31(raw_row_string(F.col("fields"))).alias("h"))
    per = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("line_count"), hash_sum(F.col("h"), "murmur31").alias("hash_sum"),
    )
    files = exp.file_job_files().select("file_id", "table_id")
    return files.join(per, "file_id", "left").select(
        "file_id", "table_id", F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count"),
        F.coalesce("hash_sum", F.lit(0)).cast("bigint").alias("hash_sum"),
    )


def lossless_text_check(spark: SparkSession, export) -> DataFrame:
    """Tables whose typed rows would re-render differently from their source text."""
    exp = _export(spark, export)
    types = exp.column_types()
    rows = _file_job_rows(exp).where(~F.col("has_nested"))
    raw = raw_row_string(F.col("fields"))
    typed = F.array_join(typed_texts(F.col("fields"), F.col("data_types"), types, "lenient"), ",")
    strings = rows.select("table_id", raw.alias("raw"), typed.alias("typed"))
    hashed = strings.select("*", murmur31(F.col("raw")).alias("raw_h"), murmur31(F.col("typed")).alias("typed_h"))
    per = hashed.groupBy("table_id").agg(
        hash_sum(F.col("raw_h"), "murmur31").alias("raw_sum"),
        hash_sum(F.col("typed_h"), "murmur31").alias("typed_sum"),
        F.count_if(F.col("raw") != F.col("typed")).alias("changed_lines"),
    )
    tables = exp.layout.where((F.col("kind") == "lzo") & ~F.col("has_nested")).select("table_id", "db_name", "table_name")
    out = tables.join(per, "table_id", "left")
    return out.select("db_name", "table_name", _zero("raw_sum").alias("raw_sum"), _zero("typed_sum").alias("typed_sum"),
                      _zero("changed_lines").alias("changed_lines"), (_zero("changed_lines") == 0).alias("lossless"))


def _table_job_rows(exp: WarehouseExport) -> DataFrame:
    return with_layout(exp, exp.table_job_lines())


def _serde_texts(exp: WarehouseExport, rows: DataFrame, nested: bool = True) -> tuple[Column, Column]:
    types = exp.column_types()
    if not nested:
        types = [t for t in types if not is_nested(t)]
    return (typed_texts(F.col("fields"), F.col("data_types"), types, "serde"),
            key_texts(F.col("part_values"), F.col("key_types"), types))


def table_checksum(spark: SparkSession, export) -> DataFrame:
    """Legacy row count and checksum sum of every text table the table job can read."""
    exp = _export(spark, export)
    rows = _table_job_rows(exp).where(~F.col("has_nested"))
    vals, keys = _serde_texts(exp, rows, nested=False)
    hashed = rows.select("table_id", murmur31(F.array_join(F.concat(vals, keys), ",")).alias("h"))
    per = hashed.groupBy("table_id").agg(F.count(F.lit(1)).alias("row_count"), hash_sum(F.col("h"), "murmur31").alias("hash_sum"))
    tables = exp.layout.where(F.col("is_text") & ~F.col("has_nested")).select("table_id", "db_name", "table_name")
    out = tables.join(per, "table_id", "left")
    return out.select("db_name", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                      F.coalesce("hash_sum", F.lit(0)).cast("bigint").alias("hash_sum"))


def xxh64_of_text_array(texts: Column) -> Column:
    """Same hash as ``checksum.xxh64_of_texts`` over an array of canonical texts."""
    return F.xxhash64(F.transform(texts, lambda t: F.struct(t.isNull().alias("n"), t.alias("v"))))


def table_checksum_xxh64(spark: SparkSession, export) -> DataFrame:
    """Row count and exact ``xxh64`` hash sum of every text table, nested columns included."""
    exp = _export(spark, export)
    rows = _table_job_rows(exp)
    vals, keys = _serde_texts(exp, rows)
    h = xxh64_of_text_array(F.concat(vals, keys))
    per = rows.groupBy("table_id").agg(F.count(F.lit(1)).alias("row_count"), hash_sum(h, "xxh64").alias("hash_sum"))
    tables = exp.layout.where(F.col("is_text")).select("table_id", "db_name", "table_name")
    out = tables.join(per, "table_id", "left")
    return out.select("db_name", "table_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                      F.coalesce("hash_sum", F.lit(0).cast("decimal(38,0)")).alias("hash_sum"))


def _per_partition(spark: SparkSession, export, algorithm: str) -> DataFrame:
    exp = _export(spark, export)
    types = exp.column_types()
    nested = algorithm != "murmur31"
    rows = _table_job_rows(exp).where(F.col("n_keys") > 0)
    if not nested:
        rows = rows.where(~F.col("has_nested"))
    vals, keys = _serde_texts(exp, rows, nested=nested)
    row_hash = (murmur31(F.array_join(F.concat(vals, keys), ",")) if algorithm == "murmur31"
                else xxh64_of_text_array(F.concat(vals, keys)))
    data = rows.select("table_id", keys.alias("part_values"), F.lit(1).alias("n"), row_hash.alias("h"))
    lay = exp.layout.where(F.col("is_text") & (F.col("n_keys") > 0))
    if not nested:
        lay = lay.where(~F.col("has_nested"))
    registered = exp.partitions.join(lay.select("table_id", "key_types"), "table_id").select(
        "table_id",
        key_texts(
            F.transform("part_values", lambda v: F.when(v != F.lit("__HIVE_DEFAULT_PARTITION__"), v)),
            F.col("key_types"), types,
        ).alias("part_values"),
        F.lit(0).alias("n"), F.lit(None).cast(data.schema["h"].dataType).alias("h"),
    )
    per = data.unionByName(registered).groupBy("table_id", "part_values").agg(
        F.sum("n").cast("bigint").alias("row_count"), hash_sum(F.col("h"), algorithm).alias("hash_sum")
    )
    return per.join(_names(exp), "table_id").select("db_name", "table_name", "part_values", "row_count", "hash_sum")


def checksum_per_partition(spark: SparkSession, export) -> DataFrame:
    """Row count and legacy checksum per registered partition of each partitioned text table.

    Registered partitions without rows are listed with 0 and 0; partition values are
    the typed values as text, NULL kept. The sums over a table's partitions equal its
    ``table_checksum``.
    """
    return _per_partition(spark, export, "murmur31")


def checksum_per_partition_xxh64(spark: SparkSession, export) -> DataFrame:
    """As ``checksum_per_partition`` with the strong hash (``decimal(38,0)`` sums).

    Localizes a failed default verification to partitions; its sums over a table's
    partitions equal that table's ``table_checksum_xxh64``. Nested columns included.
    """
    return _per_partition(spark, export, "xxh64")


# ---------------------------------------------------------------- one table's rows

def table_columns(exp: WarehouseExport, qualified: str) -> list[ColumnDef]:
    """Declared columns of one table, in position order (partition keys last)."""
    tid = exp.table_id(qualified)
    rows = exp.columns.where(F.col("table_id") == tid).orderBy("position").collect()
    cols = [ColumnDef(r["col_name"], r["data_type"], r["col_comment"], bool(r["is_partition"])) for r in rows]
    return [c for c in cols if not c.is_partition] + [c for c in cols if c.is_partition]


def _table_delimiter(exp: WarehouseExport, qualified: str) -> str:
    tid = exp.table_id(qualified)
    return exp.tables.where(F.col("table_id") == tid).select("delimiter").first()[0]


def typed_lines(exp: WarehouseExport, qualified: str, mode: str, rule: str = "file", keep=("line_id",)) -> DataFrame:
    """One table's lines typed by its catalog schema (``rule``: ``file`` or ``table`` job files)."""
    tid = exp.table_id(qualified)
    cols = table_columns(exp, qualified)
    delim = _table_delimiter(exp, qualified)
    lines = (exp.file_job_lines(("lzo", "text")) if rule == "file" else exp.table_job_lines()).where(F.col("table_id") == tid)
    split = lines.select(*keep, split_literal(F.col("line"), delim).alias("__fields"), "part_values")
    return apply_table_schema(split, cols, fields="__fields", part_values="part_values", mode=mode, keep=keep)


def table_rows(spark: SparkSession, export, qualified: str) -> DataFrame:
    """The rows the table job reads for one catalog table, computed from the export."""
    return typed_lines(_export(spark, export), qualified, "serde", rule="table", keep=())


def apply_table_schema_query(spark: SparkSession, export, table: str = "weblogs.web_hits") -> DataFrame:
    """Strict file-job typing of one table's lines (fails on a malformed value)."""
    return typed_lines(_export(spark, export), table, "strict", keep=())


def apply_table_schema_lenient_query(spark: SparkSession, export, table: str = "ops.meter_reads") -> DataFrame:
    """Lenient file-job typing: malformed values become NULL, extra fields are ignored."""
    return typed_lines(_export(spark, export), table, "lenient", keep=())


def row_checksum_query(spark: SparkSession, export, table: str = "weblogs.web_hits") -> DataFrame:
    """Legacy per-row checksum of one table's strictly typed lines, by ``line_id``."""
    typed = typed_lines(_export(spark, export), table, "strict")
    cols = [c for c in typed.columns if c != "line_id"]
    return typed.select("line_id", murmur31(row_string(typed, cols)).alias("checksum"))


def row_checksum_xxh64_query(spark: SparkSession, export, table: str = "weblogs.web_hits") -> DataFrame:
    """Strong per-row hash (null flags and field boundaries) of one table's typed lines."""
    typed = typed_lines(_export(spark, export), table, "strict")
    cols = [c for c in typed.columns if c != "line_id"]
    return typed.select("line_id", xxh64_row_hash(typed, cols).alias("checksum"))


def preview_table(df: DataFrame, n: int = 10, order_by=None) -> DataFrame:
    """The first ``n`` rows in a repeatable order: ``order_by`` first, then every other column.

    Ascending with NULLs last in each column. Spark plans this as a top-k
    (``TakeOrderedAndProject``): each task keeps ``n`` rows, so no full sort.
    Without ``order_by`` the rows are any ``n`` rows.
    """
    if order_by is None:
        return df.limit(n)
    first = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in df.columns if c not in first]
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_last() for c in first + rest]).limit(n)


def preview_table_query(spark: SparkSession, export, table: str = "ops.sensor_samples", n: int = 10,
                        order_by: str = "sample_seq") -> DataFrame:
    """Preview of a table's rows, ordered by ``order_by`` then all other columns."""
    return preview_table(table_rows(spark, export, table), n, order_by)
