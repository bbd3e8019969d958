"""Staging and data-quality classification of raw invoice lines.

A batch of raw lines is cleaned (outer white space removed, blank = NULL), fingerprinted and stamped
(``stage_lines``), then every row gets at most one reject reason (``classify_lines``), first match wins:

1. ``TYPE_ERROR``   a non-NULL field that fails strict parsing;
2. ``DUPLICATE``    among the remaining rows, a repeat of the same eight cleaned fields; the copy with
                    the least (source_file, row_seq) is kept;
3. ``BAD_QUANTITY`` quantity NULL, or at most 0 on a sale;
4. ``BAD_PRICE``    unit price NULL or at most 0.

Rows without a reason are valid lines: placeholders fill blank description and country, and the line
total is the exact product of price and quantity.

Scale notes. Parsing and the rules are row-local projections. Duplicate detection neither sorts nor moves all
rows: only an 8-byte hash of each row is shuffled to find the values that occur more than once. They mark bits of
a small broadcast table of fixed greatest size, and only rows whose bit is set are compared by their full fingerprint.
Their groups are aggregated map-side first and written, so their real size decides on a broadcast; if they are too
large for one, adaptive execution splits hot fingerprints over several tasks. All other rows stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.text import (
    clean_text,
    is_cancellation_invoice,
    parse_customer,
    parse_invoice_time,
    parse_price,
    parse_quantity,
    row_fingerprint,
)
from tillstar.session import written

TYPED_FIELDS = {
    "quantity": parse_quantity,
    "unit_price": parse_price,
    "invoice_date": parse_invoice_time,
    "customer_id": parse_customer,
}
TYPED_NAMES = {"quantity": "qty", "unit_price": "price", "invoice_date": "ts", "customer_id": "cust"}


def spread_input(raw: DataFrame, keys: list[str] = sales.POSITION) -> DataFrame:
    """Deal the rows out by their position, so that cleaning and parsing use all tasks.

    A delivery often arrives as one file with one row group, which a single task would read and parse. One in
    at least half as many files as there are cores keeps most of them busy as it is, and its rows stay where they are.
    """
    if raw.isStreaming or 2 * len(raw.inputFiles()) >= raw.sparkSession.sparkContext.defaultParallelism:
        return raw
    return raw.repartition(*keys)


def clean_lines(raw: DataFrame, fields: list[str] = sales.RAW_FIELDS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Keep the position and the raw fields, each cleaned."""
    return raw.select(*sales.POSITION, *[clean_text(F.col(c)).alias(c) for c in fields], *extra)


def stage_lines(raw: DataFrame, batch_id: str, loaded_at, row_ids: bool = False) -> DataFrame:
    """Staging rows: cleaned text, fingerprint, batch id and load time; one row per input row.

    With ``row_ids`` an internal ``_rowid`` is taken from the input before anything moves rows
    between partitions, so it is the same on every recomputation of a file scan; classification uses
    it only to keep exactly one of several identical re-reads of the same sheet row.
    """
    if row_ids:
        raw = raw.withColumn("_rowid", F.monotonically_increasing_id())
    cleaned = clean_lines(spread_input(raw), extra=("_rowid",) if row_ids else ())
    return cleaned.select(
        F.lit(batch_id).cast("string").alias("batch_id"),
        *sales.POSITION,
        *sales.RAW_FIELDS,
        row_fingerprint(sales.RAW_FIELDS).alias("row_hash"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        *(["_rowid"] if row_ids else []),
    )


def with_parsed(staged: DataFrame) -> DataFrame:
    """Add strictly parsed copies of the typed fields, the type-error flag and its detail."""
    cols = {TYPED_NAMES[c]: fn(F.col(c)) for c, fn in TYPED_FIELDS.items()}
    out = staged.withColumns(cols)
    failures = [
        F.when(F.col(c).isNotNull() & F.col(TYPED_NAMES[c]).isNull(), F.concat(F.lit(f"{c} not parsable: "), F.col(c)))
        for c in TYPED_FIELDS
    ]
    detail = F.concat_ws("; ", *failures)
    return out.withColumns(
        {
            "type_error": F.nullif(detail, F.lit("")).isNotNull(),
            "type_detail": F.nullif(detail, F.lit("")),
            "is_cancel": is_cancellation_invoice(F.col("invoice_no")),
        }
    )


def rule_reason(qty: Column, price: Column, is_cancel: Column) -> Column:
    """Business rules, first match wins: quantity, then price."""
    return F.when(qty.isNull() | (~is_cancel & (qty <= 0)), F.lit(sales.BAD_QUANTITY)).when(
        price.isNull() | (price <= 0), F.lit(sales.BAD_PRICE)
    )


def rule_detail(qty: Column, price: Column, is_cancel: Column) -> Column:
    return F.when(qty.isNull(), F.lit("quantity is NULL")).when(
        ~is_cancel & (qty <= 0), F.concat(F.lit("sale quantity not positive: "), qty.cast("string"))
    ).when(price.isNull(), F.lit("unit_price is NULL")).when(
        price <= 0, F.concat(F.lit("unit_price not positive: "), price.cast("string"))
    )


def _position() -> Column:
    return F.struct(F.col("source_file"), F.col("row_seq"), F.col("_rowid"))


#: Cells of 64 bits that tell rows with possible copies from all others; 40 MB in memory when all are in use.
COPY_CELLS = 1 << 20


def mark_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_again``: true for every row whose ``keys`` occur in another row too, and by chance for a few others.

    Only an 8-byte hash of each key is moved to find them. Equal keys have equal hashes, so no repeat is missed.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    cell = F.pmod("_hash", F.lit(COPY_CELLS)).alias("_cell")
    bit = F.expr("cast(shiftrightunsigned(_hash, 58) as int)")
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(cell, bit.alias("_bit"))
    cells = repeated.groupBy("_cell").agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    marked = hashed.withColumn("_cell", cell).join(F.broadcast(written(cells, "copy-cells")), "_cell", "left")
    return marked.withColumn("_again", F.coalesce(F.getbit("_bits", bit), F.lit(0)) == 1).drop("_hash", "_cell", "_bits")


def possible_repeats(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows whose ``keys`` may occur more than once; to compare only these moves far less than to compare all."""
    return mark_repeats(rows, keys).where("_again").drop("_again")


def split_copies(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have copies in the batch, written once, and the rows that certainly have none."""
    marked = mark_repeats(staged, sales.RAW_FIELDS)
    # 32 bytes instead of 64 characters wherever rows move.
    copies = marked.where("_again").withColumn("_key", F.unhex("row_hash")).select("_key", *[c for c in staged.columns if c != "row_hash"])
    return written(copies, "possible-copies"), marked.where("not _again").select(*staged.columns)


def classify_staged(staged: DataFrame) -> DataFrame:
    """Give every staged row its reason (NULL when valid), detail and typed values.

    Input: staging rows (cleaned text and ``row_hash``), read from files or carrying ``_rowid`` from
    :func:`stage_lines`. Output: one row per input row with the staging columns plus
    ``qty, price, ts, cust, is_cancel, reason, detail, line_total``.

    Plan: among the rows that may have copies, one aggregate over the fingerprints of those without type errors gives
    the repeated groups with their least (source_file, row_seq, row id); it is written, and these rows are joined to it.
    """
    if "_rowid" not in staged.columns:
        staged = staged.withColumn("_rowid", F.monotonically_increasing_id())
    copies, others = split_copies(staged)
    repeated = (
        with_parsed(copies).where(~F.col("type_error")).groupBy("_key")
        .agg(F.count(F.lit(1)).alias("_copies"), F.min(_position()).alias("_kept"))
        .where(F.col("_copies") > 1)
        .drop("_copies")
    )
    compared = copies.join(written(repeated, "repeated-lines"), "_key", "left").withColumn("row_hash", F.lower(F.hex("_key"))).drop("_key")
    joined = with_parsed(others.unionByName(compared, allowMissingColumns=True))
    in_group = ~F.col("type_error") & F.col("_kept").isNotNull()
    duplicate = in_group & (_position() != F.col("_kept"))

    qty, price, cancel = F.col("qty"), F.col("price"), F.col("is_cancel")
    reason = (
        F.when(F.col("type_error"), F.lit(sales.TYPE_ERROR))
        .when(duplicate, F.lit(sales.DUPLICATE))
        .otherwise(rule_reason(qty, price, cancel))
    )
    dup_detail = F.concat(
        F.lit("duplicate of "), F.col("_kept.source_file"), F.lit(" row "), F.col("_kept.row_seq").cast("string")
    )
    detail = (
        F.when(F.col("type_error"), F.col("type_detail"))
        .when(duplicate, dup_detail)
        .otherwise(rule_detail(qty, price, cancel))
    )
    out = joined.withColumns({"reason": reason, "detail": detail})
    valid = F.col("reason").isNull()
    return out.withColumn(
        "line_total", F.when(valid, (price * qty).try_cast("decimal(20,4)"))
    ).drop("_kept", "type_error", "type_detail", "_rowid")


CLASSIFIED_COLUMNS = [
    "source_file", "row_seq", "invoice_no", "stock_code", "description", "quantity", "invoice_date",
    "unit_price", "customer_id", "country", "is_cancellation", "line_total", "reason",
]


def typed_view(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Contract view of classified rows: typed values on valid rows (NULL on rejects), placeholders."""
    valid = F.col("reason").isNull()
    return classified.select(
        *extra,
        "source_file",
        "row_seq",
        "invoice_no",
        "stock_code",
        F.when(valid, F.coalesce("description", F.lit(sales.NO_DESCRIPTION))).otherwise(F.col("description")).alias("description"),
        F.when(valid, F.col("qty")).cast("int").alias("quantity"),
        F.when(valid, F.col("ts")).cast("timestamp_ntz").alias("invoice_date"),
        F.when(valid, F.col("price")).cast("decimal(18,4)").alias("unit_price"),
        F.when(valid, F.col("cust")).cast("bigint").alias("customer_id"),
        F.when(valid, F.coalesce("country", F.lit(sales.UNKNOWN_COUNTRY))).otherwise(F.col("country")).alias("country"),
        F.when(valid, F.col("is_cancel")).alias("is_cancellation"),
        F.col("line_total").cast("decimal(20,4)").alias("line_total"),
        "reason",
    )


def classify_lines(raw: DataFrame) -> DataFrame:
    """Classify raw lines: typed valid lines and rejects with exactly one reason each."""
    staged = stage_lines(raw, "", None, row_ids=True)
    return typed_view(classify_staged(staged))


def valid_lines(classified: DataFrame, batch_id: str, processed_at) -> DataFrame:
    """Valid typed lines of a classified batch, as stored in the valid-lines table."""
    return (
        typed_view(classified, extra=("row_hash",))
        .where(F.col("reason").isNull())
        .drop("reason")
        .withColumns(
            {
                "batch_id": F.lit(batch_id),
                "processed_at": F.lit(processed_at).cast("timestamp"),
            }
        )
    )


def quarantine_rows(classified: DataFrame, batch_id: str, rejected_at) -> DataFrame:
    """Rejected rows in quarantine shape: cleaned raw text (no placeholders), reason and detail.

    ``reject_id`` is left NULL; the warehouse assigns it when the rows are appended.
    """
    return classified.where(F.col("reason").isNotNull()).select(
        F.lit(None).cast("bigint").alias("reject_id"),
        F.lit(batch_id).alias("batch_id"),
        *sales.POSITION,
        *sales.RAW_FIELDS,
        "reason",
        "detail",
        F.lit(rejected_at).cast("timestamp").alias("rejected_at"),
    )


def count_source_rows(staged: DataFrame) -> DataFrame:
    """Rows read per batch; no row for empty input."""
    return staged.groupBy("batch_id").agg(F.count(F.lit(1)).alias("source_rows"))


# ---------------------------------------------------------------------------------------------
# Landing-batch reports


def profile_source(raw: DataFrame) -> DataFrame:
    """One-row profile of a raw batch before any rule (parsed values only where they parse)."""
    parsed = with_parsed(stage_lines(raw, "", None))
    qty, price, cancel = F.col("qty"), F.col("price"), F.col("is_cancel")
    agg = parsed.agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.min("ts").alias("first_invoice_at"),
        F.max("ts").alias("last_invoice_at"),
        F.count_if(F.col("customer_id").isNull()).alias("null_customers"),
        F.count_if(F.col("description").isNull()).alias("null_descriptions"),
        F.count_if(cancel).alias("cancellation_rows"),
        F.count_if(qty <= 0).alias("qty_nonpositive"),
        F.count_if((qty <= 0) & ~cancel).alias("qty_nonpositive_sales"),
        F.count_if(price == 0).alias("price_zero"),
        F.count_if(price < 0).alias("price_negative"),
        F.count_if(price <= 0).alias("price_nonpositive"),
        F.count_distinct("row_hash").alias("rows_after_dedup"),
    )
    return agg.select(
        "source_rows",
        F.col("first_invoice_at").cast("timestamp_ntz").alias("first_invoice_at"),
        F.col("last_invoice_at").cast("timestamp_ntz").alias("last_invoice_at"),
        "null_customers",
        "null_descriptions",
        "cancellation_rows",
        "qty_nonpositive",
        "qty_nonpositive_sales",
        "price_zero",
        "price_negative",
        "price_nonpositive",
        (F.col("source_rows") - F.col("rows_after_dedup")).alias("duplicate_surplus"),
        "rows_after_dedup",
    )


def _reason_counts(classified: DataFrame) -> list[Column]:
    r = F.col("reason")
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(r == sales.TYPE_ERROR).alias("type_errors"),
        F.count_if(r == sales.DUPLICATE).alias("duplicates"),
        F.count_if(r == sales.BAD_QUANTITY).alias("bad_quantity"),
        F.count_if(r == sales.BAD_PRICE).alias("bad_price"),
        F.count_if(r.isNull()).alias("valid"),
    ]


def quality_waterfall(classified: DataFrame) -> DataFrame:
    """Source rows split into reasons and valid rows, with shares and the quantity/price overlap."""
    from tillstar.functions.money import percent

    r = F.col("reason")
    agg = classified.agg(
        *_reason_counts(classified),
        F.count_if(r.isNotNull()).alias("rejected"),
        F.count_if((r == sales.BAD_QUANTITY) & (F.col("price").isNull() | (F.col("price") <= 0))).alias("overlap"),
    )
    steps = [
        (10, "source_rows", "row_count"),
        (20, "type_error", "type_errors"),
        (30, "duplicate", "duplicates"),
        (40, "bad_quantity", "bad_quantity"),
        (50, "bad_price", "bad_price"),
        (60, "rejected", "rejected"),
        (70, "valid", "valid"),
        (80, "quantity_and_price", "overlap"),
    ]
    stack = "stack({n}, {rows}) as (position, step, row_count)".format(
        n=len(steps), rows=", ".join(f"{p}, '{s}', {c}" for p, s, c in steps)
    )
    return agg.select(F.col("row_count").alias("source_total"), F.expr(stack)).select(
        F.col("position").cast("int"),
        "step",
        F.col("row_count").cast("bigint"),
        percent(F.col("row_count"), F.col("source_total")).alias("pct"),
    )


def rejects_by_source_file(classified: DataFrame) -> DataFrame:
    """Per landing file: rows read, rejects per reason and valid rows (a duplicate counts for the
    file of the rejected copy)."""
    return classified.groupBy("source_file").agg(*_reason_counts(classified))


def duplicate_crosscheck(classified: DataFrame) -> DataFrame:
    """Fingerprint-group surplus against rows rejected as duplicates, in one pass over the rows."""
    groups = classified.groupBy("row_hash").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("reason") == sales.DUPLICATE).alias("d")
    )
    return groups.agg(
        F.count_if(F.col("n") > 1).alias("repeated_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("duplicates"),
    ).withColumn("difference", F.col("surplus") - F.col("duplicates"))


def top_duplicate_groups(staged: DataFrame, k: int = 10) -> DataFrame:
    """The k most repeated fingerprints with the kept copy (least position); ties by kept copy."""
    groups = (
        staged.groupBy("row_hash")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(F.struct("source_file", "row_seq", "invoice_no", "stock_code")).alias("kept"),
        )
        .where(F.col("copies") >= 2)
    )
    return (
        groups.select(
            "row_hash",
            "copies",
            F.col("kept.source_file").alias("kept_source_file"),
            F.col("kept.row_seq").alias("kept_row_seq"),
            F.col("kept.invoice_no").alias("invoice_no"),
            F.col("kept.stock_code").alias("stock_code"),
        )
        .orderBy(F.desc("copies"), F.asc("kept_source_file"), F.asc("kept_row_seq"))
        .limit(k)
    )


# Reference SQL (DuckDB dialect) for the classification of the ``invoice_lines`` table, used by the
# tests as an independent statement of the rules: trim, strict shape checks before casts, dedup by
# window over the eight fields, then the two business rules.
# Every raw line with its cleaned fields, parsed values (qty, price, ts, cust, is_cancel), type_error flag
# and reason, in DuckDB SQL; the reports below build on it.
REASONED_LINES_SQL = r"""
WITH cleaned AS (
  SELECT source_file, row_seq,
    NULLIF(trim(invoice_no,   chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS invoice_no,
    NULLIF(trim(stock_code,   chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS stock_code,
    NULLIF(trim(description,  chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS description,
    NULLIF(trim(quantity,     chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS quantity,
    NULLIF(trim(invoice_date, chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS invoice_date,
    NULLIF(trim(unit_price,   chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS unit_price,
    NULLIF(trim(customer_id,  chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS customer_id,
    NULLIF(trim(country,      chr(32)||chr(9)||chr(10)||chr(13)||chr(12)||chr(11)), '') AS country
  FROM invoice_lines
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(quantity, '[+-]?[0-9]+') THEN TRY_CAST(quantity AS INTEGER) END AS qty,
    CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(18,4)) END AS price,
    CASE WHEN regexp_full_match(invoice_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
         THEN TRY_CAST(invoice_date AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(customer_id, '[0-9]+') THEN TRY_CAST(customer_id AS BIGINT) END AS cust,
    COALESCE(upper(left(invoice_no, 1)) = 'C', false) AS is_cancel
  FROM cleaned
), flagged AS (
  SELECT *,
    (quantity IS NOT NULL AND qty IS NULL) OR (unit_price IS NOT NULL AND price IS NULL)
    OR (invoice_date IS NOT NULL AND ts IS NULL) OR (customer_id IS NOT NULL AND cust IS NULL) AS type_error
  FROM parsed
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY type_error, invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
      ORDER BY source_file, row_seq) AS rn
  FROM flagged
), reasoned AS (
  SELECT *, CASE
      WHEN type_error THEN 'TYPE_ERROR'
      WHEN rn > 1 THEN 'DUPLICATE'
      WHEN qty IS NULL OR (NOT is_cancel AND qty <= 0) THEN 'BAD_QUANTITY'
      WHEN price IS NULL OR price <= 0 THEN 'BAD_PRICE'
    END AS reason
  FROM ranked
)
SELECT * FROM reasoned
"""

CLASSIFIED_LINES_SQL = """
SELECT source_file, row_seq, invoice_no, stock_code,
  CASE WHEN reason IS NULL THEN COALESCE(description, 'NO_DESCRIPTION') ELSE description END AS description,
  CASE WHEN reason IS NULL THEN qty END AS quantity,
  CASE WHEN reason IS NULL THEN ts END AS invoice_date,
  CASE WHEN reason IS NULL THEN price END AS unit_price,
  CASE WHEN reason IS NULL THEN cust END AS customer_id,
  CASE WHEN reason IS NULL THEN COALESCE(country, 'UNKNOWN') ELSE country END AS country,
  CASE WHEN reason IS NULL THEN is_cancel END AS is_cancellation,
  CASE WHEN reason IS NULL THEN TRY_CAST(CAST(price AS DECIMAL(38,4)) * qty AS DECIMAL(20,4)) END AS line_total,
  reason
FROM ({REASONED_LINES_SQL}) r
"""
CLASSIFIED_LINES_SQL = CLASSIFIED_LINES_SQL.format(REASONED_LINES_SQL=REASONED_LINES_SQL)



# Reports over the classified lines, DuckDB SQL.

REJECTS_BY_SOURCE_FILE_SQL = f"""
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS row_count,
  CAST(COUNT(*) FILTER (WHERE reason = 'TYPE_ERROR') AS BIGINT) AS type_errors,
  CAST(COUNT(*) FILTER (WHERE reason = 'DUPLICATE') AS BIGINT) AS duplicates,
  CAST(COUNT(*) FILTER (WHERE reason = 'BAD_QUANTITY') AS BIGINT) AS bad_quantity,
  CAST(COUNT(*) FILTER (WHERE reason = 'BAD_PRICE') AS BIGINT) AS bad_price,
  CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS valid
FROM ({REASONED_LINES_SQL}) r GROUP BY source_file
"""

QUALITY_WATERFALL_SQL = f"""
WITH c AS (
  SELECT COUNT(*) AS src, COUNT(*) FILTER (WHERE reason = 'TYPE_ERROR') AS te,
    COUNT(*) FILTER (WHERE reason = 'DUPLICATE') AS dup, COUNT(*) FILTER (WHERE reason = 'BAD_QUANTITY') AS bq,
    COUNT(*) FILTER (WHERE reason = 'BAD_PRICE') AS bp, COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rej,
    COUNT(*) FILTER (WHERE reason IS NULL) AS ok,
    COUNT(*) FILTER (WHERE reason = 'BAD_QUANTITY' AND (price IS NULL OR price <= 0)) AS qp
  FROM ({REASONED_LINES_SQL}) r
), s AS (
  SELECT 10 AS position, 'source_rows' AS step, src AS n, src FROM c
  UNION ALL SELECT 20, 'type_error', te, src FROM c
  UNION ALL SELECT 30, 'duplicate', dup, src FROM c
  UNION ALL SELECT 40, 'bad_quantity', bq, src FROM c
  UNION ALL SELECT 50, 'bad_price', bp, src FROM c
  UNION ALL SELECT 60, 'rejected', rej, src FROM c
  UNION ALL SELECT 70, 'valid', ok, src FROM c
  UNION ALL SELECT 80, 'quantity_and_price', qp, src FROM c
)
SELECT CAST(position AS INTEGER) AS position, step, CAST(n AS BIGINT) AS row_count,
  CAST(CASE WHEN src = 0 THEN 0 ELSE CAST((2 * n * 1000000 + src) // (2 * src) AS DECIMAL(18,0)) * 0.0001 END
    AS DECIMAL(9,4)) AS pct
FROM s
"""

PROFILE_SOURCE_SQL = f"""
WITH r AS ({REASONED_LINES_SQL}), d AS (
  SELECT COUNT(*) AS n FROM (
    SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country FROM r
  ) t
)
SELECT CAST(COUNT(*) AS BIGINT) AS source_rows, MIN(ts) AS first_invoice_at, MAX(ts) AS last_invoice_at,
  CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customers,
  CAST(COUNT(*) FILTER (WHERE description IS NULL) AS BIGINT) AS null_descriptions,
  CAST(COUNT(*) FILTER (WHERE is_cancel) AS BIGINT) AS cancellation_rows,
  CAST(COUNT(*) FILTER (WHERE qty <= 0) AS BIGINT) AS qty_nonpositive,
  CAST(COUNT(*) FILTER (WHERE qty <= 0 AND NOT is_cancel) AS BIGINT) AS qty_nonpositive_sales,
  CAST(COUNT(*) FILTER (WHERE price = 0) AS BIGINT) AS price_zero,
  CAST(COUNT(*) FILTER (WHERE price < 0) AS BIGINT) AS price_negative,
  CAST(COUNT(*) FILTER (WHERE price <= 0) AS BIGINT) AS price_nonpositive,
  CAST(COUNT(*) - MIN(d.n) AS BIGINT) AS duplicate_surplus, CAST(MIN(d.n) AS BIGINT) AS rows_after_dedup
FROM r, d
"""

DUPLICATE_CROSSCHECK_SQL = f"""
WITH r AS ({REASONED_LINES_SQL}), g AS (
  SELECT COUNT(*) AS n FROM r
  GROUP BY invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country
  HAVING COUNT(*) > 1
), t AS (
  SELECT (SELECT COUNT(*) FROM g) AS groups, (SELECT COALESCE(SUM(n - 1), 0) FROM g) AS surplus,
    (SELECT COUNT(*) FROM r WHERE reason = 'DUPLICATE') AS dups
)
SELECT CAST(groups AS BIGINT) AS repeated_groups, CAST(surplus AS BIGINT) AS surplus, CAST(dups AS BIGINT) AS duplicates,
  CAST(surplus - dups AS BIGINT) AS difference
FROM t
"""

TOP_DUPLICATE_GROUPS_SQL = f"""
WITH h AS (
  SELECT sha256(to_json([invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
      country]::VARCHAR[])) AS row_hash, source_file, row_seq, invoice_no, stock_code
  FROM ({REASONED_LINES_SQL}) r
), g AS (
  SELECT *, COUNT(*) OVER (PARTITION BY row_hash) AS copies,
    ROW_NUMBER() OVER (PARTITION BY row_hash ORDER BY source_file, row_seq) AS rn
  FROM h
)
SELECT row_hash, CAST(copies AS BIGINT) AS copies, source_file AS kept_source_file, row_seq AS kept_row_seq,
  invoice_no, stock_code
FROM g WHERE rn = 1 AND copies >= 2
ORDER BY copies DESC, kept_source_file, kept_row_seq LIMIT 10
"""

# Rows per outcome of the classification (reason NULL for valid lines); outcomes without rows are absent.
OUTCOME_COUNTS_SQL = f"""
SELECT reason, CAST(COUNT(*) AS BIGINT) AS row_count FROM ({REASONED_LINES_SQL}) r GROUP BY reason
"""
