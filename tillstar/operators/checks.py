"""Reconciliation and constraint checks of the warehouse.

Each check returns a small DataFrame; nothing raises here. The load calls ``constraint_violations`` on
the rows it is about to publish and fails the run when any count is positive.

Every check is one aggregate per table (conditional counts), a ``groupBy`` on the key for uniqueness,
or an anti-join for referential integrity, so the fact is scanned a fixed number of times whatever its
size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar import sales
from tillstar.functions.text import is_cancellation_invoice
from tillstar.operators.quality import possible_repeats


def _stack(df: DataFrame, pairs: list[tuple[str, str]], name_col: str, value_col: str) -> DataFrame:
    expr = "stack({n}, {rows}) as ({a}, {b})".format(
        n=len(pairs), rows=", ".join(f"'{name}', {col}" for name, col in pairs), a=name_col, b=value_col
    )
    return df.select(F.expr(expr))


def key_repeats(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row: keys occurring more than once, and the rows carrying them (NULLs compare equal)."""
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return g.agg(
        F.count(F.lit(1)).alias("duplicated_keys"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_in_repeats"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("surplus_rows"),
    )


def fact_key_duplicates(facts: DataFrame) -> DataFrame:
    return key_repeats(facts, sales.FACT_KEY).select("duplicated_keys", "surplus_rows")


def dimension_key_duplicates(products: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    parts = [
        key_repeats(products, ["stock_code"]).select(F.lit("product").alias("dimension"), "duplicated_keys"),
        key_repeats(countries, ["country"]).select(F.lit("country").alias("dimension"), "duplicated_keys"),
        key_repeats(dates, ["day_date"]).select(F.lit("date").alias("dimension"), "duplicated_keys"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _member_flags(facts: DataFrame, products: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    """Facts with one boolean per dimension telling whether its member exists."""
    p = products.select("product_sk").distinct().withColumn("_has_p", F.lit(True))
    c = countries.select("country_sk").distinct().withColumn("_has_c", F.lit(True))
    d = dates.select("date_sk").distinct().withColumn("_has_d", F.lit(True))
    return facts.join(p, "product_sk", "left").join(c, "country_sk", "left").join(d, "date_sk", "left")


def orphan_facts(facts: DataFrame, products: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    f = _member_flags(facts.select("product_sk", "country_sk", "date_sk"), products, countries, dates)
    mp, mc, md = F.col("_has_p").isNull(), F.col("_has_c").isNull(), F.col("_has_d").isNull()
    return f.agg(
        F.count_if(mp).alias("missing_product"),
        F.count_if(mc).alias("missing_country"),
        F.count_if(md).alias("missing_date"),
        F.count_if(mp | mc | md).alias("any_missing"),
    )


def _rule_flags() -> dict[str, Column]:
    exact_total = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return {
        "bad_price": F.col("unit_price") <= 0,
        "bad_sale_quantity": ~F.col("is_cancellation") & (F.col("quantity") <= 0),
        "flag_mismatch": F.col("is_cancellation") != is_cancellation_invoice(F.col("invoice_no")),
        "total_mismatch": ~F.col("line_total").eqNullSafe(exact_total),
    }


def rule_violations(facts: DataFrame) -> DataFrame:
    return facts.agg(*[F.count_if(c).alias(n) for n, c in _rule_flags().items()])


def idempotency_gap(facts: DataFrame) -> DataFrame:
    """Fact rows against distinct natural keys (a key with a NULL still counts), in one pass.

    Rows are counted per key (partial aggregation absorbs repeated keys map-side); the key groups
    then give both the number of rows and the number of distinct keys.
    """
    per_key = facts.groupBy(*sales.FACT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("fact_rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
    ).withColumn("gap", F.col("fact_rows") - F.col("distinct_keys"))


CONSTRAINTS = [
    "fact_not_null", "fact_pk", "fact_natural_key", "invoice_no_length", "stock_code_length",
    "batch_id_length", "fk_product", "fk_country", "fk_date", "row_seq_positive", "price_positive",
    "sale_quantity_positive", "product_code_unique", "country_unique", "date_unique", "date_ranges",
]


def constraint_violations(
    facts: DataFrame, products: DataFrame, countries: DataFrame, dates: DataFrame
) -> DataFrame:
    """Rows breaking each declared constraint; every constraint has a row."""
    not_null = [c for c in sales.FACT_COLUMNS if c != "customer_id" and c in facts.columns]
    any_null = F.lit(False)
    for c in not_null:
        any_null = any_null | F.col(c).isNull()
    row_level = facts.agg(
        F.count_if(any_null).alias("fact_not_null"),
        *[F.count_if(F.length(c) > n).alias(f"{c}_length") for c, n in sales.MAX_LENGTHS.items()],
        F.count_if(F.col("row_seq") <= 0).alias("row_seq_positive"),
        F.count_if(F.col("unit_price") <= 0).alias("price_positive"),
        F.count_if(~F.col("is_cancellation") & (F.col("quantity") <= 0)).alias("sale_quantity_positive"),
    )
    flags = _member_flags(facts.select("product_sk", "country_sk", "date_sk"), products, countries, dates)
    fk = flags.agg(
        F.count_if(F.col("_has_p").isNull()).alias("fk_product"),
        F.count_if(F.col("_has_c").isNull()).alias("fk_country"),
        F.count_if(F.col("_has_d").isNull()).alias("fk_date"),
    )
    date_ranges = dates.agg(
        F.count_if(
            ~F.col("day").between(1, 31) | ~F.col("month").between(1, 12) | ~F.col("quarter").between(1, 4)
        ).alias("date_ranges")
    )
    # Each part is one row of counts; as (constraint_name, violations) rows they stack with a union.
    parts = [
        _stack(row_level, [(c, c) for c in row_level.columns], "constraint_name", "violations"),
        _stack(fk, [(c, c) for c in fk.columns], "constraint_name", "violations"),
        _stack(date_ranges, [("date_ranges", "date_ranges")], "constraint_name", "violations"),
    ]
    for name, df, keys in [
        ("fact_pk", facts, ["sale_sk"]),
        ("fact_natural_key", facts, sales.FACT_KEY),
        ("product_code_unique", products, ["stock_code"]),
        ("country_unique", countries, ["country"]),
        ("date_unique", dates, ["day_date"]),
    ]:
        parts.append(key_repeats(df, keys).select(F.lit(name).alias("constraint_name"), F.col("rows_in_repeats").alias("violations")))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.select("constraint_name", F.col("violations").cast("bigint"))


def _repeated(df: DataFrame, name: str, row_key: str, keys: list[str]) -> DataFrame:
    """Rows whose key occurs in another row. A key with a NULL equals nothing."""
    known = df.dropna(subset=keys)
    again = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    if keys == [row_key]:
        found = again.select(F.col(row_key).alias("row_key"), "rows")
    else:
        found = known.select(row_key, *keys).join(again, keys).select(F.col(row_key).alias("row_key"), F.lit(1).alias("rows"))
    return found.select(F.lit(name).alias("constraint_name"), F.col("row_key").cast("bigint"), F.col("rows").cast("bigint"))


def _broken(df: DataFrame, row_key: str, rules: dict[str, Column]) -> DataFrame:
    """One row for each rule that a row breaks. A rule that a NULL leaves undecided is kept."""
    names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
    return df.select(F.explode(names).alias("constraint_name"), F.col(row_key).cast("bigint").alias("row_key"), F.lit(1).cast("bigint").alias("rows"))


def violating_rows(facts: DataFrame, products: DataFrame, countries: DataFrame, dates: DataFrame) -> DataFrame:
    """The rows that break a declared constraint: constraint_name, row_key (the surrogate key) and rows.

    ``rows`` is above 1 only where several rows share a surrogate key. A NULL breaks ``fact_not_null`` alone.
    Sound rows leave the executors nowhere, so the result is as small as the damage.
    """
    any_null = F.lit(False)
    for c in sales.FACT_COLUMNS:
        if c != "customer_id":
            any_null = any_null | F.col(c).isNull()
    rules = {
        "fact_not_null": any_null,
        **{f"{c}_length": F.length(c) > n for c, n in sales.MAX_LENGTHS.items()},
        "row_seq_positive": F.col("row_seq") <= 0,
        "price_positive": F.col("unit_price") <= 0,
        "sale_quantity_positive": ~F.col("is_cancellation") & (F.col("quantity") <= 0),
        "fk_product": F.col("product_sk").isNotNull() & F.col("_has_p").isNull(),
        "fk_country": F.col("country_sk").isNotNull() & F.col("_has_c").isNull(),
        "fk_date": F.col("date_sk").isNotNull() & F.col("_has_d").isNull(),
    }
    ranges = ~F.col("day").between(1, 31) | ~F.col("month").between(1, 12) | ~F.col("quarter").between(1, 4)
    parts = [
        _broken(_member_flags(facts, products, countries, dates), "sale_sk", rules),
        _broken(dates, "date_sk", {"date_ranges": ranges}),
        _repeated(facts, "fact_pk", "sale_sk", ["sale_sk"]),
        _repeated(possible_repeats(facts, sales.FACT_KEY), "fact_natural_key", "sale_sk", sales.FACT_KEY),
        _repeated(products, "product_code_unique", "product_sk", ["stock_code"]),
        _repeated(countries, "country_unique", "country_sk", ["country"]),
        _repeated(dates, "date_unique", "date_sk", ["day_date"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def publish_gate(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per constraint the violations before and after a load, the new ones, and BLOCKED or OK.

    Both inputs come from ``violating_rows``. A violation is new if its row was absent before or did not
    break that constraint, so damage from earlier loads doesn't stop a sound one.
    """
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("constraint_name").agg(F.sum("rows").alias(name))

    new = after.join(before, ["constraint_name", "row_key"], "left_anti")
    gate = before.sparkSession.createDataFrame([(name,) for name in CONSTRAINTS], "constraint_name string")
    columns = ["violations_before", "violations_after", "new_violations"]
    for rows, name in zip([before, after, new], columns):
        gate = gate.join(counted(rows, name), "constraint_name", "left")
    gate = gate.fillna(0, subset=columns)
    return gate.withColumn("status", F.when(F.col("new_violations") > 0, "BLOCKED").otherwise("OK"))


# ---------------------------------------------------------------------------------------------
# Run-level reconciliation: these read the run's own staging, valid lines and quarantine.


def reconcile_rows(run: DataFrame, staging: DataFrame, valid: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Source, staged, valid and distinct rejected positions of one run, and the two gaps."""
    staged = staging.agg(F.count(F.lit(1)).alias("staged_rows"))
    valid_n = valid.agg(F.count(F.lit(1)).alias("valid_rows"))
    rejected = quarantine.select(*sales.POSITION).distinct().agg(F.count(F.lit(1)).alias("rejected_distinct"))
    return (
        run.select("batch_id", "source_rows")
        .crossJoin(staged)
        .crossJoin(valid_n)
        .crossJoin(rejected)
        .select(
            "batch_id",
            "source_rows",
            "staged_rows",
            "valid_rows",
            "rejected_distinct",
            (F.col("source_rows") - F.col("staged_rows")).alias("source_minus_staged"),
            (F.col("staged_rows") - F.col("valid_rows") - F.col("rejected_distinct")).alias("staged_minus_valid_rejected"),
        )
    )


SCORECARD_CHECKS = [
    (1, "source_equals_staged"),
    (2, "staged_equals_valid_plus_rejected"),
    (3, "duplicate_rejects"),
    (4, "hash_surplus_equals_duplicates"),
    (5, "fact_natural_key_unique"),
    (6, "product_code_unique"),
    (7, "country_unique"),
    (8, "date_unique"),
    (9, "no_orphan_facts"),
    (10, "no_rule_violations"),
    (11, "fact_rows"),
    (12, "source_rows"),
]


def scorecard(
    run: DataFrame,
    staging: DataFrame,
    valid: DataFrame,
    quarantine: DataFrame,
    facts: DataFrame,
    products: DataFrame,
    countries: DataFrame,
    dates: DataFrame,
    expected_duplicates: int | None = None,
    expected_fact_rows: int | None = None,
    expected_source_rows: int | None = None,
) -> DataFrame:
    """Twelve checks with expected and actual values; a NULL actual fails."""
    spark = facts.sparkSession
    rec = reconcile_rows(run, staging, valid, quarantine)
    dups = quarantine.agg(F.count_if(F.col("reason") == sales.DUPLICATE).alias("dups"))
    surplus = (
        possible_repeats(staging, ["row_hash"]).groupBy("row_hash").agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).alias("surplus"))
    )
    rules = facts.agg(F.count_if(_any(_rule_flags().values())).alias("rule_rows"))
    orphans = orphan_facts(facts, products, countries, dates).select("any_missing")
    fact_n = facts.agg(F.count(F.lit(1)).alias("fact_n"))
    wide = (
        rec.crossJoin(dups)
        .crossJoin(surplus)
        .crossJoin(key_repeats(possible_repeats(facts, sales.FACT_KEY), sales.FACT_KEY).select(F.col("duplicated_keys").alias("k5")))
        .crossJoin(key_repeats(products, ["stock_code"]).select(F.col("duplicated_keys").alias("k6")))
        .crossJoin(key_repeats(countries, ["country"]).select(F.col("duplicated_keys").alias("k7")))
        .crossJoin(key_repeats(dates, ["day_date"]).select(F.col("duplicated_keys").alias("k8")))
        .crossJoin(orphans)
        .crossJoin(rules)
        .crossJoin(fact_n)
    )
    actual = wide.select(
        F.col("source_minus_staged").alias("a1"),
        F.col("staged_minus_valid_rejected").alias("a2"),
        F.col("dups").alias("a3"),
        (F.col("surplus") - F.col("dups")).alias("a4"),
        F.col("k5").alias("a5"),
        F.col("k6").alias("a6"),
        F.col("k7").alias("a7"),
        F.col("k8").alias("a8"),
        F.col("any_missing").alias("a9"),
        F.col("rule_rows").alias("a10"),
        F.col("fact_n").alias("a11"),
        F.col("source_rows").alias("a12"),
    )
    long = _stack(actual, [(str(n), f"a{n}") for n, _ in SCORECARD_CHECKS], "n_text", "actual")
    given = {3: expected_duplicates, 11: expected_fact_rows, 12: expected_source_rows}
    expected = spark.createDataFrame(
        [(n, name, int(given.get(n) or 0)) for n, name in SCORECARD_CHECKS], "n int, check_name string, expected bigint"
    )
    joined = expected.join(long.select(F.col("n_text").cast("int").alias("n"), F.col("actual").cast("bigint")), "n", "left")
    return joined.select(
        "n",
        "check_name",
        "expected",
        "actual",
        F.when(F.col("actual").isNotNull() & (F.col("actual") == F.col("expected")), F.lit("OK"))
        .otherwise(F.lit("FAILED"))
        .alias("status"),
    )


def _any(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.coalesce(c, F.lit(False))
    return out


def baseline_diff(
    staging: DataFrame, quarantine: DataFrame, facts: DataFrame, expected: list[tuple[str, int]]
) -> DataFrame:
    """Expected against actual key counts of the latest load; unknown metric names get NULL."""
    spark = facts.sparkSession
    r = F.col("reason")
    q = quarantine.agg(
        F.count_if(r == sales.DUPLICATE).alias("duplicates"),
        F.count_if(r == sales.BAD_QUANTITY).alias("bad_quantity"),
        F.count_if(r == sales.BAD_PRICE).alias("bad_price"),
    )
    s = staging.agg(F.count(F.lit(1)).alias("source_rows"))
    f = facts.agg(
        F.count_if(F.col("is_cancellation")).alias("cancellation_lines"),
        F.count(F.lit(1)).alias("fact_rows"),
    )
    names = ["source_rows", "duplicates", "bad_quantity", "bad_price", "cancellation_lines", "fact_rows"]
    actual = _stack(s.crossJoin(q).crossJoin(f), [(n, n) for n in names], "metric", "actual")
    exp = spark.createDataFrame([(m, int(v)) for m, v in expected], "metric string, expected bigint")
    joined = exp.join(actual.select("metric", F.col("actual").cast("bigint")), "metric", "left")
    return joined.select(
        "metric",
        "expected",
        "actual",
        (F.col("actual") - F.col("expected")).alias("difference"),
        F.when(F.col("actual") == F.col("expected"), F.lit("OK")).otherwise(F.lit("DIVERGENT")).alias("status"),
    )


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB dialect), used by the tests as independent statements of the checks.

FACT_KEY_DUPLICATES_SQL = """
WITH k AS (
  SELECT COUNT(*) AS n FROM sales_fact GROUP BY invoice_no, stock_code, source_file, row_seq HAVING COUNT(*) > 1
)
SELECT CAST(COUNT(*) AS BIGINT) AS duplicated_keys, CAST(COALESCE(SUM(n - 1), 0) AS BIGINT) AS surplus_rows FROM k
"""

IDEMPOTENCY_GAP_SQL = """
WITH k AS (SELECT COUNT(*) AS n FROM sales_fact GROUP BY invoice_no, stock_code, source_file, row_seq)
SELECT CAST(COALESCE(SUM(n), 0) AS BIGINT) AS fact_rows, CAST(COUNT(*) AS BIGINT) AS distinct_keys,
  CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS gap
FROM k
"""

ORPHAN_FACTS_SQL = """
WITH f AS (
  SELECT NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_sk = f.product_sk) AS mp,
    NOT EXISTS (SELECT 1 FROM country_dim c WHERE c.country_sk = f.country_sk) AS mc,
    NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_sk = f.date_sk) AS md
  FROM sales_fact f
)
SELECT CAST(COUNT(*) FILTER (WHERE mp) AS BIGINT) AS missing_product,
  CAST(COUNT(*) FILTER (WHERE mc) AS BIGINT) AS missing_country,
  CAST(COUNT(*) FILTER (WHERE md) AS BIGINT) AS missing_date,
  CAST(COUNT(*) FILTER (WHERE mp OR mc OR md) AS BIGINT) AS any_missing
FROM f
"""

DIMENSION_KEY_DUPLICATES_SQL = """
SELECT 'product' AS dimension, CAST(COUNT(*) AS BIGINT) AS duplicated_keys
FROM (SELECT stock_code FROM product_dim GROUP BY stock_code HAVING COUNT(*) > 1) p
UNION ALL
SELECT 'country', CAST(COUNT(*) AS BIGINT) FROM (SELECT country FROM country_dim GROUP BY country HAVING COUNT(*) > 1) c
UNION ALL
SELECT 'date', CAST(COUNT(*) AS BIGINT) FROM (SELECT day_date FROM date_dim GROUP BY day_date HAVING COUNT(*) > 1) d
"""

RULE_VIOLATIONS_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE unit_price <= 0) AS BIGINT) AS bad_price,
  CAST(COUNT(*) FILTER (WHERE NOT is_cancellation AND quantity <= 0) AS BIGINT) AS bad_sale_quantity,
  CAST(COUNT(*) FILTER (WHERE is_cancellation IS DISTINCT FROM COALESCE(upper(left(invoice_no, 1)) = 'C', false))
    AS BIGINT) AS flag_mismatch,
  CAST(COUNT(*) FILTER (WHERE line_total IS DISTINCT FROM CAST(quantity AS DECIMAL(10,0)) * unit_price)
    AS BIGINT) AS total_mismatch
FROM sales_fact
"""


def _rows_in_repeats_sql(table: str, keys: str) -> str:
    return f"(SELECT COALESCE(SUM(n), 0) FROM (SELECT COUNT(*) AS n FROM {table} GROUP BY {keys} HAVING COUNT(*) > 1) g)"


CHECK_CONSTRAINTS_SQL = f"""
WITH f AS (
  SELECT COUNT(*) FILTER (WHERE sale_sk IS NULL OR invoice_no IS NULL OR stock_code IS NULL OR source_file IS NULL
      OR row_seq IS NULL OR product_sk IS NULL OR country_sk IS NULL OR date_sk IS NULL OR quantity IS NULL
      OR unit_price IS NULL OR line_total IS NULL OR is_cancellation IS NULL OR invoice_date IS NULL
      OR batch_id IS NULL OR created_at IS NULL OR updated_at IS NULL) AS fact_not_null,
    COUNT(*) FILTER (WHERE length(invoice_no) > 20) AS invoice_no_length,
    COUNT(*) FILTER (WHERE length(stock_code) > 50) AS stock_code_length,
    COUNT(*) FILTER (WHERE length(batch_id) > 64) AS batch_id_length,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_sk = s.product_sk)) AS fk_product,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM country_dim c WHERE c.country_sk = s.country_sk)) AS fk_country,
    COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM date_dim d WHERE d.date_sk = s.date_sk)) AS fk_date,
    COUNT(*) FILTER (WHERE row_seq <= 0) AS row_seq_positive,
    COUNT(*) FILTER (WHERE unit_price <= 0) AS price_positive,
    COUNT(*) FILTER (WHERE NOT is_cancellation AND quantity <= 0) AS sale_quantity_positive
  FROM sales_fact s
), v AS (
  SELECT 'fact_not_null' AS constraint_name, fact_not_null AS violations FROM f
  UNION ALL SELECT 'fact_pk', {_rows_in_repeats_sql("sales_fact", "sale_sk")}
  UNION ALL SELECT 'fact_natural_key', {_rows_in_repeats_sql("sales_fact", "invoice_no, stock_code, source_file, row_seq")}
  UNION ALL SELECT 'invoice_no_length', invoice_no_length FROM f
  UNION ALL SELECT 'stock_code_length', stock_code_length FROM f
  UNION ALL SELECT 'batch_id_length', batch_id_length FROM f
  UNION ALL SELECT 'fk_product', fk_product FROM f
  UNION ALL SELECT 'fk_country', fk_country FROM f
  UNION ALL SELECT 'fk_date', fk_date FROM f
  UNION ALL SELECT 'row_seq_positive', row_seq_positive FROM f
  UNION ALL SELECT 'price_positive', price_positive FROM f
  UNION ALL SELECT 'sale_quantity_positive', sale_quantity_positive FROM f
  UNION ALL SELECT 'product_code_unique', {_rows_in_repeats_sql("product_dim", "stock_code")}
  UNION ALL SELECT 'country_unique', {_rows_in_repeats_sql("country_dim", "country")}
  UNION ALL SELECT 'date_unique', {_rows_in_repeats_sql("date_dim", "day_date")}
  UNION ALL SELECT 'date_ranges', (SELECT COUNT(*) FROM date_dim
    WHERE day NOT BETWEEN 1 AND 31 OR month NOT BETWEEN 1 AND 12 OR quarter NOT BETWEEN 1 AND 4)
)
SELECT constraint_name, CAST(violations AS BIGINT) AS violations FROM v
"""
